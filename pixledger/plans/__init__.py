"""Jobs: plans that read the landing tables, run operators and (for ingests) write the catalogue."""
