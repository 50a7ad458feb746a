"""DataFrame-to-DataFrame operators: discovery, scans, reconciliation, checks, objects, ledger."""
