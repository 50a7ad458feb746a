"""Manifest and file scans over the landing tables.

File bytes are read once: hash, size and PNG facts are projected straight off the scan and the
bytes are dropped before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.functions import png
from pixledger.functions.identity import sha256_hex
from pixledger.functions.text import strip_field
from pixledger.operators.discovery import usable_batches
from pixledger.operators.ordinal import number_within

# Manifest lines are numbered in chunks of this many line numbers, so that a huge manifest is
# numbered by many tasks while every chunk stays small enough to sort in memory.
LINE_CHUNK = 1_000_000


def manifest_lines(landing_batches: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Non-empty manifest lines of usable batches, stripped, one row per (batch_id, line_no)."""
    usable = usable_batches(landing_batches).select("batch_id")
    return (
        manifest_rows.filter(F.col("n_fields") >= 1)
        .join(usable, "batch_id", "left_semi")
        .select(
            "batch_id",
            "line_no",
            strip_field(F.col("filename")).alias("filename"),
            strip_field(F.col("label")).alias("label_raw"),
        )
    )


def manifest_scan(landing_batches: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Numbered, stripped manifest records of usable batches.

    Empty lines are skipped and take no number; a line stored twice (same batch and line number)
    is one line. ``row_number`` counts the remaining lines of each batch in file order from 1.
    """
    numbered = number_within(
        manifest_lines(landing_batches, manifest_rows),
        ["batch_id"],
        "line_no",
        "row_number",
        chunk=F.floor(F.col("line_no") / F.lit(LINE_CHUNK)),
        drop_copies=True,
    )
    return numbered.select("batch_id", "row_number", "filename", "label_raw")


def regular_files(landed_files: DataFrame) -> DataFrame:
    return landed_files.filter(F.col("entry_type") == "file")


def file_column(landed_files: DataFrame, name: str, value) -> DataFrame:
    """(batch_id, filename, ``name``) per regular landed file, reading only what ``value`` needs."""
    return regular_files(landed_files).select("batch_id", "filename", value.alias(name)).dropDuplicates(["batch_id", "filename"])


def content_hash(landed_files: DataFrame) -> DataFrame:
    """The content address of every regular file; NULL where the bytes are unknown."""
    return file_column(landed_files, "sha256", sha256_hex(F.col("content")))


def file_facts(landed_files: DataFrame) -> DataFrame:
    """One row per regular landed file (all batches) with its hash, size and PNG facts.

    ``chunk_problem`` is NULL for a file that is structurally sound; it is only evaluated when a
    plan asks for it, so jobs that need just the header never run the chunk walk. A file row
    without bytes is unreadable and has neither hash nor size.
    """
    content = F.coalesce(F.col("content"), F.lit(b"").cast("binary"))
    known = F.col("_known")
    readable = png.header_readable(F.col("_bytes"))
    facts = regular_files(landed_files).select(
        "batch_id",
        "filename",
        "modified_at",
        content.alias("_bytes"),
        F.col("content").isNotNull().alias("_known"),
    ).select(
        "batch_id",
        "filename",
        "modified_at",
        "_bytes",
        F.when(known, F.length("_bytes").cast("bigint")).alias("size_bytes"),
        F.when(known, sha256_hex(F.col("_bytes"))).alias("sha256"),
        readable.alias("header_readable"),
        png.header_problem(F.col("_bytes")).alias("header_problem"),
        F.when(readable, png.header_width(F.col("_bytes"))).alias("width"),
        F.when(readable, png.header_height(F.col("_bytes"))).alias("height"),
    )
    facts = png.with_chunk_walk(facts, "_bytes", "header_readable").drop("_bytes")
    # A file stored twice under one name is one file; the copies carry equal facts.
    return facts.dropDuplicates(["batch_id", "filename"]).withColumn(
        "intact", F.col("header_readable") & F.col("chunk_problem").isNull()
    )


def file_names(landed_files: DataFrame) -> DataFrame:
    """The columns of ``file_facts`` for plans that only need names: facts about bytes are NULL and never read."""
    unread = {"size_bytes": "bigint", "sha256": "string", "header_readable": "boolean", "header_problem": "string",
              "width": "int", "height": "int", "chunk_problem": "string", "intact": "boolean"}
    names = regular_files(landed_files).select("batch_id", "filename", "modified_at").dropDuplicates(["batch_id", "filename"])
    return names.withColumns({name: F.lit(None).cast(kind) for name, kind in unread.items()})


def source_path(filename=None):
    name = F.col("filename") if filename is None else filename
    return F.concat(F.col("landing_root"), F.lit("/"), F.col("batch_id"), F.lit("/images/"), name)


def object_scan(landing_batches: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every regular file directly in a usable batch's images folder, hidden and empty ones included.

    ``size_bytes`` is the length of the bytes, NULL where they are unknown.
    """
    files = file_column(landed_files, "size_bytes", F.length("content").cast("bigint"))
    return files.join(usable_batches(landing_batches), "batch_id").select(
        "batch_id", "filename", source_path().alias("source_path"), "size_bytes"
    )
