"""Reconcile manifest rows with landed files: matches, missing files, orphans, the record union.

The bytes of every file are read once, in ``file_facts``; one full outer join pairs manifest lines
with file facts and the narrow result is written once. Numbering and every later step read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.operators.discovery import usable_batches
from pixledger.operators.ordinal import number_within
from pixledger.operators.scan import LINE_CHUNK, file_facts, file_names, manifest_lines
from pixledger.session import materialize

# File facts carried by every record; NULL when the record has no file.
FILE_COLUMNS = [
    "size_bytes",
    "sha256",
    "header_readable",
    "header_problem",
    "width",
    "height",
    "chunk_problem",
    "intact",
    "modified_at",
]


def match_key(filename: Column, line_no: Column) -> Column:
    """Join key of a manifest line against file names.

    Blank names never match a file. Giving each its own key (no real file name holds a NUL)
    keeps thousands of blank rows from landing on one join task.
    """
    return F.when(filename == "", F.concat(F.lit("\u0000"), line_no.cast("string"))).otherwise(filename)


def paired_lines(
    landing_batches: DataFrame, manifest_rows: DataFrame, landed_files: DataFrame, integrity: bool = True,
    content: bool = True,
) -> DataFrame:
    """The pairing plan below, written once to the shared folder and read back."""
    return materialize(pairing_plan(landing_batches, manifest_rows, landed_files, integrity, content))


def pairing_plan(
    landing_batches: DataFrame, manifest_rows: DataFrame, landed_files: DataFrame, integrity: bool = True,
    content: bool = True,
) -> DataFrame:
    """Manifest lines and file facts of usable batches, paired by exact name.

    One row per manifest line (``line_no`` set; file facts when its name matches a file) and one
    per file that no line names (``line_no`` NULL), with the batch's root folder and landing
    time. This is the only plan that reads file bytes; it is written once so that numbering and
    duplicate detection read the narrow rows instead. Without ``integrity`` the chunk walk is
    skipped and ``intact`` is NULL. Without ``content`` no bytes are read at all, and every fact
    about them is NULL.
    """
    usable = usable_batches(landing_batches)
    lines = (
        manifest_lines(landing_batches, manifest_rows)
        .dropDuplicates(["batch_id", "line_no"])
        .withColumn("_key", match_key(F.col("filename"), F.col("line_no")))
    )
    facts = (
        (file_facts if content else file_names)(landed_files)
        .join(usable.select("batch_id"), "batch_id", "left_semi")
        .withColumnRenamed("filename", "_key")
        .withColumn("_file", F.lit(True))
    )
    if not integrity:
        facts = facts.withColumns({"chunk_problem": F.lit(None).cast("string"), "intact": F.lit(None).cast("boolean")})
    paired = lines.join(facts, ["batch_id", "_key"], "full_outer").select(
        "batch_id",
        "line_no",
        F.coalesce(F.col("filename"), F.col("_key")).alias("filename"),
        "label_raw",
        F.col("_file").isNotNull().alias("file_exists"),
        *FILE_COLUMNS,
    )
    return paired.join(usable, "batch_id")


def record_order() -> Column:
    """Order of records within a batch: manifest lines by line number, then orphan files by name."""
    orphan = F.col("line_no").isNull()
    return F.struct(
        orphan.alias("orphan"),
        F.coalesce(F.col("line_no"), F.lit(0)).alias("line_no"),
        F.when(orphan, F.col("filename")).otherwise(F.lit("")).alias("name"),
    )


def number_records(paired: DataFrame) -> DataFrame:
    """Give every paired row its record ordinal: manifest lines first, then orphans by name.

    Manifest lines are numbered in fixed chunks of line numbers; orphans, whose order is their
    name, are numbered after a range partitioning, and follow their batch's N manifest lines.
    """
    columns = ["batch_id", "row_number", "line_no", "filename", "label_raw", "metadata_present", "file_exists",
               *FILE_COLUMNS, "landing_root", "landed_at"]
    lines = paired.filter(F.col("line_no").isNotNull())
    listed = number_within(
        lines, ["batch_id"], "line_no", "row_number", chunk=F.floor(F.col("line_no") / F.lit(LINE_CHUNK))
    ).withColumn("metadata_present", F.lit(True))
    counts = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = number_within(paired.filter(F.col("line_no").isNull()), ["batch_id"], "filename", "_rank")
    orphans = ranked.join(counts, "batch_id", "left").withColumns(
        {
            "row_number": (F.coalesce(F.col("_n"), F.lit(0)) + F.col("_rank")).cast("bigint"),
            "metadata_present": F.lit(False),
        }
    )
    return listed.select(*columns).unionByName(orphans.select(*columns))


def record_union(
    landing_batches: DataFrame, manifest_rows: DataFrame, landed_files: DataFrame, integrity: bool = True,
    content: bool = True,
) -> DataFrame:
    """Incoming records of usable batches, manifest records then orphan files, with file facts.

    Carries ``line_no`` (NULL for orphans), ``landing_root`` and ``landed_at``.
    """
    return number_records(paired_lines(landing_batches, manifest_rows, landed_files, integrity, content))


def missing_files(records: DataFrame) -> DataFrame:
    """Manifest records without a landed file of exactly that name."""
    return records.filter(F.col("metadata_present") & ~F.col("file_exists")).select(
        "batch_id", "row_number", "filename"
    )


def orphan_files(records: DataFrame) -> DataFrame:
    """Landed files that no manifest row of their batch names, with their record ordinal."""
    return records.filter(~F.col("metadata_present")).select("batch_id", "filename", "row_number")
