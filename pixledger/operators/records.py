"""Per-record columns every profile shares: parsed label, ids, paths and repeat flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.functions.identity import audit_record_id, compact_record_id, object_path
from pixledger.functions.text import parse_label
from pixledger.operators.reconcile import number_records, paired_lines, record_order
from pixledger.session import materialize

MISSING_FILENAME = "<missing_filename>"


def with_record_columns(records: DataFrame) -> DataFrame:
    """Add ``label``, both record ids, ``object_path`` (NULL without a file) and ``source_path``."""
    shown_name = F.when(F.col("filename") == "", F.lit(MISSING_FILENAME)).otherwise(F.col("filename"))
    return records.withColumns(
        {
            "label": parse_label(F.col("label_raw")),
            "compact_id": compact_record_id(F.col("batch_id"), F.col("row_number"), F.col("filename")),
            "image_id": audit_record_id(F.col("batch_id"), F.col("filename"), F.col("row_number")),
            "object_path": F.when(F.col("file_exists"), object_path(F.col("sha256"), F.col("filename"))),
            "source_path": F.concat(
                F.col("landing_root"), F.lit("/"), F.col("batch_id"), F.lit("/images/"), shown_name
            ),
        }
    )


def _first_occurrence(records: DataFrame, firsts: DataFrame, key: Column, present: Column, out: str) -> DataFrame:
    """Add ``out``: true when an earlier record of the batch has the same key; NULL without a key.

    ``firsts`` has (batch_id, _rep_key, _rep_first): the smallest record order per key, from a
    map-side-combined aggregation, so a key shared by a third of all rows still spreads over many
    tasks; adaptive execution splits the skewed side of the join back. Rows without a key get a
    key of their own that matches nothing, instead of all sharing NULL.
    """
    own_key = F.concat(F.lit("\u0000"), F.col("row_number").cast("string"))
    keyed = records.withColumn("_rep_key", F.when(present, key).otherwise(own_key))
    return (
        keyed.join(firsts, ["batch_id", "_rep_key"], "left")
        .withColumn(out, F.when(present, record_order() > F.col("_rep_first")))
        .drop("_rep_key", "_rep_first")
    )


def with_duplicate_flags(records: DataFrame, paired: DataFrame) -> DataFrame:
    """Add ``dup_filename`` (compact rule: a name used by an earlier record of the batch, '' included)
    and ``dup_content`` (bytes equal to an earlier record's; NULL when the record has no file).

    "Earlier" is the record order (manifest lines by line number, then orphans by name), which the
    first occurrences are taken from on the written pairing table, not on the numbered records.
    """
    def firsts(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy("batch_id", F.col(key).alias("_rep_key")).agg(F.min(record_order()).alias("_rep_first"))

    names = firsts(paired, "filename")
    hashes = firsts(paired.filter(F.col("sha256").isNotNull()), "sha256")
    named = _first_occurrence(records, names, F.col("filename"), F.lit(True), "dup_filename")
    flagged = _first_occurrence(named, hashes, F.col("sha256"), F.col("sha256").isNotNull(), "dup_content")
    # A file whose bytes are unknown repeats nothing.
    return flagged.withColumn("dup_content", F.when(F.col("file_exists"), F.coalesce("dup_content", F.lit(False))))


def records(
    landing_batches: DataFrame, manifest_rows: DataFrame, landed_files: DataFrame, integrity: bool = True,
    content: bool = True,
) -> DataFrame:
    """The record union of all usable batches with every shared per-record column."""
    paired = paired_lines(landing_batches, manifest_rows, landed_files, integrity, content)
    return with_duplicate_flags(with_record_columns(number_records(paired)), paired)


def written_records(
    landing_batches: DataFrame, manifest_rows: DataFrame, landed_files: DataFrame, integrity: bool = True
) -> DataFrame:
    """``records`` written once for every step that reads them, before ``with_record_columns``.

    Ids and paths follow from the other columns, so they are neither shuffled nor written.
    """
    paired = paired_lines(landing_batches, manifest_rows, landed_files, integrity)
    flagged = with_duplicate_flags(number_records(paired), paired)
    return materialize(flagged.drop("line_no", "modified_at", "landed_at"), "zstd")
