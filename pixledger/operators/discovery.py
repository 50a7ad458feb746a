"""Which landing batches can be ingested, and why the others cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.config import MANIFEST_FIELDS
from pixledger.functions.text import csv_fields, without_trailing_cr

SCHEMA_MISMATCH = "metadata.csv schema mismatch"


def _header_fields():
    return csv_fields(without_trailing_cr(F.coalesce(F.col("manifest_header"), F.lit(""))))


def _expected():
    return F.array(*[F.lit(f) for f in MANIFEST_FIELDS])


def manifest_schema_check(landing_batches: DataFrame) -> DataFrame:
    """Per batch with a manifest: its parsed header fields and whether they are exactly filename,label."""
    checked = (
        landing_batches.filter(F.col("has_manifest"))
        .select("batch_id", _header_fields().alias("fields"))
        .withColumn("header_ok", F.col("fields") == _expected())
    )
    message = F.when(
        ~F.col("header_ok"),
        F.concat(
            F.lit(SCHEMA_MISMATCH + ". Expected ['filename', 'label'], got "),
            F.to_json(F.col("fields")),
        ),
    )
    return checked.select("batch_id", "header_ok", "fields", message.alias("message"))


def batch_discovery(landing_batches: DataFrame) -> DataFrame:
    """Every landing batch with ``usable`` and the first batch-level ``error`` that stops it.

    Also carries the columns later stages need (root folder, landing time, error message).
    """
    header_ok = _header_fields() == _expected()
    error = (
        F.when(~F.col("has_manifest"), F.lit("missing_manifest"))
        .when(~F.col("has_images_dir"), F.lit("missing_images_dir"))
        .when(~header_ok, F.lit("schema_mismatch"))
    )
    folder = F.concat_ws("/", "landing_root", "batch_id")
    message = (
        F.when(~F.col("has_manifest"), F.concat(F.lit("Missing metadata file: "), folder, F.lit("/metadata.csv")))
        .when(~F.col("has_images_dir"), F.concat(F.lit("Missing image directory: "), folder, F.lit("/images")))
        .when(
            ~header_ok,
            F.concat(
                F.lit(SCHEMA_MISMATCH + ". Expected ['filename', 'label'], got "),
                F.to_json(_header_fields()),
            ),
        )
    )
    return landing_batches.select(
        "batch_id",
        error.isNull().alias("usable"),
        error.alias("error"),
        message.alias("error_message"),
        "landing_root",
        "landed_at",
    )


def usable_batches(landing_batches: DataFrame) -> DataFrame:
    """batch_id, landing_root and landed_at of the batches that can be ingested."""
    return (
        batch_discovery(landing_batches)
        .filter(F.col("usable"))
        .select("batch_id", "landing_root", "landed_at")
    )
