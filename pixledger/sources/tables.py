"""Explicit schemas and readers for the landing and catalogue tables.

Every table is read with its schema spelled out, so that nothing is inferred (a batch named
``001`` stays a string) and older files that lack newer columns read those columns as NULL.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("landing_root", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("has_manifest", T.BooleanType()),
        T.StructField("has_images_dir", T.BooleanType()),
        T.StructField("manifest_header", T.StringType()),
        T.StructField("uploader", T.StringType()),
    ]
)

MANIFEST_ROWS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("n_fields", T.IntegerType()),
    ]
)

LANDED_FILES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

OBJECT_REGISTRY = T.StructType(
    [
        T.StructField("sha256_hash", T.StringType()),
        T.StructField("object_path", T.StringType()),
        T.StructField("original_filename", T.StringType()),
        T.StructField("first_seen_batch_id", T.StringType()),
        T.StructField("first_seen_image_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)

OBJECT_STORE = T.StructType(
    [
        T.StructField("object_path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

RUN_LEDGER = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("input_dir", T.StringType()),
        T.StructField("output_dir", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("validate_only", T.BooleanType()),
        T.StructField("force", T.BooleanType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("ingestion_method", T.StringType()),
    ]
)

BATCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("validate_only", T.BooleanType()),
        T.StructField("force", T.BooleanType()),
        T.StructField("expected_width", T.IntegerType()),
        T.StructField("expected_height", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DIGIT_PIXELS = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("label", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.ShortType())),
    ]
)

CATALOG_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("ingestion_method", T.StringType()),
    ]
)

CATALOG_IMAGES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("label", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("sha256_hash", T.StringType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)

SCHEMAS = {
    "catalog_runs": CATALOG_RUNS,
    "catalog_images": CATALOG_IMAGES,
    "later_batches": LANDING_BATCHES,
    "later_manifest_rows": MANIFEST_ROWS,
    "later_files": LANDED_FILES,
    "landing_batches": LANDING_BATCHES,
    "manifest_rows": MANIFEST_ROWS,
    "landed_files": LANDED_FILES,
    "object_registry": OBJECT_REGISTRY,
    "object_store": OBJECT_STORE,
    "run_ledger": RUN_LEDGER,
    "batch_requests": BATCH_REQUESTS,
    "digit_pixels": DIGIT_PIXELS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of parts) with its explicit schema."""
    path = os.path.join(root, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class LandingTables:
    """The inputs of one job: landing batches, their manifests and files, and prior catalogue state.

    Tables are read lazily, once each, so a job touching three of them scans only those three.
    """

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


    def replaced(self, **tables: DataFrame) -> "LandingTables":
        """The same inputs with other DataFrames under some names."""
        return LandingTables(self.spark, self.root, {**self._cache, **tables})


def landing_tables(spark: SparkSession, root: str) -> LandingTables:
    return LandingTables(spark, root)


#: Landing tables, and where the folders that land afterwards are listed.
LATER = {"landing_batches": "later_batches", "manifest_rows": "later_manifest_rows", "landed_files": "later_files"}


def later_landing(t: LandingTables) -> LandingTables:
    """The folders of a later delivery alone."""
    return t.replaced(**{name: getattr(t, later) for name, later in LATER.items()})


def current_landing(t: LandingTables) -> LandingTables:
    """Every folder now present: a later delivery replaces the whole folder of its batch, others stay."""
    newer = t.later_batches.select("batch_id").distinct()
    return t.replaced(**{
        name: getattr(t, name).join(newer, "batch_id", "left_anti").unionByName(getattr(t, later))
        for name, later in LATER.items()
    })
