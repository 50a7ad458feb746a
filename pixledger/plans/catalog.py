"""The Parquet catalogue: run ledger, record tables, object registry and object store.

A catalogue is a folder of append-only tables. It may sit on top of the state an earlier catalogue
left behind (``base``), which is read but never written.

* ``run_ledger``: one row per state change of a run (started, then finished). ``seq`` orders the
  rows of one run; the row with the highest ``seq`` is the run's current state. Batch state is a
  view over the ledger, so a crash never leaves a half-updated state table.
* ``records`` (compact), ``images`` and ``validation_events`` (audit): written under
  ``batch_id=.../run_id=...`` folders. Readers see, per batch, only the rows of its latest
  finished run, so a rebuild replaces a batch's rows at the moment its run is recorded as finished
  and a failed rebuild leaves the previous rows visible.
* ``object_registry``: one row per content hash, appended for unseen hashes only.
* ``object_store``: ``(object_path, content, stored_at)``, appended only for paths not yet
  stored. Spark's commit protocol publishes only the output of successful tasks, so retried
  tasks never leave partial objects behind.
* ``object_repairs``: rows that replace missing or damaged objects. The store's view shows them
  instead of the damaged ones, which stay where they are.
* ``verified_objects``: the hash of every object whose bytes an ingest has checked or written, so
  that later ingests read only the others.
* ``reference_changes``, ``counted_runs``, ``reference_groups``: how runs changed the number of records
  that point to an object. Only changes of groups named in the last table count.

Every table is read with an explicit schema, so a batch named ``001`` stays a string.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.config import AUDIT_METHOD, COMPACT_METHOD, FINISHED_STATES, PIPELINE_VERSION, SKIPPED
from pixledger.operators.ledger import run_order
from pixledger.sources.tables import OBJECT_REGISTRY, OBJECT_STORE, RUN_LEDGER, read_table

LEDGER = T.StructType([*RUN_LEDGER.fields, T.StructField("seq", T.LongType())])

RECORDS = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("source_filename", T.StringType()),
        T.StructField("label", T.LongType()),
        T.StructField("image_width", T.IntegerType()),
        T.StructField("image_height", T.IntegerType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("object_path", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("failure_reasons", T.ArrayType(T.StringType())),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("ingestion_method", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("label", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("sha256_hash", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("raw_object_path", T.StringType()),
        T.StructField("curated_object_path", T.StringType()),
        T.StructField("quarantine_object_path", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("ingestion_method", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("check_order", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

# Tables written partitioned by batch and run, and the ingestion method whose runs publish them.
RUN_TABLES = {
    "records": (RECORDS, COMPACT_METHOD),
    "images": (IMAGES, AUDIT_METHOD),
    "validation_events": (EVENTS, AUDIT_METHOD),
}

REQUEST_RESULTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
    ]
)

SCHEMAS = {
    "run_ledger": LEDGER,
    "request_results": REQUEST_RESULTS,
    "object_registry": OBJECT_REGISTRY,
    "object_store": OBJECT_STORE,
    "object_repairs": OBJECT_STORE,
    "verified_objects": T.StructType(
        [
            T.StructField("object_path", T.StringType()),
            T.StructField("sha256", T.StringType()),
            T.StructField("verified_at", T.TimestampType()),
        ]
    ),
    "reference_changes": T.StructType(
        [
            T.StructField("group_id", T.StringType()),
            T.StructField("sha256_hash", T.StringType()),
            T.StructField("change", T.LongType()),
            T.StructField("changed_at", T.TimestampType()),
        ]
    ),
    "counted_runs": T.StructType(
        [
            T.StructField("group_id", T.StringType()),
            T.StructField("batch_id", T.StringType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("completed_at", T.TimestampType()),
        ]
    ),
    "reference_groups": T.StructType([T.StructField("group_id", T.StringType())]),
    **{name: schema for name, (schema, _) in RUN_TABLES.items()},
}


class Catalog:
    """A catalogue folder, optionally layered over the tables of an earlier catalogue."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    # -- low-level --------------------------------------------------------------------------------

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def _written(self, name: str) -> DataFrame | None:
        path = self.path(name)
        if not self._exists(path):
            return None
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def _base(self, name: str) -> DataFrame | None:
        if self.base is None or name not in ("run_ledger", "object_registry", "object_store"):
            return None
        df = read_table(self.spark, self.base, name)
        if name == "run_ledger":
            df = df.withColumn("seq", F.lit(0).cast("bigint"))
        return df

    def has(self, name: str) -> bool:
        """Whether the table has rows written here or in the base."""
        return self._base(name) is not None or self._exists(self.path(name))

    def table(self, name: str) -> DataFrame:
        """Every row of a table: the base rows, then the rows written here.

        Record tables written before the provenance columns existed read them with their
        defaults, like ledger rows do through ``backfill_provenance``.
        """
        parts = [df for df in (self._base(name), self._written(name)) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df)
        if name == "object_store" and (repairs := self._written("object_repairs")) is not None:
            out = out.join(repairs.select("object_path"), "object_path", "left_anti").unionByName(repairs)
        if name in ("records", "images"):
            out = out.withColumns(
                {
                    "pipeline_version": F.coalesce(F.col("pipeline_version"), F.lit(PIPELINE_VERSION)),
                    "ingestion_method": F.coalesce(F.col("ingestion_method"), F.lit(RUN_TABLES[name][1])),
                }
            )
        return out

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; run tables go under ``batch_id=/run_id=`` folders."""
        schema = SCHEMAS[name]
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if name in RUN_TABLES:
            # A batch's rows meet in few tasks, large batches in several, so that folders hold few files.
            writer = rows.hint("rebalance", "batch_id").write.mode("append").partitionBy("batch_id", "run_id")
        else:
            writer = rows.write.mode("append")
        writer.parquet(self.path(name), compression="zstd")

    # -- views ------------------------------------------------------------------------------------

    def runs(self) -> DataFrame:
        """The current state of every run: its ledger row with the highest ``seq``."""
        ledger = self.table("run_ledger")
        cols = [c for c in ledger.columns if c not in ("run_id",)]
        latest = ledger.groupBy("run_id").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_r"))
        return latest.select("run_id", *[F.col("_r")[c].alias(c) for c in cols if c != "seq"])

    def next_start(self) -> dt.datetime:
        """The present, or the second after the latest recorded start if that is later.

        Runs started at this time come after every recorded one.
        """
        last = self.table("run_ledger").agg(F.unix_seconds(F.max("started_at")).alias("s")).first().s
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        return now if last is None else max(now, dt.datetime.fromtimestamp(last + 1, dt.timezone.utc))

    def committed_runs(self, method: str | None) -> DataFrame:
        """(batch_id, run_id) of each batch's latest finished run, optionally of one method.

        Dry runs replace nothing, so the records of a real run stay visible after them.
        """
        runs = self.runs().filter(F.col("status").isin(*FINISHED_STATES) & ~F.col("validate_only"))
        if method is not None:
            runs = runs.filter(F.coalesce(F.col("ingestion_method"), F.lit(COMPACT_METHOD)) == method)
        return runs.groupBy("batch_id").agg(F.max_by("run_id", run_order()).alias("run_id"))

    def visible(self, name: str, method: str | None = None) -> DataFrame:
        """Rows of a run table that belong to their batch's latest finished run."""
        _, default = RUN_TABLES[name]
        rows = self.table(name)
        return rows.join(self.committed_runs(method or default), ["batch_id", "run_id"], "left_semi")

    def batch_state(self) -> DataFrame:
        """One row per batch: the state of its latest run that was not skipped."""
        from pixledger.operators.ledger import batch_state

        return batch_state(self.runs().filter(F.col("status") != SKIPPED))

    def reconcile(self) -> DataFrame:
        """Per batch with visible audit records: do the written tables agree with each other?

        Counts records, events, failed records and records with a FAIL event, provenance-stamped
        records, events whose record is not visible, and referenced hashes missing from the
        registry. ``consistent`` holds when events = 8 x records, both failure counts agree and
        nothing dangles. Unreferenced objects are not an error: objects are never deleted.
        """
        images = self.visible("images")
        events = self.visible("validation_events")
        registry = self.table("object_registry").select(F.col("sha256_hash"), F.lit(True).alias("_registered"))
        per_record = (
            images.join(registry, "sha256_hash", "left")
            .groupBy("batch_id")
            .agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("validation_status") == "FAILED").alias("failed_records"),
                F.count_if(F.col("pipeline_version").isNotNull() & F.col("ingestion_method").isNotNull()).alias(
                    "stamped_records"
                ),
                F.count_if(F.col("sha256_hash").isNotNull() & F.col("_registered").isNull()).alias("unregistered_hashes"),
            )
        )
        known = images.select("batch_id", "run_id", "image_id").withColumn("_known", F.lit(True))
        per_event = (
            events.join(known, ["batch_id", "run_id", "image_id"], "left")
            .groupBy("batch_id")
            .agg(
                F.count(F.lit(1)).alias("events"),
                F.count_distinct(F.when(F.col("status") == "FAIL", F.col("image_id"))).alias("records_with_failed_events"),
                F.count_if(F.col("_known").isNull()).alias("dangling_events"),
            )
        )
        out = per_record.join(per_event, "batch_id", "left").na.fill(0)
        consistent = (
            (F.col("events") == 8 * F.col("records"))
            & (F.col("failed_records") == F.col("records_with_failed_events"))
            & (F.col("stamped_records") == F.col("records"))
            & (F.col("dangling_events") == 0)
            & (F.col("unregistered_hashes") == 0)
        )
        return out.withColumn("consistent", consistent)
