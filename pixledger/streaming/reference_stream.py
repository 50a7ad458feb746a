"""How many visible records point to each stored object, kept current as ingestion runs finish.

A finished run replaces its batch's references by its own. Only the difference is written: per object
by how much its count changed, and when. Counts are sums over these changes, so neither the registry
nor older runs are read again.

The changes of a group of runs count once the group's row in ``reference_groups`` is written, which
happens last. A group that was cut off before is done anew, and runs seen again change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.operators.ledger import latest_run, run_order
from pixledger.plans.catalog import Catalog
from pixledger.plans.history import finished
from pixledger.session import materialize
from pixledger.sources.tables import CATALOG_RUNS, landing_tables
from pixledger.streaming.ingest_stream import stream_table

RUN = ["batch_id", "run_id", "started_at", "completed_at"]


def complete_groups(cat: Catalog, name: str) -> DataFrame:
    """The rows of ``name`` whose group of runs was written as a whole."""
    return cat.table(name).join(cat.table("reference_groups"), "group_id", "left_semi").drop("group_id")


def count_references(cat: Catalog, runs: DataFrame, images: DataFrame) -> None:
    """Take up newly finished runs, whose records are in ``images``.

    Runs that failed or go on are ignored, and so is a run older than one already counted for its batch.
    """
    counted = latest_run(complete_groups(cat, "counted_runs"))
    last = counted.select("batch_id", F.col("run_id").alias("last_run_id"), run_order().alias("last_order"))
    fresh = runs.where(finished(F.col("status"))).select(*RUN).distinct().join(last, "batch_id", "left")
    fresh = fresh.where(F.col("last_order").isNull() | (run_order() > F.col("last_order")))
    earlier = F.lag("run_id").over(Window.partitionBy("batch_id").orderBy(run_order()))
    fresh = materialize(fresh.select(*RUN, F.coalesce(earlier, "last_run_id").alias("replaced_run_id")))
    if fresh.isEmpty():
        return

    gained = fresh.select("run_id", F.col("run_id").alias("by_run"), "started_at", F.lit(1).alias("sign"))
    lost = fresh.select(F.col("replaced_run_id").alias("run_id"), F.col("run_id").alias("by_run"), "started_at", F.lit(-1).alias("sign"))
    steps = gained.unionByName(lost.where("run_id IS NOT NULL"))
    records = images.select("run_id", "row_number", "sha256_hash").where("sha256_hash IS NOT NULL")
    records = records.join(steps.select("run_id"), "run_id", "left_semi").dropDuplicates(["run_id", "row_number"])
    uses = records.groupBy("run_id", "sha256_hash").agg(F.count("*").alias("n"))
    # A run that drops and brings the same object leaves its count as it is.
    per_run = uses.join(steps, "run_id").groupBy("by_run", "started_at", "sha256_hash").agg(F.sum(F.col("n") * F.col("sign")).alias("change"))
    changes = per_run.where("change != 0").groupBy("sha256_hash").agg(F.sum("change").alias("change"), F.max("started_at").alias("changed_at"))

    group = uuid.uuid4().hex
    cat.append("reference_changes", changes.withColumn("group_id", F.lit(group)))
    cat.append("counted_runs", fresh.withColumn("group_id", F.lit(group)))
    cat.append("reference_groups", cat.spark.createDataFrame([(group,)], "group_id string"))


def reference_counts(cat: Catalog, registry: DataFrame) -> DataFrame:
    """Each registered object's count and, where nothing uses it any more, since when.

    Counts are never negative, so the last change of an object whose count is 0 took it there.
    """
    totals = complete_groups(cat, "reference_changes").groupBy("sha256_hash").agg(
        F.sum("change").alias("n"), F.max("changed_at").alias("changed_at")
    )
    return registry.select("sha256_hash").distinct().join(totals, "sha256_hash", "left").select(
        "sha256_hash",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("referencing_records"),
        F.when(F.col("n") == 0, F.col("changed_at")).alias("unused_since"),
    )


def object_reference_upkeep(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Stream the catalogue's runs into the reference counts; one row per registered object.

    With the same ``catalog`` folder a later call goes on after the runs it has already taken up.
    """
    from pixledger.plans.catalog_jobs import new_catalog

    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    writer = (
        stream_table(spark, tables_dir, "catalog_runs", CATALOG_RUNS)
        .writeStream.foreachBatch(lambda runs, _: count_references(cat, runs, t.catalog_images))
        .option("checkpointLocation", cat.path("_reference_stream"))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return reference_counts(cat, t.object_registry)
