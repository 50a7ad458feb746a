"""Reports on a written audit catalogue: its runs and the records they wrote. No landing table is read.

A run is finished when it completed, with or without failed records. The visible records of a batch are
those of its last finished run; records that other runs left behind are never shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.config import FINISHED_STATES
from pixledger.functions.identity import audit_record_id
from pixledger.operators.ledger import latest_run, run_order
from pixledger.operators.ordinal import number_within
from pixledger.operators.records import MISSING_FILENAME
from pixledger.operators.scan import LINE_CHUNK
from pixledger.session import materialize
from pixledger.sources.tables import landing_tables


def finished(status: Column) -> Column:
    return F.coalesce(status.isin(*FINISHED_STATES), F.lit(False))


def run_records(images: DataFrame, runs: DataFrame) -> DataFrame:
    """The records of ``runs`` with the runs' columns; a record written twice counts once."""
    return images.join(runs, "run_id").dropDuplicates(["run_id", "row_number"])


def diff_runs(runs: DataFrame, images: DataFrame) -> DataFrame:
    """Records that appeared, disappeared or changed verdict between each batch's last two finished runs.

    A record is recognised by its name and, where a name repeats, by its place among the records of
    that name, so shifted row numbers make no difference.
    """
    newest_first = Window.partitionBy("batch_id").orderBy(run_order().desc())
    last = runs.where(finished(F.col("status"))).withColumn("age", F.row_number().over(newest_first)).where("age <= 2")
    pairs = last.groupBy("batch_id").agg(
        F.max(F.when(F.col("age") == 2, F.col("run_id"))).alias("old_run_id"),
        F.max(F.when(F.col("age") == 1, F.col("run_id"))).alias("new_run_id"),
    )
    pairs = materialize(pairs.where("old_run_id IS NOT NULL"))
    sides = pairs.select("batch_id", F.explode(F.array("old_run_id", "new_run_id")).alias("run_id"), "new_run_id")
    rows = run_records(images.select("run_id", "row_number", "filename", "validation_status"), sides)
    rows = rows.withColumn("newer", F.col("run_id") == F.col("new_run_id")).drop("new_run_id", "run_id")
    placed = number_within(
        rows, ["batch_id", "newer", "filename"], "row_number", "occurrence", chunk=F.floor(F.col("row_number") / F.lit(LINE_CHUNK))
    )
    old, new = (F.when(F.col("newer") == side, F.struct("validation_status")) for side in (False, True))
    both = placed.groupBy("batch_id", "filename", "occurrence").agg(F.max(old).alias("old"), F.max(new).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "appeared")
        .when(F.col("new").isNull(), "disappeared")
        .when(~F.col("old.validation_status").eqNullSafe(F.col("new.validation_status")), "verdict_changed")
    )
    return both.withColumn("change", change).where("change IS NOT NULL").join(pairs, "batch_id").select(
        "batch_id",
        "filename",
        F.col("occurrence").cast("bigint").alias("occurrence"),
        "change",
        F.col("old.validation_status").alias("old_status"),
        F.col("new.validation_status").alias("new_status"),
        "old_run_id",
        "new_run_id",
    )


def lineage(runs: DataFrame, images: DataFrame, registry: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Each visible record with its run, its source, its object and how many visible records share that.

    References are counted per hash before they meet the records, and records without a hash stay out
    of that join, so neither a common image nor missing files pile up in one task.
    """
    last = latest_run(runs.where(finished(F.col("status"))))
    last = last.select("run_id", "batch_id", F.col("source_path").alias("folder"), "started_at", "pipeline_version", "ingestion_method")
    rows = run_records(images, last)
    references = rows.where("sha256_hash IS NOT NULL").groupBy("sha256_hash").agg(F.count("*").alias("referencing_records"))
    known = registry.select("sha256_hash", "object_path", "first_seen_batch_id").dropDuplicates(["sha256_hash"])
    objects = references.join(known, "sha256_hash", "left")
    if batch_id is not None:
        rows = run_records(images, last.where(F.col("batch_id") == batch_id))
    without = rows.where("sha256_hash IS NULL").withColumns(
        {"referencing_records": F.lit(0).cast("bigint"), "object_path": F.lit(None).cast("string"), "first_seen_batch_id": F.lit(None).cast("string")}
    )
    named = F.when(F.col("filename") == "", MISSING_FILENAME).otherwise(F.col("filename"))
    return rows.join(objects, "sha256_hash").unionByName(without).select(
        audit_record_id(F.col("batch_id"), F.col("filename"), F.col("row_number")).alias("image_id"),
        "batch_id",
        "row_number",
        "filename",
        F.concat("folder", F.lit("/images/"), named).alias("source_path"),
        "label",
        "sha256_hash",
        "object_path",
        "first_seen_batch_id",
        "referencing_records",
        "validation_status",
        "failure_reason",
        "run_id",
        "started_at",
        "pipeline_version",
        "ingestion_method",
    )


def status_report(runs: DataFrame, images: DataFrame) -> DataFrame:
    """Per batch its visible verdict counts, whether its run recorded the same, and rows of broken runs."""
    passed = F.coalesce(F.col("validation_status") == "PASSED", F.lit(False))
    # Copies of a record only differ in how often they count, so records are counted by their place.
    per_record = images.groupBy("run_id", "row_number").agg(F.any_value(passed).alias("passed"))
    written = per_record.groupBy("run_id").agg(F.count_if("passed").alias("ok"), F.count_if(~F.col("passed")).alias("bad"))
    done = finished(F.col("status"))
    totals = ["total_records", "passed_records", "failed_records"]
    counted = runs.join(written, "run_id", "left").na.fill(0, ["ok", "bad"])
    per_batch = counted.groupBy("batch_id").agg(
        F.max_by(F.struct("run_id", "ok", "bad", *totals), F.when(done, run_order())).alias("last"),
        F.sum(F.when(done, 0).otherwise(F.col("ok") + F.col("bad"))).cast("bigint").alias("leftover_records"),
    )
    same = (
        (F.col("last.total_records") == F.col("last.ok") + F.col("last.bad"))
        & (F.col("last.passed_records") == F.col("last.ok"))
        & (F.col("last.failed_records") == F.col("last.bad"))
    )
    return per_batch.select(
        "batch_id",
        "last.run_id",
        F.coalesce("last.ok", F.lit(0)).cast("bigint").alias("passed_records"),
        F.coalesce("last.bad", F.lit(0)).cast("bigint").alias("failed_records"),
        same.alias("consistent"),
        "leftover_records",
    )


def changed_images(runs: DataFrame, images: DataFrame, from_time: str, to_time: str) -> DataFrame:
    """Passing images that were added, withdrawn or relabelled between two moments, given in UTC.

    A batch's records at a moment are those of the last run that had finished by then. Labels of an image
    are first counted once per value, so an image in very many records is no burden.
    """
    done = finished(F.col("status"))
    last_by = lambda moment: F.max_by("run_id", F.when(done & (F.col("completed_at") <= F.lit(f"{moment}+00:00").cast("timestamp")), run_order()))
    sides = runs.groupBy("batch_id").agg(last_by(from_time).alias("old"), last_by(to_time).alias("new"))
    sides = sides.select("old", "new", F.explode(F.array_distinct(F.array_compact(F.array("old", "new")))).alias("run_id"))
    sides = sides.select("run_id", F.col("old").eqNullSafe(F.col("run_id")).alias("old"), F.col("new").eqNullSafe(F.col("run_id")).alias("new"))
    passing = images.where("validation_status = 'PASSED' AND sha256_hash IS NOT NULL").select("run_id", "sha256_hash", "label")
    per_label = passing.join(sides, "run_id").groupBy("sha256_hash", "label").agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"))
    labels_at = lambda side: F.when(F.bool_or(side), F.array_sort(F.collect_list(F.when(F.col(side), F.col("label")))))
    both = per_label.groupBy("sha256_hash").agg(labels_at("old").alias("old_labels"), labels_at("new").alias("new_labels"))
    change = (
        F.when(F.col("old_labels").isNull(), "added")
        .when(F.col("new_labels").isNull(), "withdrawn")
        .when(F.col("old_labels") != F.col("new_labels"), "relabelled")
    )
    return both.select("sha256_hash", change.alias("change"), "old_labels", "new_labels").where("change IS NOT NULL")


def batch_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between the last two finished ingests of every catalogued batch."""
    t = landing_tables(spark, tables_dir)
    return diff_runs(t.catalog_runs, t.catalog_images)


def catalog_lineage(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """Where every visible record of the catalogue came from, or those of one batch."""
    t = landing_tables(spark, tables_dir)
    return lineage(t.catalog_runs, t.catalog_images, t.object_registry, batch_id)


def catalog_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the catalogue's records agree with its runs, batch by batch."""
    t = landing_tables(spark, tables_dir)
    return status_report(t.catalog_runs, t.catalog_images)


def dataset_changes(
    spark: SparkSession, tables_dir: str, from_time: str = "2026-06-01 00:00:00", to_time: str = "2026-08-01 00:00:00"
) -> DataFrame:
    """What changed in the catalogue's passing images between two moments."""
    t = landing_tables(spark, tables_dir)
    return changed_images(t.catalog_runs, t.catalog_images, from_time, to_time)
