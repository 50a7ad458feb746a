"""Deliver the passing images of a written catalogue as a labelled dataset.

An image is exported once, however many records or stored objects hold it, and only from bytes that
still match its hash. Images without one clear label are listed but not exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.functions.identity import sha256_hex
from pixledger.operators.ledger import latest_run
from pixledger.plans.history import finished, run_records
from pixledger.session import materialize, new_work_dir
from pixledger.sources.folders import write_landing
from pixledger.sources.tables import landing_tables

EXPORTED = "exported"


def deliverable_images(runs: DataFrame, images: DataFrame, store: DataFrame) -> DataFrame:
    """Each passing image with its label, its number of records, a sound object and whether it can be exported."""
    last = latest_run(runs.where(finished(F.col("status")))).select("run_id")
    passing = images.where("validation_status = 'PASSED' AND sha256_hash IS NOT NULL")
    records = run_records(passing.select("run_id", "row_number", "sha256_hash", "label"), last)
    # Records are counted per label first, so that an image in very many records is no burden.
    per_label = records.groupBy("sha256_hash", "label").agg(F.count("*").alias("n"))
    per_image = per_label.groupBy("sha256_hash").agg(
        F.when(F.count("label") == 1, F.max("label")).alias("label"), F.sum("n").alias("n_records")
    )
    sound = store.select(sha256_hex(F.col("content")).alias("sha256_hash"), "object_path").groupBy("sha256_hash").agg(F.min("object_path").alias("object_path"))
    status = F.when(F.col("label").isNull(), "label_unclear").when(F.col("object_path").isNull(), "bytes_lost").otherwise(EXPORTED)
    return per_image.join(sound, "sha256_hash", "left").withColumn("status", status)


def export_images(found: DataFrame, store: DataFrame, folder: str, name: str) -> None:
    """Write the exportable images as ``<folder>/<name>``: one file per image and a manifest of labels."""
    chosen = found.where(F.col("status") == EXPORTED).join(store.select("object_path", "content"), "object_path")
    rows = chosen.select(
        F.lit(name).alias("batch_id"),
        # The manifest is in hash order, which mixes the labels.
        F.conv(F.substring("sha256_hash", 1, 15), 16, 10).cast("bigint").alias("row_number"),
        F.concat("sha256_hash", F.lit(".png")).alias("filename"),
        F.col("label").cast("string").alias("label"),
        "content",
    )
    write_landing(rows, folder).write.format("noop").mode("overwrite").save()


def export_curated_images(spark: SparkSession, tables_dir: str, folder: str | None = None, name: str = "curated") -> DataFrame:
    """Export the catalogue's passing images into a new dataset folder; one row per image with what became of it."""
    t = landing_tables(spark, tables_dir)
    found = materialize(deliverable_images(t.catalog_runs, t.catalog_images, t.object_store))
    export_images(found, t.object_store, folder or new_work_dir(spark, "dataset"), name)
    return found.select("sha256_hash", "label", "n_records", "status")
