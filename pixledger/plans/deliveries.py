"""Jobs over a landing area that has changed since its first ingest. Each is ``(spark, tables_dir, ...)``.

``tables_dir`` holds the first state of the landing area and, in the ``later_`` tables, the folders that
landed afterwards. A later folder replaces the whole folder of the same batch, or is a new batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.config import SKIPPED
from pixledger.operators import discovery as D
from pixledger.operators import objects as O
from pixledger.operators import reconcile
from pixledger.operators import records as R
from pixledger.plans import ingest as I
from pixledger.plans.catalog import Catalog
from pixledger.plans.catalog_jobs import new_catalog
from pixledger.session import materialize
from pixledger.sources.tables import LandingTables, current_landing, landing_tables, later_landing


def ingest_later_deliveries(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Compact ingest of the landing area before and after the later folders arrived.

    One row per batch with the second run's result. New batches are taken up, failed ones are tried
    again with the folder now present, and finished ones are skipped even if their folder changed.
    """
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    I.ingest_compact(t, cat, clock=cat.next_start())
    end = I.ingest_compact(current_landing(t), cat, clock=cat.next_start())
    later = t.later_batches.select("batch_id", F.lit("later").alias("delivery")).distinct()
    return end.join(later, "batch_id", "left").select(
        "batch_id", F.coalesce("delivery", F.lit("first")).alias("delivery"), *I.RESULT_COLUMNS[1:]
    )


def changed_batches(old: LandingTables, new: LandingTables, batches: DataFrame) -> DataFrame:
    """Those of ``batches`` whose folders differ in what stops them, their records or the bytes of a file.

    Equal records of both versions cancel out, so what is left over has changed. When a folder landed, who
    sent it and how its header is quoted make no difference.
    """
    changes = None
    for side, area in ((1, old), (-1, new)):
        area = I._chosen_batches(area, batches)
        records = reconcile.record_union(area.landing_batches, area.manifest_rows, area.landed_files, integrity=False)
        found = D.batch_discovery(area.landing_batches).select("batch_id", "error")
        rows = records.select("batch_id", "row_number", "filename", "label_raw", "metadata_present", "file_exists", "sha256")
        rows = rows.unionByName(found, allowMissingColumns=True).withColumn("side", F.lit(side))
        changes = rows if changes is None else changes.unionByName(rows)
    facts = [c for c in changes.columns if c != "side"]
    return changes.groupBy(*facts).agg(F.sum("side").alias("left_over")).where("left_over != 0").select("batch_id").distinct()


def rebuild_changed_batches(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Rebuild exactly those finished batches whose folder has really changed since.

    One row per redelivered batch that an ordinary rerun skips: whether its folder changed, and how its forced
    compact ingest from the later folder ended. Unchanged batches keep their result. A failed rebuild
    leaves the earlier records visible.
    """
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    I.ingest_compact(t, cat, clock=cat.next_start())
    rerun = I.ingest_compact(current_landing(t), cat, clock=cat.next_start())
    again = t.landing_batches.select("batch_id").join(t.later_batches.select("batch_id"), "batch_id", "left_semi")
    skipped = rerun.where(F.col("status") == SKIPPED).join(again, "batch_id", "left_semi").select(*I.RESULT_COLUMNS)
    later = later_landing(t)
    changed = materialize(changed_batches(t, later, materialize(skipped.select("batch_id"))))
    rebuilt = I.ingest_compact(I._chosen_batches(later, changed), cat, force=True, clock=cat.next_start())
    return (
        skipped.join(changed, "batch_id", "left_anti").withColumn("changed", F.lit(False))
        .unionByName(rebuilt.select(*I.RESULT_COLUMNS).withColumn("changed", F.lit(True)))
        .select("batch_id", "changed", *I.RESULT_COLUMNS[1:])
    )


def _audit_twice(t: LandingTables, cat: Catalog) -> list[tuple[DataFrame, DataFrame]]:
    """Audit ingests of the first landing area, then of the later folders alone; ledger rows and records of each."""
    runs = []
    for area in (t, later_landing(t)):
        records = I.landing_records(area, audit=True)
        runs.append((I.ingest_audit(area, cat, clock=cat.next_start(), records=records), records))
    return runs


def redelivery_rebuild(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Audit ingest of corrected folders over the catalogue of the first ones.

    One row per later folder: how its run ended, which delivery's records are visible now, their
    counts, and how many objects of the batch's first records no visible record needs any more. A
    failed run leaves the first records in place. Objects are never deleted.
    """
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    (first, _), (second, _) = _audit_twice(t, cat)
    later = second.select("batch_id", "status", F.col("run_id").alias("second_run"))
    visible = materialize(cat.visible("images").select("batch_id", "run_id", "sha256_hash", "validation_status"))
    counts = visible.groupBy("batch_id").agg(
        F.count("*").alias("total_records"), F.count_if(F.col("validation_status") == "PASSED").alias("passed_records")
    )
    runs = cat.committed_runs(I.AUDIT_METHOD)
    before = cat.table("images").join(first.select("batch_id", "run_id"), ["batch_id", "run_id"], "left_semi")
    before = before.join(later.select("batch_id"), "batch_id", "left_semi").where("sha256_hash IS NOT NULL")
    unused = (
        before.select("batch_id", "sha256_hash").distinct()
        .join(visible.where("sha256_hash IS NOT NULL").select("sha256_hash").distinct(), "sha256_hash", "left_anti")
        .groupBy("batch_id").agg(F.count("*").alias("unreferenced_objects"))
    )
    joined = later.join(runs, "batch_id", "left").join(counts, "batch_id", "left").join(unused, "batch_id", "left")
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id",
        "status",
        F.when(F.col("run_id") == F.col("second_run"), "later").when(F.col("run_id").isNotNull(), "first").alias("visible_delivery"),
        number("total_records").alias("total_records"),
        number("passed_records").alias("passed_records"),
        (number("total_records") - number("passed_records")).alias("failed_records"),
        number("unreferenced_objects").alias("unreferenced_objects"),
    )


def verify_objects_once(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """What two audit ingests found out about the objects that were stored before them.

    The first ingest that needs an object reads its bytes. Sound objects go into the catalogue's list of
    verified ones, which the next ingest trusts; damaged ones fail every batch that needs them.
    """
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    needed = None
    for run, (_, records) in enumerate(_audit_twice(t, cat)):
        paths = O.existing_files(R.with_record_columns(records)).select("object_path", "batch_id", F.lit(run).alias("run"))
        needed = paths if needed is None else needed.unionByName(paths)
    needed = materialize(needed.join(t.object_store.select("object_path"), "object_path", "left_semi"))
    sound = cat.table("verified_objects").select("object_path", F.lit(True).alias("sound")).distinct()
    failing = needed.join(sound, "object_path", "left_anti").groupBy("object_path").agg(
        F.sort_array(F.collect_set("batch_id")).alias("failed_batches")
    )
    paths = needed.groupBy("object_path").agg(F.min("run").alias("run"))
    return paths.join(failing, "object_path", "left").select(
        "object_path",
        F.when(F.col("run") == 0, "first").otherwise("later").alias("checked_in"),
        F.col("failed_batches").isNull().alias("sound"),
        F.coalesce("failed_batches", F.array().cast("array<string>")).alias("failed_batches"),
    )


def object_store_repair(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Restore missing and damaged objects from any copy of the right bytes.

    One row per broken object, repaired or not. The store only ever grows: right bytes are appended
    beside damaged ones and shown instead of them, so readers see each object whole at any moment.
    """
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    store = cat.table("object_store")
    audit = O.store_audit(cat.table("object_registry"), store)
    broken = audit.where(F.col("state").isin("missing_file", "hash_mismatch"))
    broken = broken.select("object_path", "path_hash", F.col("state").alias("problem"))
    plan = materialize(O.repair_plan(materialize(broken), store, t.landed_files))
    cat.append("object_repairs", O.repaired_objects(plan, store, t.landed_files, I.now_utc()))
    source = F.when(F.col("stored_copy").isNotNull(), "object_store").when(F.col("landed_copy").isNotNull(), "landed_files")
    return plan.select(
        "object_path", "path_hash", "problem", source.isNotNull().alias("repaired"), source.alias("restored_from")
    )
