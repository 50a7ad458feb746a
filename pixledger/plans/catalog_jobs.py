"""Jobs that write a catalogue, and reports that need one. Each is ``(spark, tables_dir, ...)``.

``tables_dir`` holds the landing tables and the state an earlier catalogue left behind
(``run_ledger``, ``object_registry``, ``object_store``). Every job writes into a new catalogue
folder under the session's shared folder, layered over that state, and returns a DataFrame read
from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.config import DEFAULT_SIZE
from pixledger.functions.identity import path_prefix
from pixledger.operators import checks as C
from pixledger.operators import discovery as D
from pixledger.operators import objects as O
from pixledger.operators import records as R
from pixledger.plans import ingest as I
from pixledger.plans.catalog import Catalog
from pixledger.plans.reports import top_referenced
from pixledger.session import materialize, new_work_dir
from pixledger.sources.tables import landing_tables


def new_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> Catalog:
    """A catalogue layered over the state tables in ``tables_dir``; a new folder unless given."""
    return Catalog(spark, root or new_work_dir(spark, "catalog"), base=tables_dir)


def _result(end: DataFrame) -> DataFrame:
    return end.select(*I.RESULT_COLUMNS)


def ingest_compact(spark: SparkSession, tables_dir: str, force: bool = False, catalog: str | None = None) -> DataFrame:
    """Compact ingest of every landed batch; one status row per batch."""
    t = landing_tables(spark, tables_dir)
    return _result(I.ingest_compact(t, new_catalog(spark, tables_dir, catalog), force=force))


def forced_rebuild(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Compact ingest of every landed batch even if done before; its records replace the old ones."""
    return ingest_compact(spark, tables_dir, force=True, catalog=catalog)


def run_audit(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """The ledger rows a compact ingest appends, one per landing batch."""
    t = landing_tables(spark, tables_dir)
    end = I.ingest_compact(t, new_catalog(spark, tables_dir, catalog))
    return end.drop("seq", "input_dir", "output_dir")


def validate_only_run(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Dry run of the compact ingest: the record rows it writes; no object bytes are stored."""
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    end = I.ingest_compact(t, cat, validate_only=True)
    runs = end.select("batch_id", "run_id")
    rows = cat.table("records").join(runs, ["batch_id", "run_id"], "left_semi")
    return rows.select(
        "image_id",
        "batch_id",
        "validation_status",
        F.transform("failure_reasons", lambda r: F.substring_index(r, ":", 1)).alias("reason_codes"),
        "object_path",
    )


def ingest_audit(
    spark: SparkSession, tables_dir: str, width: int = DEFAULT_SIZE[0], height: int = DEFAULT_SIZE[1],
    catalog: str | None = None,
) -> DataFrame:
    """Audit ingest of every landed batch; one status row per batch."""
    t = landing_tables(spark, tables_dir)
    return _result(I.ingest_audit(t, new_catalog(spark, tables_dir, catalog), (width, height)))


def ingest_many_batches(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """The audit images table after one job ingests every landed batch, objects shared."""
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    I.ingest_audit(t, cat)
    return cat.visible("images").select(
        "image_id",
        "batch_id",
        "filename",
        "label",
        "width",
        "height",
        "sha256_hash",
        "validation_status",
        "failure_reason",
        "raw_object_path",
        "curated_object_path",
        "quarantine_object_path",
    )


def batch_replace(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Ingest every batch with the audit profile, then rebuild the first usable batch alone.

    Returns the visible images rows per batch and run afterwards: the rebuilt batch shows only
    the second run's records, every other batch its first run's, and the object registry and
    earlier runs are untouched.
    """
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    I.ingest_audit(t, cat)
    first = (
        D.usable_batches(t.landing_batches).agg(F.min("batch_id").alias("batch_id")).filter(F.col("batch_id").isNotNull())
    )
    I.ingest_audit(I._chosen_batches(t, first), cat)
    images = cat.visible("images")
    return images.groupBy("batch_id", "run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("validation_status") == C.PASSED).alias("passed_records"),
    )


def object_store_write(spark: SparkSession, tables_dir: str, profile: str = "audit", catalog: str | None = None) -> DataFrame:
    """Store each needed object once under its content address; one row per path, created or reused."""
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    needed = I.needed_objects(t, cat, profile == "audit")
    return I.store_objects(cat, needed, t.landed_files, I.now_utc())


def object_registry_merge(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """The object registry after an audit ingest: old rows unchanged, unseen hashes added."""
    t = landing_tables(spark, tables_dir)
    cat = new_catalog(spark, tables_dir, catalog)
    I.ingest_audit(t, cat)
    old = t.object_registry.select("sha256_hash").withColumn("_old", F.lit(True))
    return cat.table("object_registry").join(old, "sha256_hash", "left").select(
        "sha256_hash",
        "object_path",
        "original_filename",
        "first_seen_batch_id",
        "first_seen_image_id",
        F.col("_old").isNull().alias("is_new"),
        "created_at",
        "run_id",
    )


def recover_interrupted_runs(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Close runs left RUNNING as FAILED in the ledger; say which batches need another run."""
    return I.recover_interrupted(new_catalog(spark, tables_dir, catalog))


# -- reports that depend on what an ingest would store ---------------------------------------------


def _audit_needed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Records of usable batches, and the per-path store plan of an audit ingest (nothing written)."""
    t = landing_tables(spark, tables_dir)
    recs = materialize(R.records(t.landing_batches, t.manifest_rows, t.landed_files, integrity=False))
    ok = recs.join(O.conflicted_batches(recs, t.object_store), "batch_id", "left_anti")
    needed = O.existing_files(ok).select("object_path", "sha256", "size_bytes", "batch_id", "filename")
    return recs, O.store_plan(needed, t.object_store)


def storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object-store paths, bytes and new paths per two-hex-digit prefix after an audit ingest."""
    t = landing_tables(spark, tables_dir)
    _, plan = _audit_needed(spark, tables_dir)
    stored = t.object_store.select(
        "object_path", F.length("content").cast("bigint").alias("bytes"), F.lit(False).alias("new")
    )
    created = plan.filter(F.col("created")).select("object_path", F.col("size_bytes").alias("bytes"), F.lit(True).alias("new"))
    return (
        stored.unionByName(created)
        .groupBy(path_prefix(F.col("object_path")).alias("prefix"))
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.count_if("new").alias("new_objects"),
        )
    )


def dedup_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable batch: bytes of its files, bytes it newly stores, and the difference saved."""
    t = landing_tables(spark, tables_dir)
    recs = materialize(R.records(t.landing_batches, t.manifest_rows, t.landed_files, integrity=False))
    files = O.existing_files(recs)
    per_batch_files = files.groupBy("batch_id").agg(F.sum("size_bytes").alias("file_bytes"))
    paths = files.groupBy("object_path").agg(
        F.min("batch_id").alias("batch_id"), F.any_value("size_bytes").alias("size_bytes")
    )
    stored = t.object_store.select("object_path")
    new_paths = paths.join(stored, "object_path", "left_anti")
    per_batch_new = new_paths.groupBy("batch_id").agg(F.sum("size_bytes").alias("new_bytes"))
    out = (
        D.usable_batches(t.landing_batches)
        .select("batch_id")
        .join(per_batch_files, "batch_id", "left")
        .join(per_batch_new, "batch_id", "left")
    )
    file_bytes = F.coalesce(F.col("file_bytes"), F.lit(0)).cast("bigint")
    new_bytes = F.coalesce(F.col("new_bytes"), F.lit(0)).cast("bigint")
    return out.select("batch_id", file_bytes.alias("file_bytes"), new_bytes.alias("new_bytes"), (file_bytes - new_bytes).alias("saved_bytes"))


def object_reference_counts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k objects of the merged registry with most referencing records (zero allowed)."""
    t = landing_tables(spark, tables_dir)
    recs = materialize(R.records(t.landing_batches, t.manifest_rows, t.landed_files, integrity=False))
    registry = _merged_registry(recs, t)
    return top_referenced(registry, recs, k)


def _merged_registry(recs: DataFrame, t) -> DataFrame:
    """object_registry plus first-seen rows of unseen hashes from batches without conflicts."""
    ok = recs.join(O.conflicted_batches(recs, t.object_store), "batch_id", "left_anti")
    fresh = O.first_seen(ok).join(t.object_registry.select("sha256_hash"), "sha256_hash", "left_anti")
    cols = ["sha256_hash", "object_path", "original_filename", "first_seen_batch_id", "first_seen_image_id"]
    return t.object_registry.select(*cols).unionByName(fresh.select(*cols))


def record_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per audit record: source, object, first-seen batch, whether bytes were reused, verdict."""
    t = landing_tables(spark, tables_dir)
    recs = materialize(R.records(t.landing_batches, t.manifest_rows, t.landed_files))
    judged = C.with_zones(C.with_audit_verdict(recs))
    registry = _merged_registry(recs, t).select(F.col("sha256_hash").alias("sha256"), "first_seen_batch_id")
    first = O.first_seen(recs).select(F.col("sha256_hash").alias("sha256"), F.col("first_seen_image_id").alias("_first_id"))
    old = t.object_registry.select(F.col("sha256_hash").alias("sha256"), F.lit(True).alias("_old"))
    joined = judged.join(registry, "sha256", "left").join(first, "sha256", "left").join(old, "sha256", "left")
    reused = F.col("file_exists") & (
        F.coalesce(F.col("_old"), F.lit(False)) | (F.col("image_id") != F.col("_first_id"))
    )
    return joined.select(
        "image_id",
        "batch_id",
        "source_path",
        F.when(F.col("file_exists"), F.col("sha256")).alias("sha256"),
        "raw_object_path",
        F.when(F.col("file_exists"), F.col("first_seen_batch_id")).alias("first_seen_batch_id"),
        F.coalesce(reused, F.lit(False)).alias("reused"),
        F.col("audit_status").alias("validation_status"),
        "failed_checks",
    )


# -- sample preparation -----------------------------------------------------------------------------


def seeded_sample(
    spark: SparkSession, tables_dir: str, n_batches: int = 3, sample_size: int = 30, seed: int = 42, prefix: str = "batch"
) -> DataFrame:
    """(batch_id, key, label) of each seeded sample batch drawn from the pixel table."""
    from pixledger.plans.prepare import seeded_sample as draw

    return draw(landing_tables(spark, tables_dir).digit_pixels, n_batches, sample_size, seed, prefix)


def batch_export(spark: SparkSession, tables_dir: str, batch_id: str = "batch_export", landing: str | None = None) -> DataFrame:
    """Every pixel row as one landing batch: PNG files and an ordered manifest, written as folders."""
    from pixledger.plans.prepare import EXPORT_COLUMNS, export_rows
    from pixledger.sources.folders import write_landing

    rows = materialize(export_rows(landing_tables(spark, tables_dir).digit_pixels, F.lit(batch_id)))
    write_landing(rows, landing or new_work_dir(spark, "landing")).collect()
    return rows.select(*EXPORT_COLUMNS)


def prepare_sample_batches(
    spark: SparkSession, tables_dir: str, n_batches: int = 3, sample_size: int = 30, seed: int = 42,
    prefix: str = "batch", landing: str | None = None, shared_seed: bool = False,
) -> DataFrame:
    """Seeded sample batches exported as landing folders; one row per exported image."""
    from pixledger.plans.prepare import export_rows, seeded_sample as draw
    from pixledger.sources.folders import write_landing

    pixels = landing_tables(spark, tables_dir).digit_pixels
    picked = draw(pixels, n_batches, sample_size, seed, prefix, shared_seed).select("batch_id", "key")
    rows = materialize(export_rows(picked.join(pixels, "key")))
    write_landing(rows, landing or new_work_dir(spark, "landing")).collect()
    return rows.select("batch_id", "row_number", "filename", "key", "label")


def shared_seed_reuse(
    spark: SparkSession, tables_dir: str, n_batches: int = 3, sample_size: int = 30, seed: int = 42, prefix: str = "batch"
) -> DataFrame:
    """Ingest sample batches that all hold the same images into an empty catalogue.

    One row per batch with how many objects it stored and how many an earlier batch had stored.
    """
    from pixledger.sources.folders import read_landing

    landing = new_work_dir(spark, "landing")
    prepare_sample_batches(spark, tables_dir, n_batches, sample_size, seed, prefix, landing, shared_seed=True)
    cat = Catalog(spark, new_work_dir(spark, "catalog"))
    end = I.ingest_audit(read_landing(spark, landing), cat)
    used = cat.visible("images").where("sha256_hash IS NOT NULL").select("batch_id", "sha256_hash").distinct()
    created = F.col("first_seen_batch_id") == F.col("batch_id")
    objects = used.join(cat.table("object_registry").select("sha256_hash", "first_seen_batch_id"), "sha256_hash").groupBy("batch_id").agg(
        F.count_if(created).alias("created_objects"), F.count_if(~created).alias("reused_objects")
    )
    return end.select("batch_id", "total_records", "passed_records").join(objects, "batch_id", "left").na.fill(0)


def object_files_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every object of the store written as a file under its content address, once.

    Returns one row per stored path with whether this job wrote it; a rerun into the same folder
    writes nothing.
    """
    from pixledger.sources.folders import export_objects

    target = folder or new_work_dir(spark, "objects")
    return materialize(export_objects(landing_tables(spark, tables_dir).object_store, target))
