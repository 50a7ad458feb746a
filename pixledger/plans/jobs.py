"""Read-only jobs over the landing tables: one function per question, each ``(spark, tables_dir)``.

``tables_dir`` holds ``<name>.parquet`` for the landing and catalogue tables. Each job builds one
DataFrame plan; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.config import DEFAULT_SIZE, PIPELINE_VERSION, profile_named
from pixledger.operators import checks as C
from pixledger.operators import discovery as D
from pixledger.operators import ledger as L
from pixledger.operators import objects as O
from pixledger.operators import reconcile as RC
from pixledger.operators import records as R
from pixledger.operators import scan as S
from pixledger.plans import reports as REP
from pixledger.sources.tables import LandingTables, landing_tables


def _t(spark: SparkSession, tables_dir: str) -> LandingTables:
    return landing_tables(spark, tables_dir)


def _records(t: LandingTables, integrity: bool = True, content: bool = True) -> DataFrame:
    return R.records(t.landing_batches, t.manifest_rows, t.landed_files, integrity and content, content)


def _judged(t: LandingTables, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """Records with both verdicts; unused columns are pruned by the optimizer."""
    return C.with_zones(C.with_audit_verdict(C.with_compact_verdict(_records(t)), size))


def _events(judged: DataFrame) -> DataFrame:
    return judged.select("image_id", "batch_id", F.inline("events"))


# -- sources ---------------------------------------------------------------------------------------


def batch_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.batch_discovery(_t(spark, tables_dir).landing_batches).select("batch_id", "usable", "error")


def manifest_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.manifest_schema_check(_t(spark, tables_dir).landing_batches)


def manifest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.manifest_scan(t.landing_batches, t.manifest_rows).select(
        "batch_id", "row_number", "filename", "label_raw"
    )


def object_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.object_scan(t.landing_batches, t.landed_files)


def record_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union(spark, tables_dir, content=False).select(
        "batch_id", "row_number", "filename", "label_raw", "metadata_present"
    )


def missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.missing_files(_union(spark, tables_dir, content=False))


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.orphan_files(_union(spark, tables_dir, content=False))


# -- per-file and per-record columns ---------------------------------------------------------------


def content_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.content_hash(_t(spark, tables_dir).landed_files)


def image_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.file_facts(_t(spark, tables_dir).landed_files).select("batch_id", "filename", "width", "height")


def image_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.file_facts(_t(spark, tables_dir).landed_files).select(
        "batch_id", "filename", "header_readable", "intact"
    )


def object_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pixledger.functions.identity import object_path as path_of

    facts = S.file_facts(_t(spark, tables_dir).landed_files)
    return facts.select("batch_id", "filename", path_of(F.col("sha256"), F.col("filename")).alias("object_path"))


def record_id_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = R.with_record_columns(_union(spark, tables_dir, content=False))
    return recs.select("batch_id", "row_number", F.col("compact_id").alias("image_id"))


def record_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = R.with_record_columns(_union(spark, tables_dir, content=False))
    return recs.select("batch_id", "row_number", "image_id")


def _union(spark: SparkSession, tables_dir: str, integrity: bool = True, content: bool = True) -> DataFrame:
    """The record union; without ``content`` from names alone."""
    t = _t(spark, tables_dir)
    return RC.record_union(t.landing_batches, t.manifest_rows, t.landed_files, integrity and content, content)


def label_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = R.with_record_columns(_union(spark, tables_dir, content=False))
    return recs.select("batch_id", "row_number", "label")


def provenance_stamp(
    spark: SparkSession, tables_dir: str, profile: str = "audit", clock: dt.datetime | None = None
) -> DataFrame:
    prof = profile_named(profile)
    now = (clock or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)
    recs = R.with_record_columns(_union(spark, tables_dir, content=False))
    return recs.select(
        "batch_id",
        "row_number",
        "source_path",
        F.lit(PIPELINE_VERSION).alias("pipeline_version"),
        F.lit(prof.ingestion_method).alias("ingestion_method"),
        F.lit(now).cast("timestamp").alias("ingestion_timestamp"),
    )


def zone_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _judged(_t(spark, tables_dir)).select(
        "batch_id", "row_number", "raw_object_path", "curated_object_path", "quarantine_object_path"
    )


# -- checks and verdicts ---------------------------------------------------------------------------


def duplicate_filenames(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(_t(spark, tables_dir), content=False)
    return recs.select("batch_id", "row_number", F.col("dup_filename").alias("is_duplicate"))


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(_t(spark, tables_dir), integrity=False)
    return recs.filter(F.col("file_exists")).select("batch_id", "row_number", "sha256", F.col("dup_content").alias("is_duplicate"))


def presence_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.presence_checks(_union(spark, tables_dir, content=False))


def label_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.label_checks(R.with_record_columns(_union(spark, tables_dir, content=False)))


def image_checks(
    spark: SparkSession, tables_dir: str, profile: str = "audit", width: int = 28, height: int = 28
) -> DataFrame:
    return C.image_checks(_union(spark, tables_dir), profile_named(profile).is_audit, (width, height))


def compact_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = C.with_compact_verdict(_records(_t(spark, tables_dir), integrity=False))
    return recs.select(
        "batch_id",
        "row_number",
        "failure_reasons",
        "reason_codes",
        F.col("compact_status").alias("validation_status"),
        "content_hash",
    )


def validation_events(spark: SparkSession, tables_dir: str, width: int = 28, height: int = 28) -> DataFrame:
    judged = C.with_audit_verdict(_records(_t(spark, tables_dir)), (width, height))
    return _events(judged)


def audit_verdict(spark: SparkSession, tables_dir: str, width: int = 28, height: int = 28) -> DataFrame:
    judged = C.with_audit_verdict(_records(_t(spark, tables_dir)), (width, height))
    return judged.select(
        "image_id", "batch_id", F.col("audit_status").alias("validation_status"), "failure_reason", "failed_checks"
    )


def profile_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged(_t(spark, tables_dir))
    differ = (F.col("compact_status") == C.PASS) != (F.col("audit_status") == C.PASSED)
    return judged.filter(differ).select(
        "batch_id",
        "row_number",
        F.col("compact_status").alias("compact_status"),
        F.col("audit_status").alias("audit_status"),
        F.col("reason_codes").alias("compact_codes"),
        F.col("failed_checks").alias("audit_checks"),
    )


# -- objects ---------------------------------------------------------------------------------------


def object_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = R.with_record_columns(_union(spark, tables_dir, integrity=False))
    return O.first_seen(recs)


def object_conflict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    recs = R.with_record_columns(RC.record_union(t.landing_batches, t.manifest_rows, t.landed_files, integrity=False))
    return O.conflicts(recs, t.object_store)


def object_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return O.store_audit(t.object_registry, t.object_store)


# -- ledger ----------------------------------------------------------------------------------------


def batch_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.batch_state(_t(spark, tables_dir).run_ledger)


def skip_processed(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    t = _t(spark, tables_dir)
    return L.skip_decisions(t.landing_batches, t.run_ledger, force)


def schema_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.backfill_provenance(_t(spark, tables_dir).run_ledger).select(
        "run_id", "batch_id", "status", "pipeline_version", "ingestion_method"
    )


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_history(_t(spark, tables_dir).run_ledger)


def recent_batches(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return L.recent_batches(_t(spark, tables_dir).run_ledger, k)


def recent_runs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return L.recent_runs(_t(spark, tables_dir).run_ledger, k)


def request_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return L.request_dedup(t.batch_requests, t.landing_batches)


def request_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return L.request_backlog(t.batch_requests, t.landing_batches, t.run_ledger)


# -- reports ---------------------------------------------------------------------------------------


def batch_summary(spark: SparkSession, tables_dir: str, profile: str = "audit") -> DataFrame:
    t = _t(spark, tables_dir)
    if profile_named(profile).is_audit:
        judged = C.with_audit_verdict(_records(t))
        passed = F.col("audit_status") == C.PASSED
    else:
        judged = C.with_compact_verdict(_records(t, integrity=False))
        passed = F.col("compact_status") == C.PASS
    return REP.batch_summary(D.usable_batches(t.landing_batches), judged, passed)


def validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.validation_counts(C.with_audit_verdict(_records(_t(spark, tables_dir))))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.label_distribution(C.with_audit_verdict(_records(_t(spark, tables_dir))))


def daily_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.daily_quality_trend(C.with_audit_verdict(_records(_t(spark, tables_dir))))


def label_balance_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the class balance of passing records moves from one landing day to the next."""
    return REP.label_balance_drift(C.with_audit_verdict(_records(_t(spark, tables_dir))))


def shared_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.shared_hashes(_union(spark, tables_dir, integrity=False))


def cross_batch_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.cross_batch_reuse(_union(spark, tables_dir, integrity=False))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.label_conflicts(R.with_record_columns(_union(spark, tables_dir, integrity=False)))


def curated_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.curated_dataset(C.with_audit_verdict(_records(_t(spark, tables_dir))))


def failure_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.failure_reason_breakdown(_events(C.with_audit_verdict(_records(_t(spark, tables_dir)))))


def quarantine_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged(_t(spark, tables_dir))
    return judged.filter(F.col("quarantine_object_path").isNotNull()).select(
        "image_id", "batch_id", "filename", "quarantine_object_path", "failed_checks"
    )


def catalog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    judged = C.with_audit_verdict(_records(t))
    return REP.catalog_reconciliation(D.usable_batches(t.landing_batches), judged, _events(judged))


def orphan_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    recs = _records(t, content=False)
    files = S.object_scan(t.landing_batches, t.landed_files)
    return REP.orphan_missing_report(D.usable_batches(t.landing_batches), recs, files)


def record_listing(spark: SparkSession, tables_dir: str, k: int = 20, batch_id: str | None = None) -> DataFrame:
    return REP.record_listing(C.with_audit_verdict(_records(_t(spark, tables_dir))), k, batch_id)


def dimension_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.dimension_histogram(S.file_facts(_t(spark, tables_dir).landed_files))


def approx_distinct_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REP.approx_distinct_hashes(S.file_facts(_t(spark, tables_dir).landed_files))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    sizes = S.file_column(_t(spark, tables_dir).landed_files, "size_bytes", F.col("size_bytes"))
    return REP.approx_size_quantiles(sizes)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    manifest = S.manifest_scan(t.landing_batches, t.manifest_rows)
    return REP.late_files(t.landing_batches, S.file_facts(t.landed_files), manifest)


def uploader_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploader (NULL when unknown): usable batches, records and the audit pass rate.

    Shows which sources send data that fails, so they can be contacted before their next drop.
    """
    t = _t(spark, tables_dir)
    usable = D.usable_batches(t.landing_batches).select("batch_id")
    uploaders = t.landing_batches.select("batch_id", "uploader").join(usable, "batch_id", "left_semi")
    return REP.uploader_quality(uploaders, C.with_audit_verdict(_records(t)))


def compact_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable batch and compact reason code: how many records carry that code."""
    judged = C.with_compact_verdict(_records(_t(spark, tables_dir), integrity=False))
    return REP.reason_counts(judged)
