"""Ingestion jobs: landing batches into a catalogue, all batches in one Spark job.

Both profiles follow the same shape:

1. decide per batch what happens (skip, fail, process) and give each attempt a run id;
2. append a ``RUNNING`` ledger row for every attempt, so a crash is visible afterwards;
3. build and check the records of the batches to process, and write the narrow result once;
4. store the needed object bytes (each path once, never overwriting) and, for audit, register
   unseen hashes;
5. write the record rows under their run's folder;
6. append the finished ledger rows; only now do the new records become the visible ones.

No step loops over batches on the driver: every step is one DataFrame plan keyed by batch_id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.config import (
    AUDIT_METHOD,
    COMPACT_METHOD,
    COMPLETED,
    COMPLETED_WITH_FAILURES,
    DEFAULT_SIZE,
    FAILED,
    PIPELINE_VERSION,
    RUNNING,
    SKIPPED,
)
from pixledger.functions.identity import path_hash
from pixledger.operators import checks as C
from pixledger.operators import discovery as D
from pixledger.operators import ledger as L
from pixledger.operators import objects as O
from pixledger.operators import records as R
from pixledger.plans.catalog import Catalog
from pixledger.session import materialize
from pixledger.sources.tables import LandingTables

RESULT_COLUMNS = ["batch_id", "status", "total_records", "passed_records", "failed_records"]
CONFLICT_MESSAGE = "object store conflict: a stored object holds other bytes than its address"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class RunContext:
    """What one ingestion job stamps on its rows: clock, run-id salt and flags."""

    started_at: dt.datetime
    salt: str
    validate_only: bool = False
    force: bool = False

    @staticmethod
    def new(clock: dt.datetime | None = None, salt: str | None = None, **flags) -> "RunContext":
        start = (clock or now_utc()).replace(microsecond=0)
        return RunContext(start, salt or uuid.uuid4().hex, **flags)

    def run_id(self, batch_id: Column) -> Column:
        """``<batch_id>-<12 hex>``: new for every job, the same for a batch within one job."""
        digest = F.sha2(F.concat_ws(":", F.lit(self.salt), batch_id), 256)
        return F.concat(batch_id, F.lit("-"), F.substring(digest, 1, 12))


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _ledger_rows(
    attempts: DataFrame, ctx: RunContext, method: str, status: Column, counts: list[Column], done: dt.datetime | None,
    error: Column, seq: int,
) -> DataFrame:
    total, passed, failed = counts
    return attempts.select(
        "run_id",
        "batch_id",
        "input_dir",
        "output_dir",
        status.alias("status"),
        F.lit(ctx.validate_only).alias("validate_only"),
        F.lit(ctx.force).alias("force"),
        total.cast("bigint").alias("total_records"),
        passed.cast("bigint").alias("passed_records"),
        failed.cast("bigint").alias("failed_records"),
        _ts(ctx.started_at).alias("started_at"),
        (_ts(done) if done else F.lit(None).cast("timestamp")).alias("completed_at"),
        error.alias("error_message"),
        F.lit(PIPELINE_VERSION).alias("pipeline_version"),
        F.lit(method).alias("ingestion_method"),
        F.lit(seq).cast("bigint").alias("seq"),
    )


def _start(attempts: DataFrame, ctx: RunContext, cat: Catalog, method: str) -> None:
    zero = F.lit(0)
    cat.append(
        "run_ledger",
        _ledger_rows(attempts, ctx, method, F.lit(RUNNING), [zero, zero, zero], None, F.lit(None).cast("string"), 1),
    )


def _attempts(t: LandingTables, cat: Catalog, ctx: RunContext, decisions: DataFrame | None) -> DataFrame:
    """One row per landing batch: run id, folders, usability, error and the skip decision."""
    found = D.batch_discovery(t.landing_batches)
    out = found.select(
        "batch_id",
        ctx.run_id(F.col("batch_id")).alias("run_id"),
        F.concat_ws("/", "landing_root", "batch_id").alias("input_dir"),
        F.lit(cat.root).alias("output_dir"),
        "usable",
        "error_message",
    )
    if decisions is None:
        out = out.withColumn("decision", F.lit("process"))
        for c in ("skip_total", "skip_passed", "skip_failed"):
            out = out.withColumn(c, F.lit(None).cast("bigint"))
        return out
    skip = decisions.select(
        "batch_id",
        "decision",
        F.col("total_records").alias("skip_total"),
        F.col("passed_records").alias("skip_passed"),
        F.col("failed_records").alias("skip_failed"),
    )
    return out.join(skip, "batch_id", "left")


def _chosen_batches(t: LandingTables, batches: DataFrame) -> LandingTables:
    """The same tables, with batches and files cut to ``batches`` (a batch_id column).

    Files of other batches are dropped as they are read, before their bytes are hashed or shuffled.
    """
    return t.replaced(
        landing_batches=t.landing_batches.join(batches, "batch_id", "left_semi"),
        landed_files=t.landed_files.join(batches, "batch_id", "left_semi"),
    )


def landing_records(t: LandingTables, audit: bool) -> DataFrame:
    """The records of every usable batch, written once for all ingests of some of these batches.

    Compact ingests need no audit of the image data behind the header.
    """
    chosen = _chosen_batches(t, t.landing_batches.select("batch_id"))
    return R.written_records(chosen.landing_batches, chosen.manifest_rows, chosen.landed_files, integrity=audit)


def store_objects(cat: Catalog, needed: DataFrame, landed_files: DataFrame, stored_at: dt.datetime) -> DataFrame:
    """Store the bytes of every needed path that the store lacks; report created or reused.

    ``needed`` has (object_path, sha256, size_bytes, batch_id, filename). An existing path is
    never rewritten, whatever it holds. Only one source file per created path carries its bytes
    through the shuffle.
    """
    plan = materialize(O.store_plan(needed, cat.table("object_store")), "zstd")
    cat.append("object_store", O.created_objects(plan, landed_files, stored_at))
    return plan.select("object_path", "sha256", "size_bytes", "created")


def _finish(
    attempts: DataFrame, counts: DataFrame, ctx: RunContext, cat: Catalog, method: str, failed_batches: DataFrame | None
) -> DataFrame:
    """Append the finished ledger rows and return one result row per attempted batch."""
    rows = attempts.join(counts, "batch_id", "left")
    if failed_batches is not None:
        rows = rows.join(failed_batches.withColumn("_conflict", F.lit(True)), "batch_id", "left")
    else:
        rows = rows.withColumn("_conflict", F.lit(None).cast("boolean"))
    skipped = F.col("decision") == "skip"
    broken = ~F.col("usable") | F.coalesce(F.col("_conflict"), F.lit(False))
    total = F.coalesce(F.col("_total"), F.lit(0))
    passed = F.coalesce(F.col("_passed"), F.lit(0))
    status = (
        F.when(skipped, F.lit(SKIPPED))
        .when(broken, F.lit(FAILED))
        .when(total > passed, F.lit(COMPLETED_WITH_FAILURES))
        .otherwise(F.lit(COMPLETED))
    )
    count_cols = [
        F.when(skipped, F.col("skip_total")).when(broken, F.lit(0)).otherwise(total),
        F.when(skipped, F.col("skip_passed")).when(broken, F.lit(0)).otherwise(passed),
        F.when(skipped, F.col("skip_failed")).when(broken, F.lit(0)).otherwise(total - passed),
    ]
    error = F.when(~skipped & ~F.col("usable"), F.col("error_message")).when(
        ~skipped & F.coalesce(F.col("_conflict"), F.lit(False)), F.lit(CONFLICT_MESSAGE)
    )
    done = max(now_utc(), ctx.started_at)
    end = materialize(_ledger_rows(rows, ctx, method, status, count_cols, done, error, 2))
    cat.append("run_ledger", end)
    return end


def ingest_compact(
    t: LandingTables,
    cat: Catalog,
    force: bool = False,
    validate_only: bool = False,
    clock: dt.datetime | None = None,
    salt: str | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """Compact ingest of every landing batch. Returns the finished ledger rows, one per batch.

    Finished batches are skipped unless ``force``; dry runs (``validate_only``) write records and
    runs but store no bytes, and never make a later real run skip. ``records`` are the
    ``landing_records`` of these batches or more, if they are known already.
    """
    ctx = RunContext.new(clock, salt, validate_only=validate_only, force=force)
    compact_runs = cat.runs().filter(F.coalesce(F.col("ingestion_method"), F.lit(COMPACT_METHOD)) == COMPACT_METHOD)
    decisions = L.skip_decisions(t.landing_batches, compact_runs, force)
    attempts = materialize(_attempts(t, cat, ctx, decisions))
    _start(attempts, ctx, cat, COMPACT_METHOD)

    todo = attempts.filter((F.col("decision") == "process") & F.col("usable")).select("batch_id", "run_id")
    chosen = _chosen_batches(t, todo.select("batch_id"))
    if records is None:
        records = landing_records(chosen, audit=False)
    recs = C.with_compact_verdict(R.with_record_columns(records.join(todo, "batch_id")))
    passed = F.col("compact_status") == C.PASS
    if not validate_only:
        needed = recs.filter(passed).select("object_path", "sha256", "size_bytes", "batch_id", "filename")
        store_objects(cat, needed, chosen.landed_files, ctx.started_at)

    stored_path = F.when(passed & F.lit(not validate_only), F.col("object_path"))
    cat.append(
        "records",
        recs.select(
            F.col("compact_id").alias("image_id"),
            F.col("filename").alias("source_filename"),
            "label",
            F.col("width").alias("image_width"),
            F.col("height").alias("image_height"),
            "content_hash",
            stored_path.alias("object_path"),
            _ts(ctx.started_at).alias("ingestion_timestamp"),
            F.col("compact_status").alias("validation_status"),
            "failure_reasons",
            F.lit(PIPELINE_VERSION).alias("pipeline_version"),
            F.lit(COMPACT_METHOD).alias("ingestion_method"),
            "row_number",
            "batch_id",
            "run_id",
        ),
    )
    counts = recs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_total"), F.count_if(passed).alias("_passed"))
    return _finish(attempts, counts, ctx, cat, COMPACT_METHOD, None)


def ingest_audit(
    t: LandingTables,
    cat: Catalog,
    size: tuple[int, int] = DEFAULT_SIZE,
    clock: dt.datetime | None = None,
    salt: str | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """Audit ingest of every landing batch: always rebuilt, every existing file stored.

    A batch that needs an object path already stored with other bytes fails as a whole before
    any byte is written; the stored object is left as it is. ``records`` are the
    ``landing_records`` of these batches or more, if they are known already.
    """
    ctx = RunContext.new(clock, salt)
    attempts = materialize(_attempts(t, cat, ctx, None))
    _start(attempts, ctx, cat, AUDIT_METHOD)

    todo = attempts.filter(F.col("usable")).select("batch_id", "run_id")
    chosen = _chosen_batches(t, todo.select("batch_id"))
    if records is None:
        records = landing_records(chosen, audit=True)
    recs = C.with_zones(C.with_audit_verdict(R.with_record_columns(records.join(todo, "batch_id")), size))
    verified = cat.table("verified_objects")
    checked = materialize(O.unchecked_hashes(recs, cat.table("object_store"), verified))
    damaged = materialize(checked.filter(F.col("stored_sha256") != path_hash(F.col("object_path"))))
    conflicted = materialize(O.batches_in_conflict(recs, damaged))
    ok = recs.join(conflicted, "batch_id", "left_anti")

    needed = O.existing_files(ok).select("object_path", "sha256", "size_bytes", "batch_id", "filename")
    stored = store_objects(cat, needed, chosen.landed_files, ctx.started_at)
    sound = checked.filter(F.col("stored_sha256") == path_hash(F.col("object_path"))).select("object_path", F.col("stored_sha256").alias("sha256"))
    written = stored.filter("created").select("object_path", "sha256")
    cat.append("verified_objects", sound.unionByName(written).withColumn("verified_at", _ts(ctx.started_at)))

    registry = cat.table("object_registry")
    fresh = O.first_seen(ok).join(registry.select("sha256_hash"), "sha256_hash", "left_anti")
    cat.append(
        "object_registry",
        fresh.join(todo.withColumnRenamed("batch_id", "first_seen_batch_id"), "first_seen_batch_id").select(
            "sha256_hash",
            "object_path",
            "original_filename",
            "first_seen_batch_id",
            "first_seen_image_id",
            _ts(ctx.started_at).alias("created_at"),
            "run_id",
        ),
    )

    cat.append(
        "images",
        ok.select(
            "image_id",
            "filename",
            "label",
            "width",
            "height",
            "sha256",
            "source_path",
            "raw_object_path",
            "curated_object_path",
            "quarantine_object_path",
            _ts(ctx.started_at).alias("ingestion_timestamp"),
            F.col("audit_status").alias("validation_status"),
            "failure_reason",
            F.lit(PIPELINE_VERSION).alias("pipeline_version"),
            F.lit(AUDIT_METHOD).alias("ingestion_method"),
            "row_number",
            "batch_id",
            "run_id",
        ).withColumnRenamed("sha256", "sha256_hash"),
    )
    cat.append(
        "validation_events",
        ok.select("image_id", "batch_id", "run_id", F.inline("events")).withColumn(
            "created_at", _ts(ctx.started_at)
        ),
    )
    counts = ok.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_total"), F.count_if(F.col("audit_status") == C.PASSED).alias("_passed")
    )
    return _finish(attempts, counts, ctx, cat, AUDIT_METHOD, conflicted)


def recover_interrupted(cat: Catalog, clock: dt.datetime | None = None) -> DataFrame:
    """Close every run left RUNNING without an end as FAILED, and say which batches need a rerun.

    A run needs a rerun when it is still its batch's current run (no later attempt that was not
    skipped). The FAILED rows are appended to the ledger with a message.
    """
    runs = cat.runs()
    stale = L.interrupted_runs(runs)
    done = (clock or now_utc()).replace(microsecond=0)
    closed = runs.join(stale.select("run_id"), "run_id", "left_semi").select(
        "run_id",
        "batch_id",
        "input_dir",
        "output_dir",
        F.lit(FAILED).alias("status"),
        "validate_only",
        "force",
        "total_records",
        "passed_records",
        "failed_records",
        "started_at",
        F.greatest(_ts(done), F.col("started_at")).alias("completed_at"),
        F.lit("interrupted: the run never finished and was closed by recovery").alias("error_message"),
        "pipeline_version",
        "ingestion_method",
        F.lit(3).cast("bigint").alias("seq"),
    )
    result = materialize(stale)
    cat.append("run_ledger", closed)
    return result


def needed_objects(t: LandingTables, cat: Catalog, audit: bool) -> DataFrame:
    """Files an ingest of every usable batch must store, as (object_path, sha256, size_bytes,
    batch_id, filename): passing compact records, or every existing file of an audit batch that
    no stored object conflicts with."""
    if audit:
        recs = materialize(R.records(t.landing_batches, t.manifest_rows, t.landed_files, integrity=False))
        recs = recs.join(O.conflicted_batches(recs, cat.table("object_store")), "batch_id", "left_anti")
        keep = F.col("object_path").isNotNull()
    else:
        recs = C.with_compact_verdict(R.records(t.landing_batches, t.manifest_rows, t.landed_files, integrity=False))
        keep = F.col("compact_status") == C.PASS
    return recs.filter(keep).select("object_path", "sha256", "size_bytes", "batch_id", "filename")
