"""The run ledger: one row per ingestion attempt, and the views derived from it.

The ledger is append-only. A run may be recorded more than once (started, then finished); the row
with the highest ``seq`` is its current state. Batch state is derived from the ledger rather than
updated in place, so a crash mid-job never leaves a half-written state table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.config import (
    COMPACT_METHOD,
    COMPLETED,
    COMPLETED_WITH_FAILURES,
    FAILED,
    FINISHED_STATES,
    PIPELINE_VERSION,
    RUNNING,
    SKIPPED,
)

STATE_COLUMNS = [
    "batch_id",
    "status",
    "total_records",
    "passed_records",
    "failed_records",
    "started_at",
    "completed_at",
    "input_dir",
    "output_dir",
]


def run_order() -> Column:
    """Sort key of runs, latest greatest: started_at, then unfinished over finished, then run_id."""
    return F.struct(
        F.col("started_at"),
        F.col("completed_at").isNull(),
        F.col("completed_at"),
        F.col("run_id"),
    )


def latest_run(runs: DataFrame, by: str = "batch_id") -> DataFrame:
    """The latest run per ``by`` with all its columns (partial aggregation; no per-batch sort)."""
    cols = [c for c in runs.columns if c != by]
    picked = runs.groupBy(by).agg(F.max_by(F.struct(*cols), run_order()).alias("_run"))
    return picked.select(by, *[F.col("_run")[c].alias(c) for c in cols])


def batch_state(run_ledger: DataFrame) -> DataFrame:
    """One current state row per batch: its latest run that was not skipped."""
    runs = run_ledger.filter(F.col("status") != SKIPPED)
    return latest_run(runs).select(*STATE_COLUMNS)


def skip_decisions(landing_batches: DataFrame, run_ledger: DataFrame, force: bool = False) -> DataFrame:
    """Per landing batch: 'skip' when its latest real, non-skipped run finished, else 'process'.

    Dry runs never cause a skip. The decision looks at the batch id only, not at its content.
    """
    runs = run_ledger.filter((F.col("status") != SKIPPED) & ~F.col("validate_only"))
    latest = latest_run(runs).select("batch_id", "status", "total_records", "passed_records", "failed_records")
    skip = F.lit(not force) & F.coalesce(F.col("status").isin(*FINISHED_STATES), F.lit(False))
    joined = landing_batches.select("batch_id").join(latest, "batch_id", "left")
    return joined.select(
        "batch_id",
        F.when(skip, F.lit("skip")).otherwise(F.lit("process")).alias("decision"),
        *[F.when(skip, F.col(c)).alias(c) for c in ("total_records", "passed_records", "failed_records")],
    )


def run_history(run_ledger: DataFrame) -> DataFrame:
    """Per batch: how many runs of each outcome, dry runs, and the latest run's status."""
    counts = run_ledger.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status").isin(COMPLETED, COMPLETED_WITH_FAILURES)).alias("completed"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == RUNNING).alias("running"),
        F.count_if(F.col("validate_only")).alias("dry_runs"),
        F.max_by(F.col("status"), run_order()).alias("last_status"),
    )
    return counts


def interrupted_runs(run_ledger: DataFrame) -> DataFrame:
    """Runs left RUNNING without an end, and whether each is still its batch's current run."""
    current = batch_state_run_ids(run_ledger)
    stale = run_ledger.filter((F.col("status") == RUNNING) & F.col("completed_at").isNull())
    return stale.join(current, "batch_id", "left").select(
        "run_id",
        "batch_id",
        F.lit(FAILED).alias("new_status"),
        F.coalesce(F.col("run_id") == F.col("_current_run"), F.lit(False)).alias("needs_rerun"),
    )


def batch_state_run_ids(run_ledger: DataFrame) -> DataFrame:
    runs = run_ledger.filter(F.col("status") != SKIPPED)
    return runs.groupBy("batch_id").agg(F.max_by("run_id", run_order()).alias("_current_run"))


def backfill_provenance(run_ledger: DataFrame) -> DataFrame:
    """Older ledger rows lack provenance; fill the defaults and keep everything else as stored."""
    return run_ledger.withColumns(
        {
            "pipeline_version": F.coalesce(F.col("pipeline_version"), F.lit(PIPELINE_VERSION)),
            "ingestion_method": F.coalesce(F.col("ingestion_method"), F.lit(COMPACT_METHOD)),
        }
    )


def recent_batches(run_ledger: DataFrame, k: int = 20) -> DataFrame:
    state = batch_state(run_ledger)
    return state.orderBy(F.desc_nulls_last("completed_at"), F.asc("batch_id")).limit(k).select(
        "batch_id", "status", "total_records", "passed_records", "failed_records", "started_at", "completed_at"
    )


def recent_runs(run_ledger: DataFrame, k: int = 20) -> DataFrame:
    return run_ledger.orderBy(F.desc("started_at"), F.asc("run_id")).limit(k).select(
        "run_id",
        "batch_id",
        "status",
        "validate_only",
        "force",
        "total_records",
        "passed_records",
        "failed_records",
        "started_at",
        "completed_at",
        "error_message",
        "pipeline_version",
        "ingestion_method",
    )


def request_dedup(batch_requests: DataFrame, landing_batches: DataFrame) -> DataFrame:
    """One row per request id; redeliveries are identical copies and are counted."""
    micros = F.unix_micros("received_at") - F.unix_micros("requested_at")
    per_request = batch_requests.groupBy("request_id").agg(
        F.any_value("batch_id").alias("batch_id"),
        F.any_value("profile").alias("profile"),
        F.any_value("validate_only").alias("validate_only"),
        F.any_value("force").alias("force"),
        F.any_value("expected_width").alias("expected_width"),
        F.any_value("expected_height").alias("expected_height"),
        F.count(F.lit(1)).alias("deliveries"),
        F.any_value(micros).alias("_micros"),
    )
    known = landing_batches.select("batch_id").distinct().withColumn("_known", F.lit(True))
    return per_request.join(known, "batch_id", "left").select(
        "request_id",
        "batch_id",
        "profile",
        "validate_only",
        "force",
        F.coalesce(F.col("expected_width"), F.lit(28)).alias("width"),
        F.coalesce(F.col("expected_height"), F.lit(28)).alias("height"),
        "deliveries",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_batch"),
        F.expr("(_micros - pmod(_micros, 1000000)) div 1000000").alias("lateness_seconds"),
    )


def request_backlog(batch_requests: DataFrame, landing_batches: DataFrame, run_ledger: DataFrame) -> DataFrame:
    """Landed, requested batches that have no finished real processing run yet."""
    done = run_ledger.filter(F.col("status").isin(*FINISHED_STATES) & ~F.col("validate_only")).select("batch_id")
    requested = (
        batch_requests.join(landing_batches.select("batch_id"), "batch_id", "left_semi")
        .join(done, "batch_id", "left_anti")
        .groupBy("batch_id")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    last = run_history(run_ledger).select("batch_id", "last_status")
    return requested.join(last, "batch_id", "left").select(
        "batch_id", "requests", "first_requested_at", "last_status"
    )
