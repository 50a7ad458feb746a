"""Structured Streaming front ends to the ingest jobs.

* ``start_landing_stream``: every newly landed batch (a new ``landing_batches`` row) is ingested
  once with the compact profile. Progress lives in the stream's checkpoint, so a restart resumes
  after the last finished micro-batch.
* ``start_request_stream``: ingestion requests are served once per ``request_id``, however late they
  or their copies arrive, with the profile and flags each request names.

Both use ``foreachBatch``: a micro-batch is an ordinary DataFrame handed to the batch jobs, which
already treat any number of batches as one job. A replayed micro-batch is recognised by its run
ids, which are derived from the stream's id and the micro-batch id, and changes nothing.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixledger.config import RUNNING, SKIPPED
from pixledger.plans import ingest as I
from pixledger.plans.catalog import Catalog
from pixledger.session import materialize
from pixledger.sources.tables import BATCH_REQUESTS, LANDING_BATCHES, LandingTables

REQUEST_RESULTS = "request_results"
#: Part files that one micro-batch takes up at most; the rest follows in the next.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A streaming read of ``<tables_dir>/<name>.parquet``, one file or a folder that gains part files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        # A pattern that matches just this name: a plain path to a stream must be a folder.
        .parquet(f"{tables_dir}/{name}.parque[t]")
    )


def _tables_with(spark: SparkSession, tables_dir: str, landing_batches: DataFrame) -> LandingTables:
    tables = LandingTables(spark, tables_dir)
    tables._cache["landing_batches"] = landing_batches
    return tables


def _own_runs(batches: DataFrame, salt: str) -> DataFrame:
    """The run of each batch in the ingest that uses ``salt``."""
    return batches.select("batch_id", I.RunContext.new(salt=salt).run_id(F.col("batch_id")).alias("run_id"))


def _attempt(cat: Catalog, batches: DataFrame, name: str) -> tuple[str, bool]:
    """The run-id salt of an ingest called ``name``, and whether that ingest is already complete.

    An attempt that was started but not finished (the job died) is followed by the next one, so a repeated
    call always finds a complete ingest. Runs of broken attempts stay RUNNING and their rows are never visible.
    """
    for number in itertools.count():
        salt = f"{name}:{number}"
        state = (
            cat.runs()
            .join(_own_runs(batches, salt), ["batch_id", "run_id"], "left_semi")
            .agg(F.count(F.lit(1)).alias("seen"), F.count_if(F.col("status") == RUNNING).alias("open"))
            .first()
        )
        if state["open"] == 0:
            return salt, state["seen"] > 0


def landing_batch_handler(spark: SparkSession, tables_dir: str, cat: Catalog, stream_id: str):
    """The foreachBatch function of the landing stream."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        landed = materialize(batch.dropDuplicates(["batch_id"]))
        salt, complete = _attempt(cat, landed, f"{stream_id}:{epoch_id}")
        if not complete:
            I.ingest_compact(_tables_with(spark, tables_dir, landed), cat, salt=salt)

    return handle


def start_landing_stream(
    spark: SparkSession, tables_dir: str, cat: Catalog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest each new landing batch once with the compact profile."""
    stream_id = f"landing:{checkpoint}"
    writer = (
        stream_table(spark, tables_dir, "landing_batches", LANDING_BATCHES)
        .writeStream.foreachBatch(landing_batch_handler(spark, tables_dir, cat, stream_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_results(cat: Catalog) -> DataFrame:
    """Per batch, the outcome of the runs this catalogue recorded (earlier state excluded).

    A batch processed by a stream and later seen again keeps its processing run as the answer.
    """
    runs = cat.runs().join(
        cat.table("run_ledger").filter(F.col("seq") > 0).select("run_id").distinct(), "run_id", "left_semi"
    )
    preference = F.struct((F.col("status") != SKIPPED).alias("_processed"), F.col("started_at"), F.col("run_id"))
    best = runs.groupBy("batch_id").agg(F.max_by(F.struct(*I.RESULT_COLUMNS[1:]), preference).alias("_r"))
    return best.select("batch_id", *[F.col("_r")[c].alias(c) for c in I.RESULT_COLUMNS[1:]])


# -- requests ---------------------------------------------------------------------------------------

FLAGS = ["profile", "validate_only", "force", "width", "height"]


def request_handler(spark: SparkSession, tables_dir: str, cat: Catalog, stream_id: str):
    """The foreachBatch function of the request stream.

    Requests of one micro-batch are grouped by their flags; each group is one ingest job over
    all batches it names, in order of the group's first arrival. The groups of a profile share their
    batches' records, so each requested folder is read into records once per profile. Only the distinct flag
    combinations reach the driver, never the requests themselves. The results of a micro-batch are
    written last and at once; if the job dies before, the next try takes them from the ingests that
    are already complete instead of running those again.
    """

    def handle(requests: DataFrame, epoch_id: int) -> None:
        reqs = materialize(
            requests.select(
                "request_id",
                "batch_id",
                "profile",
                "validate_only",
                "force",
                F.coalesce("expected_width", F.lit(28)).alias("width"),
                F.coalesce("expected_height", F.lit(28)).alias("height"),
                "received_at",
            ).dropDuplicates(["request_id"])
        )
        done = cat.table(REQUEST_RESULTS).select("request_id") if cat.has(REQUEST_RESULTS) else None
        if done is not None:
            reqs = reqs.join(done, "request_id", "left_anti")
        landing = LandingTables(spark, tables_dir).landing_batches
        known = reqs.join(landing.select("batch_id"), "batch_id", "left_semi")
        unknown = reqs.join(landing.select("batch_id"), "batch_id", "left_anti")
        results = [
            unknown.select(
                "request_id", "batch_id", "profile", F.lit(None).cast("string").alias("run_id"),
                F.lit("UNKNOWN_BATCH").alias("status"),
                *[F.lit(None).cast("bigint").alias(c) for c in I.RESULT_COLUMNS[2:]],
            )
        ]
        combos = known.groupBy(*FLAGS).agg(F.min("received_at").alias("_first")).orderBy("_first").collect()
        records = {}
        for combo in combos:
            cond = F.lit(True)
            for c in FLAGS:
                cond = cond & (F.col(c) == combo[c])
            group = known.filter(cond)
            batches = materialize(landing.join(group.select("batch_id"), "batch_id", "left_semi"))
            tables = _tables_with(spark, tables_dir, batches)
            flags = ":".join(str(combo[c]) for c in FLAGS)
            salt, complete = _attempt(cat, batches, f"{stream_id}:{epoch_id}:{flags}")
            audit = combo["profile"] == "audit"
            if not complete and audit not in records:
                named = known.filter((F.col("profile") == "audit") == audit).select("batch_id")
                named = materialize(landing.join(named, "batch_id", "left_semi"))
                records[audit] = I.landing_records(_tables_with(spark, tables_dir, named), audit)
            if not complete:
                own = materialize(records[audit].join(batches.select("batch_id"), "batch_id", "left_semi"), "zstd")
            if complete:
                end = cat.runs().join(_own_runs(batches, salt), ["batch_id", "run_id"], "left_semi")
            elif audit:
                size = int(combo["width"]), int(combo["height"])
                end = I.ingest_audit(tables, cat, size, salt=salt, records=own)
            else:
                end = I.ingest_compact(
                    tables, cat, force=bool(combo["force"]), validate_only=bool(combo["validate_only"]), salt=salt,
                    records=own,
                )
            results.append(
                group.join(end.select("batch_id", "run_id", *I.RESULT_COLUMNS[1:]), "batch_id").select(
                    "request_id", "batch_id", "profile", "run_id", *I.RESULT_COLUMNS[1:]
                )
            )
        out = results[0]
        for df in results[1:]:
            out = out.unionByName(df)
        cat.append(REQUEST_RESULTS, out)

    return handle


def start_request_stream(
    spark: SparkSession, tables_dir: str, cat: Catalog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Serve each ingestion request once, with its own profile and flags."""
    stream_id = f"requests:{checkpoint}"
    # The handler drops copies: the results table records every served request id.
    writer = (
        stream_table(spark, tables_dir, "batch_requests", BATCH_REQUESTS)
        .writeStream.foreachBatch(request_handler(spark, tables_dir, cat, stream_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- queries ----------------------------------------------------------------------------------------


def ingest_landing_stream(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Stream every landing batch through the compact ingest; one outcome row per batch."""
    from pixledger.plans.catalog_jobs import new_catalog

    cat = new_catalog(spark, tables_dir, catalog)
    start_landing_stream(spark, tables_dir, cat, cat.path("_landing_stream")).awaitTermination()
    return stream_results(cat)


def ingest_request_stream(spark: SparkSession, tables_dir: str, catalog: str | None = None) -> DataFrame:
    """Serve the stream of ingestion requests once each; one outcome row per request."""
    from pixledger.plans.catalog_jobs import new_catalog

    cat = new_catalog(spark, tables_dir, catalog)
    start_request_stream(spark, tables_dir, cat, cat.path("_request_stream")).awaitTermination()
    return cat.table(REQUEST_RESULTS)
