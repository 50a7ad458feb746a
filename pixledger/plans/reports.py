"""Reports over judged records: balance, quality, reuse, failures and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.config import COMPLETED, COMPLETED_WITH_FAILURES
from pixledger.functions.identity import object_path
from pixledger.operators.checks import FAIL, PASSED


def batch_summary(usable: DataFrame, judged: DataFrame, passed) -> DataFrame:
    """Total, passed and failed per usable batch; a batch without records is 0/0/0 and COMPLETED."""
    counts = judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(passed).alias("passed_records")
    )
    out = usable.select("batch_id").join(counts, "batch_id", "left").select(
        "batch_id",
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("passed_records", F.lit(0)).cast("bigint").alias("passed_records"),
    )
    out = out.withColumn("failed_records", F.col("total_records") - F.col("passed_records"))
    status = F.when(F.col("failed_records") > 0, F.lit(COMPLETED_WITH_FAILURES)).otherwise(F.lit(COMPLETED))
    return out.select("batch_id", "total_records", "passed_records", "failed_records", status.alias("status"))


def validation_counts(judged: DataFrame) -> DataFrame:
    return (
        judged.groupBy("batch_id", F.col("audit_status").alias("validation_status"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy("batch_id", "validation_status")
    )


def label_distribution(judged: DataFrame) -> DataFrame:
    passed = judged.filter(F.col("audit_status") == PASSED)
    per_label = passed.groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("passed_records"))
    per_batch = passed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_batch_passed"))
    return per_label.join(per_batch, "batch_id").select(
        "batch_id", "label", "passed_records", (F.col("passed_records") / F.col("_batch_passed")).alias("share")
    )


def unix_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_quality_trend(judged: DataFrame) -> DataFrame:
    per_day = judged.groupBy(unix_date(F.col("landed_at")).alias("landed_date")).agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("audit_status") == PASSED).alias("passed"),
    )
    return per_day.withColumn("pass_rate", F.col("passed") / F.col("records"))


def label_balance_drift(judged: DataFrame) -> DataFrame:
    """Per landing day with passing records, the share of each label from 0 to 9, absent ones included."""
    passed = judged.filter(F.col("audit_status") == PASSED)
    per_label = passed.groupBy(unix_date(F.col("landed_at")).alias("landed_date"), "label").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_label.groupBy("landed_date").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts")
    )
    labels = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(9).cast("bigint")))
    return per_day.withColumn("label", labels).select(
        "landed_date",
        "label",
        F.coalesce(F.try_element_at("counts", F.col("label")), F.lit(0)).cast("bigint").alias("passed_records"),
        (F.coalesce(F.try_element_at("counts", F.col("label")), F.lit(0)) / F.col("total")).alias("share"),
    )


def shared_hashes(recs: DataFrame) -> DataFrame:
    return (
        recs.filter(F.col("sha256").isNotNull())
        .groupBy("sha256")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .filter(F.col("record_count") >= 2)
    )


def cross_batch_reuse(recs: DataFrame) -> DataFrame:
    """Hashes seen in two or more batches. Batches per hash are combined map-side first."""
    per_batch = recs.filter(F.col("sha256").isNotNull()).groupBy("sha256", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_batch.groupBy("sha256")
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.sort_array(F.collect_list("batch_id")).alias("batch_ids"),
            F.sum("_n").alias("n_records"),
        )
        .filter(F.col("n_batches") >= 2)
    )


def label_conflicts(recs: DataFrame) -> DataFrame:
    """Hashes whose records carry two or more distinct integer labels.

    Records are combined per (hash, label) and per (hash, batch) first, so a widely repeated image
    yields a handful of rows per label and batch, never a list of every record.
    """
    labelled = recs.filter(F.col("sha256").isNotNull() & F.col("label").isNotNull())
    per_label = labelled.groupBy("sha256", "label").agg(F.count(F.lit(1)).alias("_n"))
    labels = per_label.groupBy("sha256").agg(
        F.sort_array(F.collect_list("label")).alias("labels"),
        F.sum("_n").cast("bigint").alias("n_records"),
    )
    batches = (
        labelled.select("sha256", "batch_id").distinct().groupBy("sha256").agg(F.count(F.lit(1)).alias("n_batches"))
    )
    return labels.filter(F.size("labels") >= 2).join(batches, "sha256").select("sha256", "labels", "n_records", "n_batches")


def curated_dataset(judged: DataFrame) -> DataFrame:
    passed = judged.filter(F.col("audit_status") == PASSED)
    first = F.min_by(F.struct("batch_id", "filename"), F.struct("batch_id", "row_number"))
    per_hash = passed.groupBy("sha256").agg(
        F.min("label").alias("label"),
        F.max("label").alias("_max_label"),
        F.count(F.lit(1)).alias("n_records"),
        first.alias("_first"),
    )
    return per_hash.filter(F.col("label") == F.col("_max_label")).select(
        "sha256",
        "label",
        "n_records",
        F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_first.filename").alias("first_filename"),
        object_path(F.col("sha256"), F.col("_first.filename")).alias("curated_object_path"),
    )


def failure_reason_breakdown(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("status") == FAIL)
        .groupBy("batch_id", "check_name")
        .agg(F.count(F.lit(1)).alias("failed_events"), F.count_distinct("image_id").alias("failed_records"))
    )


def catalog_reconciliation(usable: DataFrame, judged: DataFrame, events: DataFrame) -> DataFrame:
    per_record = judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("audit_status") != PASSED).alias("failed_records"),
        F.count_distinct(F.when(F.col("file_exists"), F.col("sha256"))).alias("objects_referenced"),
    )
    ids = judged.select("batch_id", "image_id").withColumn("_known", F.lit(True))
    ev = events.join(ids, ["batch_id", "image_id"], "left")
    per_event = ev.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("status") == FAIL, F.col("image_id"))).alias("records_with_failed_events"),
        F.count_if(F.col("_known").isNull()).alias("dangling_events"),
    )
    out = usable.select("batch_id").join(per_record, "batch_id", "left").join(per_event, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    cols = ["records", "events", "failed_records", "records_with_failed_events", "objects_referenced", "dangling_events"]
    out = out.select("batch_id", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in cols])
    consistent = (
        (F.col("events") == F.col("records") * 8)
        & (F.col("failed_records") == F.col("records_with_failed_events"))
        & (F.col("dangling_events") == 0)
    )
    return out.withColumn("consistent", consistent)


def orphan_missing_report(usable: DataFrame, recs: DataFrame, files: DataFrame) -> DataFrame:
    per_batch = recs.groupBy("batch_id").agg(
        F.count_if(F.col("metadata_present")).alias("manifest_records"),
        F.count_if(F.col("metadata_present") & ~F.col("file_exists")).alias("missing"),
        F.count_if(~F.col("metadata_present")).alias("orphans"),
        F.count_if(F.col("filename") == "").alias("blank_names"),
        F.count_if(F.col("dup_filename")).alias("repeated_names"),
    )
    file_counts = files.groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"))
    out = usable.select("batch_id").join(per_batch, "batch_id", "left").join(file_counts, "batch_id", "left")
    cols = ["manifest_records", "files", "missing", "orphans", "blank_names", "repeated_names"]
    return out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def record_listing(judged: DataFrame, k: int = 20, batch_id: str | None = None) -> DataFrame:
    rows = judged if batch_id is None else judged.filter(F.col("batch_id") == batch_id)
    return rows.orderBy("filename", "image_id").limit(k).select(
        "image_id",
        "batch_id",
        "filename",
        "label",
        F.col("audit_status").alias("validation_status"),
        F.substring("sha256", 1, 12).alias("sha256_prefix"),
    )


def dimension_histogram(facts: DataFrame) -> DataFrame:
    return facts.groupBy("width", "height").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("batch_id").alias("batches")
    )


def approx_distinct_hashes(facts: DataFrame) -> DataFrame:
    """HyperLogLog++ per batch at 1% relative standard deviation, well inside a 5% error budget."""
    return facts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.approx_count_distinct("sha256", rsd=0.01).alias("distinct_estimate"),
    )


def approx_size_quantiles(facts: DataFrame) -> DataFrame:
    """Quartiles of file size per batch from a mergeable sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("size_bytes", [0.25, 0.5, 0.75], 10_000)
    return facts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"), q.alias("_q")).select(
        "batch_id",
        "files",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def late_files(landing_batches: DataFrame, facts: DataFrame, manifest: DataFrame) -> DataFrame:
    named = manifest.select("batch_id", "filename").distinct().withColumn("_named", F.lit(True))
    micros = F.unix_micros("modified_at") - F.unix_micros("landed_at")
    late = (
        facts.join(landing_batches.select("batch_id", "landed_at"), "batch_id")
        .filter(F.col("modified_at") > F.col("landed_at"))
        .withColumn("_micros", micros)
    )
    return late.join(named, ["batch_id", "filename"], "left").select(
        "batch_id",
        "filename",
        F.expr("(_micros - pmod(_micros, 1000000)) div 1000000").alias("lateness_seconds"),
        F.coalesce(F.col("_named"), F.lit(False)).alias("named_in_manifest"),
    )


def top_referenced(objects: DataFrame, recs: DataFrame, k: int = 20) -> DataFrame:
    refs = recs.filter(F.col("sha256").isNotNull()).groupBy(F.col("sha256").alias("sha256_hash")).agg(
        F.count(F.lit(1)).alias("referencing_records")
    )
    joined = objects.join(refs, "sha256_hash", "left").select(
        "sha256_hash",
        F.substring("sha256_hash", 1, 12).alias("hash_prefix"),
        "object_path",
        F.coalesce("referencing_records", F.lit(0)).cast("bigint").alias("referencing_records"),
    )
    return joined.orderBy(F.desc("referencing_records"), "hash_prefix", "sha256_hash").limit(k)



def uploader_quality(usable: DataFrame, judged: DataFrame) -> DataFrame:
    """``usable`` holds (batch_id, uploader) of every usable batch; one without records counts too."""
    per_batch = judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_records"), F.count_if(F.col("audit_status") == PASSED).alias("_passed")
    )
    return (
        usable.join(per_batch, "batch_id", "left")
        .fillna(0, ["_records", "_passed"])
        .groupBy("uploader")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("_records").cast("bigint").alias("records"),
            F.sum("_passed").cast("bigint").alias("passed"),
        )
        .withColumn("pass_rate", F.try_divide("passed", "records"))
    )


def reason_counts(judged: DataFrame) -> DataFrame:
    return (
        judged.select("batch_id", F.explode("reason_codes").alias("reason_code"))
        .groupBy("batch_id", "reason_code")
        .agg(F.count(F.lit(1)).alias("records"))
    )
