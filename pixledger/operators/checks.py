"""Validation: presence, label and image checks, the compact verdict and the eight audit events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.config import DEFAULT_SIZE, LABEL_MAX, LABEL_MIN

PASS, FAIL = "PASS", "FAIL"
PASSED, FAILED = "PASSED", "FAILED"

# Audit check names in the order they are evaluated and stored.
AUDIT_CHECKS = (
    "metadata_present",
    "label_present",
    "label_is_integer",
    "label_in_range_0_9",
    "file_exists",
    "image_readable",
    "dimensions_28x28",
    "unique_content_hash_in_batch",
)


def label_present() -> Column:
    return F.coalesce(F.col("label_raw"), F.lit("")) != ""


def label_is_integer() -> Column:
    return label_present() & F.col("label").isNotNull()


def label_in_range() -> Column:
    return label_is_integer() & F.col("label").between(LABEL_MIN, LABEL_MAX)


def presence_checks(records: DataFrame) -> DataFrame:
    return records.select(
        "batch_id",
        "row_number",
        "metadata_present",
        (F.col("filename") != "").alias("filename_present"),
        "file_exists",
    )


def label_checks(records: DataFrame) -> DataFrame:
    return records.select(
        "batch_id",
        "row_number",
        label_present().alias("label_present"),
        label_is_integer().alias("label_is_integer"),
        label_in_range().alias("label_in_range"),
    )


def readable(audit: bool) -> Column:
    """Compact opens the header; audit also needs every chunk intact."""
    return F.col("intact") if audit else F.col("header_readable")


def size_matches(size: tuple[int, int]) -> Column:
    """True when the header's (width, height) equals ``size``; false when either is unknown."""
    return F.coalesce((F.col("width") == size[0]) & (F.col("height") == size[1]), F.lit(False))


def dims_ok(audit: bool, size: tuple[int, int]) -> Column:
    return readable(audit) & size_matches(size)


def image_checks(records: DataFrame, audit: bool, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    size = size if audit else DEFAULT_SIZE
    return records.filter(F.col("file_exists")).select(
        "batch_id",
        "row_number",
        readable(audit).alias("readable"),
        "width",
        "height",
        dims_ok(audit, size).alias("dims_ok"),
    )


def compact_reasons() -> Column:
    """Ordered compact failure reasons; each entry is a code, optionally ':' and detail."""
    has_file = F.col("file_exists")
    label_reason = (
        F.when(~label_present(), F.lit("label_missing"))
        .when(F.col("label").isNull(), F.concat(F.lit("label_not_integer:"), F.col("label_raw")))
        .when(
            ~F.col("label").between(LABEL_MIN, LABEL_MAX),
            F.concat(F.lit("label_out_of_range:"), F.col("label").cast("string")),
        )
    )
    image_reason = (
        F.when(
            ~F.col("header_readable"),
            F.concat(F.lit("image_not_readable:"), F.coalesce(F.col("header_problem"), F.lit("unreadable"))),
        ).when(
            ~size_matches(DEFAULT_SIZE),
            F.concat(
                F.lit("invalid_dimensions:"),
                F.coalesce(F.col("width").cast("string"), F.lit("?")),
                F.lit("x"),
                F.coalesce(F.col("height").cast("string"), F.lit("?")),
            ),
        )
    )
    return F.array_compact(
        F.array(
            F.when(~F.col("metadata_present"), F.lit("metadata_missing_for_image_file")),
            F.when(F.col("filename") == "", F.lit("filename_missing")),
            F.when(F.col("dup_filename"), F.lit("duplicate_filename_in_batch")),
            label_reason,
            F.when(~has_file, F.lit("image_file_missing")),
            F.when(has_file & F.col("dup_content"), F.lit("duplicate_content_hash_in_batch")),
            F.when(has_file, image_reason),
        )
    )


def with_compact_verdict(records: DataFrame) -> DataFrame:
    """Add ``failure_reasons``, ``reason_codes``, ``compact_status`` and ``content_hash``."""
    return (
        records.withColumn("failure_reasons", compact_reasons())
        .withColumn("reason_codes", F.transform("failure_reasons", lambda r: F.substring_index(r, ":", 1)))
        .withColumn("compact_status", F.when(F.size("failure_reasons") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)))
        .withColumn("content_hash", F.coalesce(F.col("sha256"), F.lit("")))
    )


def _event(order: int, failed: Column, reason: Column) -> Column:
    failed = F.coalesce(failed, F.lit(False))
    return F.struct(
        F.lit(order).alias("check_order"),
        F.lit(AUDIT_CHECKS[order - 1]).alias("check_name"),
        F.when(failed, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
        F.when(failed, reason).alias("reason"),
    )


def audit_events(size: tuple[int, int] = DEFAULT_SIZE) -> Column:
    """The eight ordered audit events of a record as an array of structs."""
    w, h = size
    raw = F.coalesce(F.col("label_raw"), F.lit("None"))
    has_file = F.col("file_exists")
    intact = F.coalesce(F.col("intact"), F.lit(False))
    unreadable_detail = F.coalesce(F.col("header_problem"), F.col("chunk_problem"), F.lit("unreadable"))
    dims_reason = (
        F.when(~has_file, F.lit("Image file missing, dimensions unavailable"))
        .when(~intact, F.lit("Image could not be opened, dimensions unavailable"))
        .otherwise(
            F.format_string(
                "Expected (%d, %d), got (%s, %s)",
                F.lit(w),
                F.lit(h),
                F.col("width").cast("string"),
                F.col("height").cast("string"),
            )
        )
    )
    return F.array(
        _event(1, ~F.col("metadata_present"), F.lit("Image file has no metadata row")),
        _event(2, ~label_present(), F.lit("Missing label")),
        _event(3, ~label_is_integer(), F.concat(F.lit("Label is not an integer: "), raw)),
        _event(4, ~label_in_range(), F.concat(F.lit("Label is outside expected range 0-9: "), raw)),
        _event(5, ~has_file, F.concat(F.lit("Image file does not exist: "), F.col("source_path"))),
        _event(
            6,
            ~has_file | ~intact,
            F.when(~has_file, F.lit("Image cannot be opened")).otherwise(
                F.concat(F.lit("Unreadable image: "), unreadable_detail)
            ),
        ),
        _event(
            7,
            ~has_file | ~intact | ~size_matches(size),
            dims_reason,
        ),
        _event(
            8,
            F.col("sha256").isNull() | F.col("dup_content"),
            F.when(F.col("sha256").isNull(), F.lit("Hash unavailable because file is missing or unreadable")).otherwise(
                F.lit("Duplicate content hash within batch")
            ),
        ),
    )


def with_audit_verdict(records: DataFrame, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """Add ``events``, ``audit_status``, ``failure_reason`` and ``failed_checks``; no shuffle."""
    with_events = records.withColumn("events", audit_events(size))
    failing = F.filter("events", lambda e: e["status"] == FAIL)
    joined = F.array_join(
        F.transform(
            failing,
            lambda e: F.concat(
                e["check_name"], F.lit(": "), F.coalesce(F.nullif(e["reason"], F.lit("")), F.lit("failed"))
            ),
        ),
        "; ",
    )
    return with_events.withColumns(
        {
            "audit_status": F.when(F.size(failing) == 0, F.lit(PASSED)).otherwise(F.lit(FAILED)),
            "failure_reason": F.nullif(joined, F.lit("")),
            "failed_checks": F.transform(failing, lambda e: e["check_name"]),
        }
    )


def with_zones(records: DataFrame) -> DataFrame:
    """Raw, curated and quarantine pointers; the last two split the raw pointer by audit status."""
    return records.withColumns(
        {
            "raw_object_path": F.col("object_path"),
            "curated_object_path": F.when(F.col("audit_status") == PASSED, F.col("object_path")),
            "quarantine_object_path": F.when(F.col("audit_status") == FAILED, F.col("object_path")),
        }
    )
