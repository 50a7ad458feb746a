"""Content-addressed objects: who brought each hash first, what must be stored, what is damaged.

Object bytes are never shuffled wholesale. Plans work on (path, hash, size) rows and fetch the
bytes of exactly one landed file per created path at the very end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.functions.identity import object_path, path_hash, sha256_hex
from pixledger.session import materialize


def existing_files(records: DataFrame) -> DataFrame:
    """Records whose file has known bytes."""
    return records.filter(F.col("file_exists") & F.col("sha256").isNotNull())


def first_seen(records: DataFrame) -> DataFrame:
    """Per distinct hash, the record that first brought it: smallest batch_id, then row_number."""
    order = F.struct(F.col("batch_id"), F.col("row_number"))
    picked = (
        existing_files(records)
        .groupBy("sha256")
        .agg(F.min_by(F.struct("batch_id", "filename", "image_id"), order).alias("_first"))
    )
    return picked.select(
        F.col("sha256").alias("sha256_hash"),
        object_path(F.col("sha256"), F.col("_first.filename")).alias("object_path"),
        F.col("_first.filename").alias("original_filename"),
        F.col("_first.batch_id").alias("first_seen_batch_id"),
        F.col("_first.image_id").alias("first_seen_image_id"),
    )


def stored_hashes(object_store: DataFrame) -> DataFrame:
    """Each stored path with the SHA-256 of its bytes and their length; bytes are dropped here."""
    return object_store.select(
        "object_path",
        sha256_hex(F.col("content")).alias("stored_sha256"),
        F.length("content").cast("bigint").alias("stored_bytes"),
    )


def needed_paths(records: DataFrame) -> DataFrame:
    """Distinct (object_path, batch_id) that an audit ingest of ``records`` would write."""
    return (
        existing_files(records)
        .select("object_path", "batch_id", "sha256", "size_bytes")
        .dropDuplicates(["object_path", "batch_id"])
    )


def conflicts(records: DataFrame, object_store: DataFrame) -> DataFrame:
    """Needed paths already stored with other bytes, and every batch that needs each of them."""
    needed = needed_paths(records)
    stored = stored_hashes(object_store)
    return (
        needed.join(stored, "object_path")
        .filter(F.col("stored_sha256") != F.col("sha256"))
        .groupBy("object_path")
        .agg(
            F.any_value("stored_sha256").alias("stored_sha256"),
            F.sort_array(F.collect_set("batch_id")).alias("batch_ids"),
        )
    )


def conflicted_batches(records: DataFrame, object_store: DataFrame) -> DataFrame:
    """batch_id of every batch that must fail because a path it needs holds other bytes."""
    return batches_in_conflict(records, stored_hashes(object_store))


def batches_in_conflict(records: DataFrame, stored: DataFrame) -> DataFrame:
    """The same for known hashes: ``stored`` has (object_path, stored_sha256)."""
    return (
        existing_files(records)
        .select("object_path", "batch_id", "sha256")
        .join(stored, "object_path")
        .filter(F.col("stored_sha256") != F.col("sha256"))
        .select("batch_id")
        .distinct()
    )


def unchecked_hashes(records: DataFrame, object_store: DataFrame, verified: DataFrame) -> DataFrame:
    """(object_path, stored_sha256) of stored objects that ``records`` need and nobody has verified yet.

    Only their bytes are read into hashes; ``verified`` objects count as sound. Their paths are written
    first: a short list then reaches the store as a broadcast, and no bytes are shuffled.
    """
    unverified = object_store.select("object_path").join(verified.select("object_path"), "object_path", "left_anti")
    paths = materialize(unverified.join(existing_files(records).select("object_path"), "object_path", "left_semi"))
    return stored_hashes(object_store.join(paths, "object_path", "left_semi")).select("object_path", "stored_sha256")


def store_plan(needed_records: DataFrame, object_store: DataFrame) -> DataFrame:
    """One row per distinct needed path: hash, size, whether it is new, and one file that holds it.

    ``created`` is false whenever the store already has the path, whatever its bytes: an existing
    object is never overwritten.
    """
    per_path = needed_records.groupBy("object_path").agg(
        F.any_value("sha256").alias("sha256"),
        F.any_value("size_bytes").alias("size_bytes"),
        F.min(F.struct("batch_id", "filename")).alias("_source"),
    )
    present = object_store.select("object_path").withColumn("_present", F.lit(True))
    return per_path.join(present, "object_path", "left").select(
        "object_path",
        "sha256",
        "size_bytes",
        F.col("_present").isNull().alias("created"),
        F.col("_source.batch_id").alias("source_batch_id"),
        F.col("_source.filename").alias("source_filename"),
    )


def created_objects(plan: DataFrame, landed_files: DataFrame, stored_at) -> DataFrame:
    """Rows (object_path, content, stored_at) to append to the store for the created paths.

    Bytes travel through one shuffle, to meet the one source file that each created path names.
    """
    sources = plan.filter(F.col("created")).select(
        F.col("source_batch_id").alias("batch_id"), F.col("source_filename").alias("filename"), "object_path"
    )
    files = (
        landed_files.filter(F.col("entry_type") == "file")
        .select("batch_id", "filename", "content")
    )
    return (
        files.join(sources, ["batch_id", "filename"])
        # A file listed twice is one file; copies lie in the partition of the join already.
        .dropDuplicates(["batch_id", "filename", "object_path"])
        .select("object_path", "content", F.lit(stored_at).cast("timestamp").alias("stored_at"))
    )


def store_audit(object_registry: DataFrame, object_store: DataFrame) -> DataFrame:
    """Reconcile registry and store by path: missing files, damaged bytes and unregistered files."""
    registered = object_registry.select("object_path").distinct().withColumn("registered", F.lit(True))
    stored = stored_hashes(object_store).withColumn("stored", F.lit(True))
    both = registered.join(stored, "object_path", "full_outer")
    reg = F.coalesce(F.col("registered"), F.lit(False))
    sto = F.coalesce(F.col("stored"), F.lit(False))
    expected = path_hash(F.col("object_path"))
    state = (
        F.when(reg & ~sto, F.lit("missing_file"))
        .when(sto & (F.col("stored_sha256") != expected), F.lit("hash_mismatch"))
        .when(sto & ~reg, F.lit("unregistered"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "object_path",
        reg.alias("registered"),
        sto.alias("stored"),
        expected.alias("path_hash"),
        state.alias("state"),
    )


def repair_plan(broken: DataFrame, object_store: DataFrame, landed_files: DataFrame) -> DataFrame:
    """For every broken object, where the right bytes can be copied from, if anywhere.

    ``broken`` has (object_path, path_hash, problem). Adds ``stored_copy``, another stored path with bytes
    of that hash, and ``landed_copy``, the (batch_id, filename) of a landed file with them.
    """
    wanted = broken.select(F.col("path_hash").alias("sha256")).distinct()
    stored = stored_hashes(object_store).select("object_path", F.col("stored_sha256").alias("sha256"))
    stored = stored.join(wanted, "sha256", "left_semi").groupBy("sha256").agg(F.min("object_path").alias("stored_copy"))
    files = landed_files.filter((F.col("entry_type") == "file") & F.col("content").isNotNull())
    files = files.select("batch_id", "filename", sha256_hex(F.col("content")).alias("sha256"))
    landed = files.join(wanted, "sha256", "left_semi").groupBy("sha256").agg(
        F.min(F.struct("batch_id", "filename")).alias("landed_copy")
    )
    copies = stored.join(landed, "sha256", "full_outer").withColumnRenamed("sha256", "path_hash")
    return broken.join(copies, "path_hash", "left")


def repaired_objects(plan: DataFrame, object_store: DataFrame, landed_files: DataFrame, stored_at) -> DataFrame:
    """Rows (object_path, content, stored_at) with the right bytes for every path that has a copy."""
    store = object_store.select(F.col("object_path").alias("stored_copy"), "content")
    from_store = plan.filter("stored_copy IS NOT NULL").join(store, "stored_copy")
    files = landed_files.filter(F.col("entry_type") == "file").select(
        F.struct("batch_id", "filename").alias("landed_copy"), "content"
    )
    from_landing = plan.filter("stored_copy IS NULL").join(files, "landed_copy")
    copies = from_store.select("object_path", "content").unionByName(from_landing.select("object_path", "content"))
    return copies.dropDuplicates(["object_path"]).withColumn("stored_at", F.lit(stored_at).cast("timestamp"))
