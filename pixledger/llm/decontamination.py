"""Find benchmark items inside documents.

An item counts as leaked when a document holds at least 80% of its distinct five-word shingles.
Items are partitioned by size. Each is sketched by its k smallest shingle hashes (bottom-k MinHash),
with k one more than the shingles that the largest item of its size class may lack. So every
document that holds enough of an item shares at least one hash with its sketch, however long the
document is, and the exact shingles then settle each candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.words import KEY, row_key, shingles, split_words
from pixledger.session import materialize

SHINGLE = 5
MIN_PERCENT = 80
NOT_WORD = r"[^\p{L}\p{N}]+"


def _words():
    return split_words(F.lower("text"), NOT_WORD).alias("words")


def _text_shingles(n: int):
    return F.array_distinct(shingles(F.col("words"), n, lambda ws: F.concat_ws(" ", *ws)))


def leaked_items(docs: DataFrame, benchmark: DataFrame, n: int = SHINGLE, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document and benchmark item it contains, with the share of shingles found.

    Words are runs of letters and digits, compared in lower case. Items or documents with fewer
    than ``n`` words, empty or null, match nothing. Repeated rows of ``benchmark`` count once; rows
    of ``docs`` are told apart by id and text. Other columns are ignored.
    """
    items = (
        benchmark.select("item_id", "text").distinct()
        .select("item_id", F.xxhash64("item_id", "text").alias("item_key"), _words())
        .select("item_id", "item_key", _text_shingles(n).alias("parts"))
        .withColumn("n_shingles", F.size("parts"))
        .where("n_shingles > 0")
    )
    items = materialize(items)
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1).cast("int") - 1
    allowed = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    sketch = materialize(
        items.select(
            "item_key",
            F.explode(
                F.slice(F.array_sort(F.transform("parts", lambda p: F.xxhash64(p))), F.lit(1), allowed)
            ).alias("hash"),
        )
    )
    texts = docs.select("doc_id", "text", *row_key(F.col("doc_id"), F.col("text")))
    hashed = texts.select(*KEY, _words()).select(
        *KEY, F.explode(shingles(F.col("words"), n, lambda ws: F.xxhash64(F.concat_ws(" ", *ws)))).alias("hash")
    )
    candidates = materialize(hashed.join(sketch, "hash").select(*KEY, "item_key").distinct())
    parts = items.select("item_key", "item_id", "n_shingles", F.explode("parts").alias("part"))
    return (
        texts.join(candidates.select(*KEY).distinct(), KEY, "left_semi")
        .dropDuplicates(KEY)
        .select("doc_id", *KEY, _words())
        .select("doc_id", *KEY, F.explode(_text_shingles(n)).alias("part"))
        .join(parts, "part")
        .groupBy("doc_id", *KEY, "item_key", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .join(candidates, [*KEY, "item_key"], "left_semi")
        .where(F.col("n_found") * 100 >= F.col("n_shingles") * percent)
        .select("doc_id", "item_id", "n_shingles", "n_found", *KEY)
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaks = materialize(leaked_items(docs, benchmark).select(*KEY).distinct())
    keyed = docs.select("*", *row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(leaks, KEY, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return leaked_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop(*KEY)
