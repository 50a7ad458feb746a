"""Group near-duplicate documents with one-permutation MinHash and banded buckets.

One hash function deals a set's word n-grams into bins, and each bin keeps its least hash. An empty bin
copies the first filled bin of its own random order (optimal densification), so small sets have full
signatures too. Bands of the signature are buckets: sets above the threshold share at least one with
a probability of more than 0.999999.

A bucket gives candidate links in the shape of stars: every set meets the first and the last one of
its bucket. That connects nearly all copies, and a bucket whose sets are connected is done. In the others
the sets that are still apart are held against each other by size and sketch, and only those that may be
similar become further candidates. All candidates are confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.components import connected_components
from pixledger.llm.ngram_join import MIX, may_link, ngram_hashes, node_id, parity_sketch, verified
from pixledger.llm.words import NO_ID
from pixledger.session import materialize

N = 3
MIN_PERCENT = 85
BANDS, ROWS = 36, 7
EMPTY = np.uint64(2**64 - 1)
#: The order in which each bin looks for a filled one.
ORDERS = np.random.default_rng(1).permuted(np.tile(np.arange(BANDS * ROWS), (BANDS * ROWS, 1)), axis=1)


def signature(grams: np.ndarray) -> np.ndarray:
    """The densified least hash of each bin; ``grams`` must not be empty."""
    mixed = grams.view(np.uint64) * MIX
    mixed ^= mixed >> np.uint64(32)
    least = np.full(BANDS * ROWS, EMPTY)
    np.minimum.at(least, (mixed >> np.uint64(20)) % np.uint64(len(least)), mixed * MIX)
    filled = least != EMPTY
    return least[ORDERS[np.arange(len(least)), filled[ORDERS].argmax(axis=1)]] if not filled.all() else least


def buckets(grams: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """One hashed bucket per band; none for sets too small to be similar to any other."""
    if len(grams) * 100 < percent * (len(grams) + 1):
        return np.empty(0, dtype=np.int64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature(grams).reshape(BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(29))) * MIX + column
    return keys.view(np.int64)


def _described(docs: DataFrame, percent: int, n: int) -> DataFrame:
    """(doc_id, node, n_shingles, sketch, buckets) of every document; equal sets are one node."""

    @F.pandas_udf("node long, n_shingles long, sketch array<long>, buckets array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sets = [ngram_hashes(text, n) for text in texts]
        rows = [(node_id(g), len(g), parity_sketch(g), buckets(g, percent)) for g in sets]
        return pd.DataFrame(rows, columns=["node", "n_shingles", "sketch", "buckets"])

    return docs.select("doc_id", describe("text").alias("s")).select("doc_id", "s.*")


def near_duplicate_groups(docs: DataFrame, n: int = N, percent: int = MIN_PERCENT) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the least id reachable over links) and ``kept``.

    A document is kept if its id is its group's least, or if it has no id and nobody in its group has.
    Documents without words, empty or null are linked with nothing. Repeated rows have equal sets
    and so share a group. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    members = materialize(_described(docs, percent, n))
    nodes = members.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), *[F.first(c).alias(c) for c in ("n_shingles", "sketch", "buckets")]
    )
    nodes = materialize(nodes.withColumn("key_id", F.coalesce("least_id", F.lit(NO_ID))))
    held = nodes.select("node", F.explode("buckets").alias("bucket"))
    centres = held.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    held = materialize(held.join(materialize(centres), "bucket"))
    stars = held.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b").distinct()
    known = nodes.select("node", F.struct("n_shingles", "sketch").alias("set"))
    stars = stars.join(known.toDF("a", "set_a"), "a").join(known.toDF("b", "set_b"), "b")
    links = verified(stars.where(may_link("set_a", "set_b", percent)).select("a", "b"), docs, nodes, n, percent)
    # The centres have met their whole buckets; of the other sets, only unconnected ones can still gain links.
    placed = held.where("node NOT IN (low, high)").join(connected_components(links), "node", "left")
    placed = materialize(placed.select("bucket", "node", F.coalesce("component", "node").alias("component")))
    spread = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = placed.join(spread.where("low < high").select("bucket"), "bucket").join(known, "node")
    rest = materialize(rest.select("bucket", F.struct("node", "component", "set.*").alias("set")))
    pairs = rest.join(rest.withColumnRenamed("set", "other"), "bucket").where(
        (F.col("set.node") < F.col("other.node"))
        & (F.col("set.component") != F.col("other.component"))
        & may_link("set", "other", percent)
    )
    pairs = pairs.select(F.col("set.node").alias("a"), F.col("other.node").alias("b"))
    links = links.unionByName(verified(pairs, docs, nodes, n, percent))
    named = nodes.select("node", "least_id").join(connected_components(links), "node", "left")
    named = materialize(named.withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = named.join(least, "component").select("node", "component_id")
    rows = members.select("doc_id", "node", "n_shingles").join(groups, "node", "left")
    rows = rows.withColumn("component_id", F.expr("IF(n_shingles = 0, doc_id, component_id)"))
    return rows.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
