"""Link documents whose sets of word n-grams have a high Jaccard similarity.

This is a T-occurrence search in the manner of DivideSkip. The n-grams of a set are dealt by hash into
bundles. Two linked sets differ in at most d n-grams, so of d + T bundles at least T are equal, and
each bundle has an inverted list of the sets that hold it. A set may leave out its T - 1 longest lists:
every partner is still on one of its short lists. Those are merged in sort order by Spark's shuffle;
what the long ones would add is settled by binary search in the candidates' sorted sets. Bundles of
several n-grams keep the lists short even where many documents share a passage.

Equal sets are one node from the start. A large group of near copies would still put all its pairs
on the lists, so each list is first linked only to its least member. The second pass then compares
just those members of a list that are not connected yet, which finds every remaining link between
components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.llm.components import connected_components
from pixledger.llm.words import KEY, NO_ID, bit_filter, in_filter, row_key
from pixledger.session import materialize, scratch_tables

#: Sets are compared within levels of size; a level's largest set is about this many times its smallest.
LEVEL_RATIO = 1.3
#: Bits of a set's parity sketch.
SKETCH_BITS = 256
#: Bits of the finer sketch for lists that are compared pair by pair.
FINE_BITS = 1024
#: How many earlier lists of its set a row of such a list names.
EARLIER_LISTS = 8
#: The filter of repeated bundles has 2 ** FILTER_BITS bits: 4 MB, however many documents there are.
FILTER_BITS = 25
#: Texts whose bundles a task holds at once.
ROWS_AT_ONCE = 500
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """The sorted set of hashed word n-grams of a text, A-Z read in lower case.

    A text with fewer than ``n`` words is one n-gram; one without words, or null, has an empty set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.int64)
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64).view(np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    grams = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        grams = (grams ^ (grams >> np.uint64(29))) * MIX + hashes[k : k + len(grams)]
    return np.unique(grams.view(np.int64))


def node_id(grams: np.ndarray) -> int:
    """The identity of a set: equal sets are one node."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def _level(size: int) -> int:
    return int(math.log(size, LEVEL_RATIO))


def bundles(grams: np.ndarray, percent: int) -> list[dict]:
    """Per size level at which a set can meet partners, its hashed bundles and how many to leave out.

    A pair meets at the level of its larger set. Sets too small to differ at all have no bundles.
    """
    found = []
    for level in range(_level(len(grams)), _level(len(grams) * 100 // percent) + 1) if len(grams) else ():
        largest = math.ceil(LEVEL_RATIO ** (level + 1))
        differing = 2 * largest * (100 - percent) // (100 + percent)
        if differing:
            left_out = 1 + differing // 10
            keys = np.arange(differing + left_out + 1, dtype=np.uint64) * MIX + np.uint64(level)
            mixed = grams.view(np.uint64)
            np.add.at(keys, (mixed >> np.uint64(20)) % np.uint64(len(keys)), (mixed ^ (mixed >> np.uint64(31))) * MIX)
            found.append({"level": level, "left_out": left_out, "keys": keys.view(np.int64)})
    return found


def _offsets(lists: list) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list of 64-bit integers for each array."""
    return pa.ListArray.from_arrays(_offsets(arrays), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def parity_sketch(grams: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Whether an odd number of n-grams falls on each bit: sketches differ in no more bits than sets in n-grams."""
    odd = np.bincount(grams.view(np.uint64) >> np.uint64(65 - bits.bit_length()), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(a: str, b: str, percent: int, bits: int = SKETCH_BITS) -> Column:
    """Whether sizes and sketches of the structs ``a`` and ``b`` allow the required similarity."""
    sizes = [F.col(f"{side}.n_shingles") for side in (a, b)]
    differing = sum(
        F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(bits // 64)
    )
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (
        differing * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)
    )


def _short_lists(members: DataFrame, nodes: DataFrame, scratch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(bundle, set) for every bundle that several sets hold, without the longest lists of each set.

    Most bundles occur once. A bit filter of the others drops them before sets and bundles are moved.
    """
    every = members.select(F.inline("bundles")).select(F.explode("keys").alias("bundle"))
    repeated = scratch(every.groupBy("bundle").agg(F.count("*").alias("times")).where("times > 1").select("bundle"))
    shared = members.sparkSession.sparkContext.broadcast(bit_filter(repeated, "bundle", FILTER_BITS))

    @F.pandas_udf("array<long>")
    def repeated_only(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: k[in_filter(k, shared.value, FILTER_BITS)])

    held = members.select("node", F.inline("bundles")).select("node", "level", "left_out", repeated_only("keys").alias("keys"))
    held = scratch(held.select("node", "level", "left_out", F.explode("keys").alias("bundle")).distinct())
    lengths = scratch(held.groupBy("bundle").agg(F.count("*").alias("length")).where("length > 1"))
    longest_first = Window.partitionBy("node", "level").orderBy(F.desc("length"), "bundle")
    short = (
        held.join(lengths, "bundle")
        .withColumn("rank", F.row_number().over(longest_first))
        .where("rank > left_out")
        .select("node", "bundle")
    )
    return short.join(nodes.select("node", F.struct("node", "n_shingles", "sketch").alias("set")), "node").drop("node")


def _open_lists(placed: DataFrame) -> DataFrame:
    """The rows (bundle, set, component) of lists with sets that aren't connected yet.

    Texts that share a passage meet on many lists with the same members. One of these is enough.
    """
    lists = placed.groupBy("bundle").agg(
        F.count("*").alias("length"), F.bit_xor(F.xxhash64("set.node")).alias("members"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    )
    chosen = lists.where("low < high").groupBy("length", "members").agg(F.min("bundle").alias("bundle"))
    return placed.join(chosen.select("bundle"), "bundle")


def _open_pairs(placed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets on a common list that aren't connected yet and may be similar enough.

    Near copies meet on many lists. Each row names the lists of its set just before it, so that a pair which
    has met on one of these isn't made again. On the first list of a pair there is no such list.
    """
    before = Window.partitionBy("node").orderBy("bundle").rowsBetween(-EARLIER_LISTS, -1)
    rows = placed.select("bundle", "component", F.col("set.node").alias("node"))
    rows = rows.withColumn("earlier", F.collect_list("bundle").over(before))
    fine = nodes.select("node", F.struct("node", "n_shingles", F.col("fine").alias("sketch")).alias("set"))
    rows = rows.join(fine, "node").select("bundle", "component", "earlier", "set")
    other = rows.select("bundle", *[F.col(name).alias(f"{name}_b") for name in ("component", "earlier", "set")])
    pairs = rows.join(other, "bundle").where(
        (F.col("component") != F.col("component_b"))
        & (F.col("set.node") < F.col("set_b.node"))
        & ~F.arrays_overlap("earlier", "earlier_b")
        & may_link("set", "set_b", percent, FINE_BITS)
    )
    return pairs.select(F.col("set.node").alias("a"), F.col("set_b.node").alias("b"))


def verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """The candidate pairs (a, b) of nodes whose sets are similar enough."""

    @F.pandas_udf("node long, grams array<long>")
    def grams_of(texts: pd.Series) -> pd.DataFrame:
        grams = [ngram_hashes(text, n) for text in texts]
        return pd.DataFrame({"node": [node_id(g) for g in grams], "grams": grams})

    @F.pandas_udf("long")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            small, large = (a, b) if len(a) <= len(b) else (b, a)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            found.append(int(np.count_nonzero(large[at] == small)))
        return pd.Series(found, dtype="int64")

    with scratch_tables(docs.sparkSession) as scratch:
        pairs = scratch(pairs.distinct())
        used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        # One document of each node is enough, so copies are not read into sets again.
        used = scratch(nodes.join(used, "node").select("node", "key_id"))
        texts = docs.select("text", F.coalesce("doc_id", F.lit(NO_ID)).alias("key_id"))
        texts = texts.join(used.select("key_id").distinct(), "key_id", "left_semi")
        sets = scratch(texts.select(grams_of("text").alias("s")).select("s.*").dropDuplicates(["node"]))
        joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        both = F.size("left") + F.size("right") - F.col("shared")
        return materialize(
            joined.withColumn("shared", overlap("left", "right"))
            .where(F.col("shared") * 100 >= both * percent)
            .select("a", "b")
        )


def similar_groups(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Per document its set size and ``component_id``, the least id reachable over links.

    Rows with equal sets are linked; rows without words are linked with nothing and keep their own
    id. Null ids take part and get the least non-null id of their group, if any.
    """
    return _grouped(docs, n, percent).select("doc_id", "n_shingles", "component_id")


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Like ``similar_groups``, with each row's ``key_text`` and its ``component``, null without words."""
    docs = docs.select("doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                sets = [ngram_hashes(text, n) for text in batch["text"].to_pylist()]
                dealt = [bundles(grams, percent) for grams in sets]
                held = [level for levels in dealt for level in levels]
                fields = [pa.array([level[name] for level in held], pa.int32()) for name in ("level", "left_out")]
                keys = _lists([level["keys"] for level in held])
                levels = pa.StructArray.from_arrays([*fields, keys], names=["level", "left_out", "keys"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["key_text"], pa.array(map(node_id, sets), pa.int64()), pa.array(map(len, sets), pa.int64()),
                     _lists(list(map(parity_sketch, sets))), _lists([parity_sketch(grams, FINE_BITS) for grams in sets]),
                     pa.ListArray.from_arrays(_offsets(dealt), levels)],
                    names=["doc_id", "key_text", "node", "n_shingles", "sketch", "fine", "bundles"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key_text"), "text")
    # The bundles are by far the largest table, and only the short lists need them.
    with scratch_tables(docs.sparkSession) as scratch:
        described = scratch(texts.mapInArrow(
            describe,
            "doc_id long, key_text long, node long, n_shingles long, sketch array<long>, fine array<long>, "
            "bundles array<struct<level: int, left_out: int, keys: array<long>>>",
        ))
        members = materialize(described.select("doc_id", "key_text", "node", "n_shingles"))
        nodes = described.where("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("least_id"), *[F.first(name).alias(name) for name in ("n_shingles", "sketch", "fine")]
        )
        nodes = materialize(nodes.withColumn("key_id", F.coalesce("least_id", F.lit(NO_ID))))
        lists = materialize(_short_lists(described, nodes, scratch))
    sketches, nodes = nodes.select("node", "n_shingles", "fine"), nodes.select("node", "least_id", "key_id")
    heads = materialize(lists.groupBy("bundle").agg(F.min("set").alias("head")))
    star = lists.join(heads, "bundle").where((F.col("set.node") != F.col("head.node")) & may_link("set", "head", percent))
    star = star.select(F.col("head.node").alias("a"), F.col("set.node").alias("b"))
    first = verified(star, docs, nodes, n, percent)
    placed = lists.withColumn("node", F.col("set.node")).join(connected_components(first), "node", "left")
    placed = materialize(placed.select("bundle", "set", F.coalesce("component", "node").alias("component")))
    placed = materialize(_open_lists(placed))
    rest = _open_pairs(placed, sketches, percent)
    components = connected_components(first.unionByName(verified(rest, docs, nodes, n, percent)))
    named = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = materialize(named)
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select("node", "component", "component_id")
    return members.join(named, "node", "left").select(
        "doc_id", "key_text", "n_shingles", "component",
        F.expr("IF(n_shingles = 0, doc_id, component_id)").alias("component_id"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the row of least id from each group; repeated rows count as copies.

    A row without an id is kept only where its whole group has none. Rows without words all stay.
    """
    rows = _grouped(docs, n, percent).where("component IS NOT NULL")
    rows = rows.groupBy("component", "doc_id", "key_text").agg(F.count("*").alias("times"))
    rows = materialize(rows.withColumn("place", F.struct(F.isnull("doc_id"), "doc_id", "key_text")))
    kept = rows.groupBy("component").agg(F.min("place").alias("kept"))
    key = [F.coalesce("doc_id", F.lit(NO_ID)).alias("key_id"), "key_text"]
    marked = rows.join(kept, "component").select(*key, (F.col("place") == F.col("kept")).alias("stays"), "times")
    marked = materialize(marked.where("NOT stays OR times > 1"))
    keyed = docs.select("*", *[c.alias(f"_{name}") for c, name in zip(row_key(F.col("doc_id"), F.col("text")), KEY)])
    on = lambda other: [F.col(f"_{name}") == other[name] for name in KEY]
    repeated = marked.where("stays")
    once = keyed.join(marked, on(marked), "left_anti")
    first = keyed.join(repeated, on(repeated), "left_semi").dropDuplicates([f"_{name}" for name in KEY])
    return once.unionByName(first).select(*docs.columns)
