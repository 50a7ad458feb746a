"""Parallel numbering within groups: every group gets exactly 1..n in order, however it is read."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pixledger.operators.ordinal import number_within


def check(rows, group_key, order_key, out):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[group_key], []).append((r[order_key], r[out]))
    for items in by_group.values():
        items.sort()
        assert [n for _, n in items] == list(range(1, len(items) + 1))


def test_range_numbering_is_consistent_under_pruning(spark):
    rnd = random.Random(7)
    # One bulk group holds most rows, as a bulk import would.
    data = [("bulk", f"name_{rnd.random():.12f}", i) for i in range(3000)]
    data += [(f"g{i % 7}", f"n{i:05d}", i) for i in range(400)]
    df = spark.createDataFrame(data, "g string, name string, payload int")
    numbered = number_within(df, ["g"], "name", "rn")
    check(numbered.select("g", "name", "rn").collect(), "g", "name", "rn")
    check(numbered.collect(), "g", "name", "rn")
    assert numbered.select("g", "rn").distinct().count() == len(data)


def test_chunked_numbering_drops_copies(spark):
    data = [("a", i) for i in range(1, 2001)] + [("a", 5), ("a", 1500), ("b", 3)]
    df = spark.createDataFrame(data, "g string, line bigint")
    numbered = number_within(df, ["g"], "line", "rn", chunk=F.floor(F.col("line") / 100), drop_copies=True)
    rows = numbered.collect()
    assert len(rows) == 2001
    check(rows, "g", "line", "rn")
