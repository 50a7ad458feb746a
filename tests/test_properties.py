"""Invariants on random landing areas, and independence from the number of shuffle partitions."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pixledger.plans import jobs
from tests.landing import BADCRC, NOT_A_PNG, PNG20, PNG28, Landing, distinct_png

CONTENTS = [PNG28, PNG20, BADCRC, NOT_A_PNG, b"", distinct_png(1), distinct_png(2), distinct_png(3)]
NAMES = ["a.png", "b.png", "c.PNG", " a.png ", "", ".hidden", "_tmp.png", "é.png"]
LABELS = ["1", "7", "12", "-1", "cat", " +3 ", "", "007"]

_counter = itertools.count()


@st.composite
def landing_areas(draw):
    land = Landing()
    for b in range(draw(st.integers(1, 3))):
        n_rows = draw(st.integers(0, 6))
        rows = [
            None if draw(st.booleans()) and draw(st.booleans()) else (draw(st.sampled_from(NAMES)), draw(st.sampled_from(LABELS)))
            for _ in range(n_rows)
        ]
        files = {
            name.strip() if draw(st.booleans()) else name: draw(st.sampled_from(CONTENTS))
            for name in draw(st.lists(st.sampled_from(NAMES[:4] + NAMES[5:]), max_size=5, unique=True))
        }
        files.pop("", None)
        land.batch(f"batch_{b}", rows, files)
    return land


def snapshot(spark, root):
    summary = sorted(tuple(r) for r in jobs.batch_summary(spark, root).collect())
    union = sorted(tuple(r) for r in jobs.record_union(spark, root).collect())
    events = jobs.validation_events(spark, root).collect()
    content = jobs.duplicate_content(spark, root).collect()
    report = {r["batch_id"]: r for r in jobs.orphan_missing_report(spark, root).collect()}
    return summary, union, events, content, report


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(landing_areas())
def test_invariants_and_partition_independence(spark, tmp_path_factory, land):
    root = land.write(str(tmp_path_factory.mktemp(f"prop{next(_counter)}")))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot(spark, root)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = snapshot(spark, root)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    summary, union, events, content, report = seven
    assert one[0] == summary and one[1] == union
    assert sorted(map(tuple, one[2])) == sorted(map(tuple, events))
    for batch_id, total, passed, failed, _ in summary:
        assert total == passed + failed
        assert total == report[batch_id]["manifest_records"] + report[batch_id]["orphans"]
        numbers = sorted(r[1] for r in union if r[0] == batch_id)
        assert numbers == list(range(1, total + 1))
    assert len(events) == 8 * len(union)
    firsts = {}
    for r in content:
        if not r["is_duplicate"]:
            key = (r["batch_id"], r["sha256"])
            assert key not in firsts
            firsts[key] = r["row_number"]
    for r in content:
        assert firsts[(r["batch_id"], r["sha256"])] <= r["row_number"]
