"""Reports of our own, checked against brute-force counts over the per-record results."""

from __future__ import annotations

import hashlib
from collections import Counter

from pixledger.plans import jobs
from tests.landing import BADCRC, NOT_A_PNG, PNG20, T0, Landing, distinct_png, mixed_batch


def landing(tmp_path):
    land = mixed_batch(Landing(), "batch_001", 10, 123)
    land.batch("batch_002", [("a.png", "x"), ("a.png", "1"), ("b.png", "2")], {"a.png": BADCRC, "b.png": PNG20})
    land.batch("batch_003", [("c.png", "3")], {"c.png": NOT_A_PNG, "d.png": distinct_png(99)})
    land.batch("batch_empty", [], {})
    land.tables["landing_batches"][0]["uploader"] = "alice"
    land.tables["landing_batches"][1]["uploader"] = "alice"
    land.tables["landing_batches"][3]["uploader"] = "bob"
    return land.write(str(tmp_path))


def test_compact_reason_counts_match_verdicts(spark, tmp_path):
    root = landing(tmp_path)
    expected = Counter()
    for r in jobs.compact_verdict(spark, root).collect():
        for code in r["reason_codes"]:
            expected[(r["batch_id"], code)] += 1
    got = {(r["batch_id"], r["reason_code"]): r["records"] for r in jobs.compact_reason_counts(spark, root).collect()}
    assert got == dict(expected)
    assert got[("batch_002", "duplicate_filename_in_batch")] == 1
    assert got[("batch_002", "invalid_dimensions")] == 1


def test_uploader_quality_matches_verdicts(spark, tmp_path):
    root = landing(tmp_path)
    verdicts = {r["image_id"]: r for r in jobs.audit_verdict(spark, root).collect()}
    owner = {"batch_001": "alice", "batch_002": "alice", "batch_003": None}
    records, passed = Counter(), Counter()
    for v in verdicts.values():
        records[owner[v["batch_id"]]] += 1
        passed[owner[v["batch_id"]]] += v["validation_status"] == "PASSED"
    got = {r["uploader"]: r for r in jobs.uploader_quality(spark, root).collect()}
    assert set(got) == {"alice", "bob", None}
    assert (got["bob"]["batches"], got["bob"]["records"], got["bob"]["pass_rate"]) == (1, 0, None)
    for who in ("alice", None):
        assert got[who]["records"] == records[who] and got[who]["passed"] == passed[who]
        assert abs(got[who]["pass_rate"] - passed[who] / records[who]) < 1e-12
    assert got["alice"]["batches"] == 2


def test_files_with_unknown_bytes_keep_their_recorded_size_only(spark, tmp_path):
    land = Landing().batch("b", [("a.png", "1")], {"a.png": b"abc"})
    land.add("landed_files", batch_id="b", filename="lost.png", entry_type="file", size_bytes=90, modified_at=T0)
    root = land.write(str(tmp_path / "land"))
    hashes = {r.filename: r.sha256 for r in jobs.content_hash(spark, root).collect()}
    assert hashes == {"a.png": hashlib.sha256(b"abc").hexdigest(), "lost.png": None}
    assert {r.filename: r.size_bytes for r in jobs.object_scan(spark, root).collect()} == {"a.png": 3, "lost.png": None}
    plan = jobs.approx_size_quantiles(spark, root)
    assert [(r.files, r.p75) for r in plan.collect()] == [(2, 90)]
    assert "content" not in plan._jdf.queryExecution().executedPlan().toString()
