"""Reports on a written catalogue, and reports on a small landing area, against rows counted by hand."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from pixledger.plans import catalog_jobs, history, jobs
from tests.landing import PNG28, T0, Landing, distinct_png

HOUR = dt.timedelta(hours=1)


@pytest.fixture
def catalogue(tmp_path):
    land = Landing()

    def run(run_id, batch_id, hours, status, rows, totals=(0, 0, 0)):
        land.add("catalog_runs", run_id=run_id, batch_id=batch_id, source_path=f"/in/{batch_id}", status=status, started_at=T0 + hours * HOUR,
                 completed_at=T0 + (hours + 1) * HOUR, total_records=totals[0], passed_records=totals[1], failed_records=totals[2])
        for number, name, verdict, digest in rows:
            land.add("catalog_images", run_id=run_id, row_number=number, filename=name, validation_status=verdict, sha256_hash=digest)

    run("a-1", "a", 0, "COMPLETED", [(1, "gone.png", "PASSED", "h9")], (1, 1, 0))
    run("a-2", "a", 1, "COMPLETED", [(1, "x.png", "PASSED", "h1"), (2, "x.png", "FAILED", "h1"), (3, "", "FAILED", None), (4, "old.png", "PASSED", "h2")], (4, 2, 2))
    run("a-3", "a", 2, "COMPLETED_WITH_FAILURES", [(1, "new.png", "PASSED", "h3"), (5, "x.png", "PASSED", "h1"), (7, "x.png", "PASSED", "h1"), (9, "", "FAILED", None)], (4, 3, 2))
    run("a-4", "a", 3, "FAILED", [(1, "x.png", "PASSED", "h1"), (2, "z.png", "FAILED", None)])
    run("b-1", "b", 0, "COMPLETED", [(1, "b.png", "PASSED", "h1")], (1, 1, 0))
    run("c-1", "c", 0, "RUNNING", [(1, "c.png", "PASSED", "h1")])
    land.add("object_registry", sha256_hash="h1", object_path="objects/h1.png", first_seen_batch_id="first")
    return land.write(str(tmp_path / "catalogue"))


def test_diff_follows_repeated_names_and_shifted_rows(spark, catalogue):
    assert {tuple(r) for r in history.batch_diff(spark, catalogue).collect()} == {
        ("a", "new.png", 1, "appeared", None, "PASSED", "a-2", "a-3"),
        ("a", "old.png", 1, "disappeared", "PASSED", None, "a-2", "a-3"),
        ("a", "x.png", 2, "verdict_changed", "FAILED", "PASSED", "a-2", "a-3"),
    }


def test_lineage_counts_visible_records_only(spark, catalogue):
    rows = history.catalog_lineage(spark, catalogue).collect()
    assert {(r.batch_id, r.row_number, r.run_id, r.object_path, r.referencing_records) for r in rows} == {
        ("a", 1, "a-3", None, 1), ("a", 5, "a-3", "objects/h1.png", 3), ("a", 7, "a-3", "objects/h1.png", 3),
        ("a", 9, "a-3", None, 0), ("b", 1, "b-1", "objects/h1.png", 3),
    }
    (blank,) = [r for r in rows if r.filename == ""]
    assert blank.source_path == "/in/a/images/<missing_filename>"
    assert blank.image_id == hashlib.sha256(b"a::9").hexdigest()[:24]
    assert [tuple(r) for r in history.catalog_lineage(spark, catalogue, batch_id="b").collect()] == [tuple(r) for r in rows if r.batch_id == "b"]


def test_status_report_finds_wrong_counts_and_leftovers(spark, catalogue):
    assert {tuple(r) for r in history.catalog_status_report(spark, catalogue).collect()} == {
        ("a", "a-3", 3, 1, False, 2), ("b", "b-1", 1, 0, True, 0), ("c", None, 0, 0, None, 1),
    }


def test_dataset_changes_between_two_moments(spark, tmp_path):
    land = Landing()
    rows = {
        "a-1": (0, "COMPLETED", [("h1", 1, "PASSED"), ("h2", 2, "PASSED"), ("h3", 3, "PASSED"), ("h4", None, "PASSED"), ("h5", 5, "FAILED")]),
        "a-2": (5, "COMPLETED", [("h1", 1, "PASSED"), ("h2", 7, "PASSED"), ("h2", 2, "PASSED"), ("h4", 4, "PASSED"), ("h5", 5, "PASSED"), (None, 1, "PASSED")]),
        "a-3": (6, "FAILED", [("h9", 9, "PASSED")]),
        "b-1": (9, "COMPLETED", [("h8", 8, "PASSED")]),
    }
    for run_id, (hours, status, images) in rows.items():
        land.add("catalog_runs", run_id=run_id, batch_id=run_id[0], status=status, started_at=T0 + hours * HOUR, completed_at=T0 + (hours + 1) * HOUR)
        for number, (digest, label, verdict) in enumerate(images, 1):
            land.add("catalog_images", run_id=run_id, row_number=number, filename="x", label=label, validation_status=verdict, sha256_hash=digest)
    root = land.write(str(tmp_path / "moments"))
    at = lambda hours: f"{T0 + hours * HOUR:%Y-%m-%d %H:%M:%S}"
    changes = lambda a, b: {tuple(r) for r in history.dataset_changes(spark, root, at(a), at(b)).selectExpr("sha256_hash", "change", "string(old_labels)", "string(new_labels)").collect()}
    assert changes(1, 9) == {
        ("h2", "relabelled", "[2]", "[2, 7]"), ("h3", "withdrawn", "[3]", None), ("h4", "relabelled", "[]", "[4]"), ("h5", "added", None, "[5]"),
    }
    swapped = {"added": "withdrawn", "withdrawn": "added", "relabelled": "relabelled"}
    assert changes(9, 1) == {(digest, swapped[change], new, old) for digest, change, old, new in changes(1, 9)}
    assert changes(6, 8) == set()


@pytest.fixture
def small(tmp_path):
    """b1: one good record, a wrong label, a missing file and an orphan copy; b2, a day later: two good ones."""
    land = Landing()
    land.batch("b1", [("a.png", "1"), ("b.png", "12"), ("gone.png", "3")], {"a.png": PNG28, "b.png": distinct_png(1), "z.png": PNG28})
    land.batch("b2", [("c.png", "1"), ("d.png", "7")], {"c.png": PNG28, "d.png": distinct_png(2)}, landed_at=T0 + 24 * HOUR)
    land.add("object_registry", sha256_hash="old", object_path="objects/old.png", first_seen_batch_id="b0")
    return land.write(str(tmp_path / "small"))


def hashed(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_landing_reports_equal_hand_counts(spark, small):
    got = lambda name: [tuple(r) for r in getattr(jobs, name)(spark, small).collect()]
    assert got("validation_counts") == [("b1", "FAILED", 3), ("b1", "PASSED", 1), ("b2", "PASSED", 2)]
    assert sorted(got("label_distribution")) == [("b1", 1, 1, 1.0), ("b2", 1, 1, 0.5), ("b2", 7, 1, 0.5)]
    assert sorted(got("daily_quality_trend")) == [(dt.date(2026, 3, 1), 1, 4, 1, 0.25), (dt.date(2026, 3, 2), 1, 2, 2, 1.0)]
    drift = {(r[0].day, r[1]): r[2:] for r in got("label_balance_drift")}
    assert len(drift) == 20 and {k: v for k, v in drift.items() if v != (0, 0.0)} == {(1, 1): (1, 1.0), (2, 1): (1, 0.5), (2, 7): (1, 0.5)}
    assert sorted(r[1:5] for r in got("curated_dataset")) == [(1, 2, "b1", "a.png"), (7, 1, "b2", "d.png")]
    assert sorted(got("failure_reason_breakdown")) == [
        ("b1", "dimensions_28x28", 1, 1), ("b1", "file_exists", 1, 1), ("b1", "image_readable", 1, 1), ("b1", "label_in_range_0_9", 2, 2),
        ("b1", "label_is_integer", 1, 1), ("b1", "label_present", 1, 1), ("b1", "metadata_present", 1, 1), ("b1", "unique_content_hash_in_batch", 2, 2),
    ]
    assert sorted(r[1:3] for r in got("quarantine_listing")) == [("b1", "b.png"), ("b1", "z.png")]
    assert sorted(r[:3] for r in got("approx_distinct_hashes")) == [("b1", 3, 2), ("b2", 2, 2)]
    assert [r.filename for r in jobs.record_listing(spark, small, k=3).collect()] == ["a.png", "b.png", "c.png"]
    assert [r.filename for r in jobs.record_listing(spark, small, batch_id="b2").collect()] == ["c.png", "d.png"]
    assert sorted(r[2] for r in got("provenance_stamp") if r[0] == "b2") == ["/landing/test/b2/images/c.png", "/landing/test/b2/images/d.png"]


def test_catalogue_jobs_equal_hand_counts(spark, small, tmp_path):
    rows = catalog_jobs.ingest_many_batches(spark, small).collect()
    assert sorted((r.batch_id, r.filename, r.validation_status) for r in rows) == [
        ("b1", "a.png", "PASSED"), ("b1", "b.png", "FAILED"), ("b1", "gone.png", "FAILED"), ("b1", "z.png", "FAILED"),
        ("b2", "c.png", "PASSED"), ("b2", "d.png", "PASSED"),
    ]
    registry = catalog_jobs.object_registry_merge(spark, small).collect()
    assert {(r.sha256_hash, r.first_seen_batch_id, r.is_new) for r in registry} == {
        ("old", "b0", False), (hashed(PNG28), "b1", True), (hashed(distinct_png(1)), "b1", True), (hashed(distinct_png(2)), "b2", True),
    }
    replaced = catalog_jobs.batch_replace(spark, small).collect()
    assert sorted((r.batch_id, r.records, r.passed_records) for r in replaced) == [("b1", 4, 1), ("b2", 2, 2)]
