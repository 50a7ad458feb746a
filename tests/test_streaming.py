"""The landing and request streams: same outcome as the batch job, restarts and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from pixledger.operators import reconcile
from pixledger.plans import catalog_jobs as CJ
from pixledger.plans.catalog import Catalog
from pixledger.streaming import ingest_stream as S
from tests.landing import PNG28, T0, Landing, mixed_batch


def landing_with_requests(tmp_path):
    land = mixed_batch(Landing(), "batch_001", 10, 123)
    land.batch("batch_002", [("a.png", "1")], {"a.png": PNG28})
    land.batch("batch_bad", [("a.png", "1")], {}, header="Filename,Label")
    common = dict(validate_only=False, force=False, requested_at=T0, received_at=T0)
    land.add("batch_requests", request_id=1, batch_id="batch_001", profile="compact", **common)
    land.add("batch_requests", request_id=1, batch_id="batch_001", profile="compact", **common)
    land.add("batch_requests", request_id=2, batch_id="batch_002", profile="audit", expected_width=28, **common)
    land.add("batch_requests", request_id=3, batch_id="never_landed", profile="compact", **common)
    return land.write(str(tmp_path / "land"))


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_stream_matches_batch_ingest_and_survives_restart(spark, tmp_path):
    root = landing_with_requests(tmp_path)
    cat = CJ.new_catalog(spark, root, str(tmp_path / "cat"))
    checkpoint = cat.path("_stream")
    S.start_landing_stream(spark, root, cat, checkpoint).awaitTermination()
    streamed = as_rows(S.stream_results(cat))
    batch = as_rows(CJ.ingest_compact(spark, root, catalog=str(tmp_path / "batch")))
    assert streamed == batch
    runs_before = cat.runs().count()
    records_before = cat.table("records").count()
    S.start_landing_stream(spark, root, cat, checkpoint).awaitTermination()
    assert cat.runs().count() == runs_before and cat.table("records").count() == records_before


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    root = landing_with_requests(tmp_path)
    cat = CJ.new_catalog(spark, root, str(tmp_path / "cat"))
    handle = S.landing_batch_handler(spark, root, cat, "test-stream")
    batches = spark.read.parquet(f"{root}/landing_batches.parquet")
    handle(batches, 0)
    runs, records = cat.runs().count(), cat.table("records").count()
    handle(batches, 0)
    assert (cat.runs().count(), cat.table("records").count()) == (runs, records)


def test_request_stream_serves_each_request_once(spark, tmp_path):
    root = landing_with_requests(tmp_path)
    cat = CJ.new_catalog(spark, root, str(tmp_path / "cat"))
    checkpoint = cat.path("_requests")
    S.start_request_stream(spark, root, cat, checkpoint).awaitTermination()
    results = {r["request_id"]: r for r in cat.table(S.REQUEST_RESULTS).collect()}
    assert sorted(results) == [1, 2, 3]
    assert results[1]["status"] == "COMPLETED_WITH_FAILURES" and results[1]["total_records"] == 14
    assert results[2]["status"] == "COMPLETED" and results[2]["profile"] == "audit"
    assert results[3]["status"] == "UNKNOWN_BATCH"
    S.start_request_stream(spark, root, cat, checkpoint).awaitTermination()
    assert cat.table(S.REQUEST_RESULTS).count() == 3


def test_requests_with_different_flags_share_one_reading_of_the_files(spark, tmp_path, monkeypatch):
    land = Landing()
    common = dict(requested_at=T0, received_at=T0)
    for i, (profile, force, width) in enumerate([("compact", False, 28), ("compact", True, 28), ("compact", False, 20), ("audit", False, 28), ("audit", False, 20)]):
        land.batch(f"b{i}", [("a.png", "1")], {"a.png": PNG28})
        land.add("batch_requests", request_id=i, batch_id=f"b{i}", profile=profile, validate_only=False, force=force, expected_width=width, **common)
    root = land.write(str(tmp_path / "land"))
    readings, file_facts = [], reconcile.file_facts
    monkeypatch.setattr(reconcile, "file_facts", lambda files: readings.append(files) or file_facts(files))
    cat = CJ.new_catalog(spark, root, str(tmp_path / "cat"))
    S.request_handler(spark, root, cat, "requests")(spark.read.parquet(f"{root}/batch_requests.parquet"), 0)
    results = sorted((r.request_id, r.status, r.passed_records) for r in cat.table(S.REQUEST_RESULTS).collect())
    assert results == [*[(i, "COMPLETED", 1) for i in range(4)], (4, "COMPLETED_WITH_FAILURES", 0)]
    assert len(readings) == 2  # one for each profile


def test_crash_before_the_results_runs_no_ingest_twice(spark, tmp_path, monkeypatch):
    root = landing_with_requests(tmp_path)
    cat = CJ.new_catalog(spark, root, str(tmp_path / "cat"))
    handle = S.request_handler(spark, root, cat, "requests")
    requests = spark.read.parquet(f"{root}/batch_requests.parquet")
    write, broken = Catalog.append, []

    def fail_once(self, name, rows):
        # First the audit request's ingest is cut off, then the results of both.
        if name not in broken and name in ("validation_events", S.REQUEST_RESULTS):
            broken.append(name)
            raise OSError("stopped")
        write(self, name, rows)

    monkeypatch.setattr(Catalog, "append", fail_once)
    for _ in range(2):
        with pytest.raises(OSError):
            handle(requests, 0)
    handle(requests, 0)
    assert sorted(broken) == sorted(["validation_events", S.REQUEST_RESULTS])
    runs = {r["run_id"]: (r["batch_id"], r["status"]) for r in cat.runs().collect()}
    assert sorted(runs.values()) == [("batch_001", "COMPLETED_WITH_FAILURES"), ("batch_002", "COMPLETED"), ("batch_002", "RUNNING")]
    results = {r["request_id"]: (r["status"], r["total_records"]) for r in cat.table(S.REQUEST_RESULTS).collect()}
    assert results == {1: ("COMPLETED_WITH_FAILURES", 14), 2: ("COMPLETED", 1), 3: ("UNKNOWN_BATCH", None)}
    assert {r["run_id"] for r in cat.table(S.REQUEST_RESULTS).collect()} - {None} <= set(runs)


def test_parts_added_later_are_served_once_however_late(spark, tmp_path):
    root = landing_with_requests(tmp_path)
    requests = spark.read.parquet(f"{root}/batch_requests.parquet").collect()
    schema = spark.read.parquet(f"{root}/batch_requests.parquet").schema
    parts = str(tmp_path / "parts")
    os.mkdir(parts)
    for name in os.listdir(root):
        if name != "batch_requests.parquet":
            shutil.copy(f"{root}/{name}", parts)

    def deliver(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{parts}/batch_requests.parquet")

    cat = CJ.new_catalog(spark, parts, str(tmp_path / "cat"))
    served = lambda: sorted(r["request_id"] for r in cat.table(S.REQUEST_RESULTS).collect())
    deliver([r for r in requests if r["request_id"] == 1])
    S.start_request_stream(spark, parts, cat, cat.path("_requests")).awaitTermination()
    assert served() == [1]
    months_ago = T0 - dt.timedelta(days=200)
    late = next(r for r in requests if r["request_id"] == 3).asDict() | {"received_at": months_ago}
    deliver([requests[0].asDict(), late])
    S.start_request_stream(spark, parts, cat, cat.path("_requests")).awaitTermination()
    assert served() == [1, 3]
