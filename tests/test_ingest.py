"""Ingest jobs over a catalogue folder: reruns, forced rebuilds, dry runs, conflicts, reuse, recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pixledger.plans import catalog_jobs as CJ
from pixledger.plans import ingest as I
from pixledger.plans.catalog import Catalog
from pixledger.sources.tables import landing_tables
from tests.landing import PNG28, T0, Landing, distinct_png, mixed_batch


def statuses(df):
    return {r["batch_id"]: (r["status"], r["total_records"], r["passed_records"], r["failed_records"]) for r in df.collect()}


def test_compact_run_rerun_and_force(spark, tmp_path):
    root = mixed_batch(Landing(), "batch_001", 10, 123).write(str(tmp_path / "land"))
    t = landing_tables(spark, root)
    cat = Catalog(spark, str(tmp_path / "cat"))
    first = statuses(I.ingest_compact(t, cat))
    assert first == {"batch_001": ("COMPLETED_WITH_FAILURES", 14, 8, 6)}
    assert cat.table("object_store").count() == 8
    second = statuses(I.ingest_compact(t, cat))
    assert second == {"batch_001": ("SKIPPED_ALREADY_PROCESSED", 14, 8, 6)}
    third = statuses(I.ingest_compact(t, cat, force=True))
    assert third == first
    runs = cat.runs().collect()
    assert len(runs) == 3 and sorted(r["status"] for r in runs).count("SKIPPED_ALREADY_PROCESSED") == 1
    assert all(r["run_id"].startswith("batch_001-") and len(r["run_id"]) == len("batch_001-") + 12 for r in runs)
    visible = cat.visible("records")
    assert visible.count() == 14
    assert visible.select("run_id").distinct().count() == 1
    assert cat.table("object_store").count() == 8  # the forced run reused every object
    passed = visible.filter(F.col("validation_status") == "PASS")
    assert passed.filter(F.col("object_path").isNull()).count() == 0
    assert visible.filter((F.col("validation_status") == "FAIL") & F.col("object_path").isNotNull()).count() == 0
    state = cat.batch_state().first()
    assert (state["status"], state["total_records"]) == ("COMPLETED_WITH_FAILURES", 14)


def test_dry_run_stores_nothing_and_never_causes_a_skip(spark, tmp_path):
    root = mixed_batch(Landing(), "batch_001", 10, 123).write(str(tmp_path / "land"))
    t = landing_tables(spark, root)
    cat = Catalog(spark, str(tmp_path / "cat"))
    dry = I.ingest_compact(t, cat, validate_only=True).first()
    assert dry["validate_only"] and dry["status"] == "COMPLETED_WITH_FAILURES"
    assert cat.table("object_store").count() == 0
    assert cat.table("records").filter(F.col("object_path").isNotNull()).count() == 0
    real = I.ingest_compact(t, cat).first()
    assert real["status"] == "COMPLETED_WITH_FAILURES"
    assert cat.table("object_store").count() == 8


def test_audit_counts_objects_and_events(spark, tmp_path):
    root = mixed_batch(Landing(), "batch_001", 50, 42).write(str(tmp_path / "land"))
    t = landing_tables(spark, root)
    cat = Catalog(spark, str(tmp_path / "cat"))
    assert statuses(I.ingest_audit(t, cat)) == {"batch_001": ("COMPLETED_WITH_FAILURES", 54, 48, 6)}
    assert cat.table("object_registry").count() == 52
    assert cat.table("object_store").count() == 52
    assert cat.visible("validation_events").count() == 432
    assert cat.visible("validation_events").filter(F.col("status") == "FAIL").count() == 13
    images = cat.visible("images")
    assert images.count() == 54
    assert images.filter(F.col("pipeline_version").isNull() | F.col("ingestion_method").isNull()).count() == 0


def test_two_identical_batches_share_objects(spark, tmp_path):
    land = Landing()
    files = {f"img_{i:06d}.png": distinct_png(i) for i in range(1, 9)}
    rows = [(name, str(i % 10)) for i, name in enumerate(files, start=1)]
    land.batch("batch_a", rows, files).batch("batch_b", rows, files)
    root = land.write(str(tmp_path / "land"))
    t = landing_tables(spark, root)
    cat = Catalog(spark, str(tmp_path / "cat"))
    result = statuses(I.ingest_audit(t, cat))
    assert result == {"batch_a": ("COMPLETED", 8, 8, 0), "batch_b": ("COMPLETED", 8, 8, 0)}
    images = cat.visible("images")
    assert images.count() == 16
    assert cat.table("object_registry").count() == 8
    assert {r[0] for r in cat.table("object_registry").select("first_seen_batch_id").collect()} == {"batch_a"}
    shared = images.groupBy("sha256_hash").count().filter("count > 1").count()
    assert shared == 8


def test_same_bytes_two_suffixes_make_two_files_one_registry_row(spark, tmp_path):
    land = Landing().batch("b1", [("x.png", "1")], {"x.png": PNG28}).batch("b2", [("x.jpg", "1")], {"x.jpg": PNG28})
    t = landing_tables(spark, land.write(str(tmp_path / "land")))
    cat = Catalog(spark, str(tmp_path / "cat"))
    I.ingest_audit(t, cat)
    assert cat.table("object_store").count() == 2
    assert cat.table("object_registry").count() == 1


def test_conflicting_stored_object_fails_the_batch_and_stays(spark, tmp_path):
    land = Landing().batch("b1", [("a.png", "1")], {"a.png": PNG28}).batch("b2", [("c.png", "2")], {"c.png": distinct_png(5)})
    t = landing_tables(spark, land.write(str(tmp_path / "land")))
    cat = Catalog(spark, str(tmp_path / "cat"))
    I.ingest_audit(t, cat)
    # Made-up damage for the test: the stored copy of b1's image gets other bytes under the same path.
    path = cat.table("object_store").filter(F.col("object_path").endswith(".png")).orderBy("object_path").collect()
    target = [r for r in path if r["content"] == PNG28][0]["object_path"]
    tampered = Catalog(spark, str(tmp_path / "cat2"))
    tampered.append(
        "object_store",
        spark.createDataFrame([(target, bytearray(b"other bytes"), T0)], "object_path string, content binary, stored_at timestamp"),
    )
    result = statuses(I.ingest_audit(t, tampered))
    assert result["b1"][0] == "FAILED" and result["b1"][1:] == (0, 0, 0)
    assert result["b2"][0] == "COMPLETED"
    stored = tampered.table("object_store").filter(F.col("object_path") == target).collect()
    assert [bytes(r["content"]) for r in stored] == [b"other bytes"]
    assert tampered.visible("images").filter("batch_id = 'b1'").count() == 0


def test_failed_rebuild_keeps_old_records(spark, tmp_path):
    good = Landing().batch("b1", [("a.png", "1")], {"a.png": PNG28})
    cat = Catalog(spark, str(tmp_path / "cat"))
    I.ingest_compact(landing_tables(spark, good.write(str(tmp_path / "l1"))), cat)
    bad = Landing().batch("b1", [("a.png", "1")], {"a.png": PNG28}, header="Filename,Label")
    result = I.ingest_compact(landing_tables(spark, bad.write(str(tmp_path / "l2"))), cat, force=True).first()
    assert result["status"] == "FAILED" and result["error_message"].startswith("metadata.csv schema mismatch")
    assert cat.visible("records").count() == 1
    empty = Landing().batch("b1", [], {})
    I.ingest_compact(landing_tables(spark, empty.write(str(tmp_path / "l3"))), cat, force=True)
    assert cat.visible("records").count() == 0


def test_recovery_closes_stale_runs(spark, tmp_path):
    land = Landing().batch("b1", [("a.png", "1")], {"a.png": PNG28}).batch("b2", [("a.png", "1")], {"a.png": PNG28})
    start = dt.datetime(2026, 5, 1, 8, 0, 0, tzinfo=dt.timezone.utc)
    common = dict(input_dir="/in", output_dir="/out", validate_only=False, force=False, total_records=0,
                  passed_records=0, failed_records=0, pipeline_version="0.2.0", ingestion_method="local_batch_cli")
    land.add("run_ledger", run_id="b1-000000000001", batch_id="b1", status="RUNNING", started_at=start, **common)
    land.add("run_ledger", run_id="b2-000000000001", batch_id="b2", status="RUNNING", started_at=start, **common)
    land.add("run_ledger", run_id="b2-000000000002", batch_id="b2", status="COMPLETED", started_at=start + dt.timedelta(hours=1),
             completed_at=start + dt.timedelta(hours=2), **common)
    root = land.write(str(tmp_path / "land"))
    cat = CJ.new_catalog(spark, root, str(tmp_path / "cat"))
    result = {r["run_id"]: r["needs_rerun"] for r in I.recover_interrupted(cat).collect()}
    assert result == {"b1-000000000001": True, "b2-000000000001": False}
    states = {r["run_id"]: r["status"] for r in cat.runs().collect()}
    assert states["b1-000000000001"] == "FAILED" and states["b2-000000000002"] == "COMPLETED"
    assert I.recover_interrupted(cat).count() == 0


def test_ingest_matches_verdicts_on_shared_tables(spark, data_dir, tmp_path):
    from pixledger.plans import jobs

    sf = f"{data_dir}/sf0.001"
    audit = statuses(CJ.ingest_audit(spark, sf, catalog=str(tmp_path / "a")))
    summary = statuses(jobs.batch_summary(spark, sf))
    conflicted = {b for r in jobs.object_conflict_check(spark, sf).collect() for b in r["batch_ids"]}
    for batch_id, row in summary.items():
        if batch_id in conflicted:
            assert audit[batch_id] == ("FAILED", 0, 0, 0)
        else:
            assert audit[batch_id] == row
    usable = {r["batch_id"] for r in jobs.batch_discovery(spark, sf).collect() if r["usable"]}
    assert {b for b, r in audit.items() if r[0] == "FAILED"} >= set(audit) - usable


def test_record_lineage_reuse(spark, tmp_path):
    old, new = distinct_png(301), distinct_png(302)
    land = Landing()
    land.batch("b1", [("o.png", "1"), ("n.png", "2"), ("gone.png", "3")], {"o.png": old, "n.png": new})
    land.batch("b2", [("n2.png", "2")], {"n2.png": new})
    import hashlib

    old_hash = hashlib.sha256(old).hexdigest()
    land.add(
        "object_registry", sha256_hash=old_hash, object_path=f"objects/{old_hash[:2]}/{old_hash}.png",
        original_filename="first.png", first_seen_batch_id="b0", first_seen_image_id="0" * 24, created_at=T0,
    )
    root = land.write(str(tmp_path / "land"))
    rows = {(r["batch_id"], r["source_path"].rsplit("/", 1)[1]): r for r in CJ.record_lineage(spark, root).collect()}
    assert rows[("b1", "o.png")]["reused"] and rows[("b1", "o.png")]["first_seen_batch_id"] == "b0"
    assert rows[("b1", "n.png")]["reused"] is False and rows[("b1", "n.png")]["first_seen_batch_id"] == "b1"
    assert rows[("b2", "n2.png")]["reused"] is True and rows[("b2", "n2.png")]["first_seen_batch_id"] == "b1"
    gone = rows[("b1", "gone.png")]
    assert (gone["sha256"], gone["raw_object_path"], gone["first_seen_batch_id"], gone["reused"]) == (None, None, None, False)
    assert gone["failed_checks"][0] == "file_exists"


def test_written_audit_catalogue_reconciles(spark, tmp_path):
    root = mixed_batch(Landing(), "batch_001", 10, 123).batch("batch_002", [("a.png", "1")], {"a.png": PNG28}).write(
        str(tmp_path / "land")
    )
    cat = Catalog(spark, str(tmp_path / "cat"))
    t = landing_tables(spark, root)
    I.ingest_audit(t, cat)
    I.ingest_audit(t, cat)  # a rebuild replaces, never duplicates
    rows = {r["batch_id"]: r for r in cat.reconcile().collect()}
    assert set(rows) == {"batch_001", "batch_002"}
    assert all(r["consistent"] for r in rows.values())
    assert (rows["batch_001"]["records"], rows["batch_001"]["events"], rows["batch_001"]["failed_records"]) == (14, 112, 6)
