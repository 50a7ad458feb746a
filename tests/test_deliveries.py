"""Landing areas that change between two ingests, repaired objects and bytes nobody knows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pixledger.functions.identity import object_path
from pixledger.operators import objects as O
from pixledger.operators import reconcile
from pixledger.plans import catalog_jobs, deliveries, ingest, jobs
from pixledger.plans.catalog import Catalog
from pixledger.sources.tables import LATER, landing_tables
from tests.landing import PNG28, T0, Landing, distinct_png


def path_of(content: bytes, suffix: str = ".png") -> str:
    digest = hashlib.sha256(content).hexdigest()
    return f"objects/{digest[:2]}/{digest}{suffix}"


def one(name: str, content: bytes, label: str = "1") -> tuple[list, dict]:
    return [(name, label)], {name: content}


def changed_area(tmp_path) -> str:
    """Four batches, of which all but ``kept`` land again in another state, and a new one."""
    first = (
        Landing()
        .batch("kept", *one("a.png", distinct_png(1)))
        .batch("changed", *one("b.png", distinct_png(2)))
        .batch("mended", *one("c.png", distinct_png(3)), header="Filename,Label")
        .batch("broken", *one("d.png", distinct_png(4)))
    )
    later = (
        Landing()
        .batch("changed", [("b.png", "1"), ("e.png", "99")], {"b.png": distinct_png(5), "e.png": distinct_png(6)})
        .batch("mended", *one("c.png", distinct_png(3)))
        .batch("broken", *one("d.png", distinct_png(4)), has_manifest=False)
        .batch("new", *one("f.png", distinct_png(1)))
    )
    for name, table in LATER.items():
        first.tables[table] = later.tables[name]
    return first.write(str(tmp_path / "land"))


def test_rerun_takes_up_new_batches_retries_failed_and_skips_finished_ones(spark, tmp_path):
    root, folder = changed_area(tmp_path), str(tmp_path / "cat")
    rows = deliveries.ingest_later_deliveries(spark, root, catalog=folder).collect()
    assert {tuple(r) for r in rows} == {
        ("kept", "first", "SKIPPED_ALREADY_PROCESSED", 1, 1, 0),
        ("changed", "later", "SKIPPED_ALREADY_PROCESSED", 1, 1, 0),
        ("mended", "later", "COMPLETED", 1, 1, 0),
        ("broken", "later", "SKIPPED_ALREADY_PROCESSED", 1, 1, 0),
        ("new", "later", "COMPLETED", 1, 1, 0),
    }
    cat = Catalog(spark, folder, base=root)
    assert cat.table("run_ledger").where("seq = 2").count() == 9
    assert {r.batch_id for r in cat.visible("records").collect()} == {"kept", "changed", "mended", "broken", "new"}
    assert cat.table("object_store").count() == 4


def test_only_really_changed_batches_are_rebuilt(spark, tmp_path):
    first, later = Landing(), Landing()
    pair = [("a.png", "1"), ("b.png", "2")], {"a.png": distinct_png(1), "b.png": distinct_png(2)}
    for batch in ("same", "bytes", "label", "order", "unmanifested", "alone"):
        first.batch(batch, *pair)
    later.batch("same", *pair, header='"filename",label', landed_at=T0.replace(year=T0.year + 1))
    later.batch("bytes", pair[0], {"a.png": distinct_png(1), "b.png": distinct_png(3)})
    later.batch("label", [("a.png", "1"), ("b.png", "99")], pair[1])
    later.batch("order", pair[0][::-1], pair[1])
    later.batch("unmanifested", *pair, has_manifest=False)
    later.batch("new", *pair)
    for name, table in LATER.items():
        first.tables[table] = later.tables[name]
    root, folder = first.write(str(tmp_path / "land")), str(tmp_path / "cat")
    rows = deliveries.rebuild_changed_batches(spark, root, catalog=folder).collect()
    assert {tuple(r) for r in rows} == {
        ("same", False, "SKIPPED_ALREADY_PROCESSED", 2, 2, 0),
        ("bytes", True, "COMPLETED", 2, 2, 0),
        ("label", True, "COMPLETED_WITH_FAILURES", 2, 1, 1),
        ("order", True, "COMPLETED", 2, 2, 0),
        ("unmanifested", True, "FAILED", 0, 0, 0),
    }
    cat = Catalog(spark, folder, base=root)
    assert {r.batch_id for r in cat.table("run_ledger").where("force AND seq = 2").collect()} == {"bytes", "label", "order", "unmanifested"}
    assert cat.visible("records").where("batch_id = 'unmanifested'").count() == 2


def test_redelivery_replaces_records_unless_its_run_fails(spark, tmp_path):
    root, folder = changed_area(tmp_path), str(tmp_path / "cat")
    rows = deliveries.redelivery_rebuild(spark, root, catalog=folder).collect()
    assert {tuple(r) for r in rows} == {
        ("changed", "COMPLETED_WITH_FAILURES", "later", 2, 1, 1, 1),
        ("mended", "COMPLETED", "later", 1, 1, 0, 0),
        ("broken", "FAILED", "first", 1, 1, 0, 0),
        ("new", "COMPLETED", "later", 1, 1, 0, 0),
    }
    cat = Catalog(spark, folder, base=root)
    assert cat.table("object_store").where(F.col("object_path") == path_of(distinct_png(2))).count() == 1
    assert cat.visible("validation_events").count() == 8 * 6


def damaged(tmp_path, name: str, *objects: tuple[bytes, bytes | None]) -> Landing:
    """A landing area whose store holds, for each right content, other bytes or none. Damage is made up for the test."""
    land = Landing()
    for right, stored in objects:
        land.add("object_registry", sha256_hash=hashlib.sha256(right).hexdigest(), object_path=path_of(right))
        if stored is not None:
            land.add("object_store", object_path=path_of(right), content=stored, stored_at=T0)
    return land


def test_second_ingest_reads_only_unverified_objects(spark, tmp_path, monkeypatch):
    sound, bad = distinct_png(1), distinct_png(2)
    land = damaged(tmp_path, "land", (sound, sound), (bad, b"other"))
    land.batch("b1", *one("a.png", sound)).batch("b2", *one("b.png", bad)).batch("b3", *one("c.png", distinct_png(3)))
    t = landing_tables(spark, land.write(str(tmp_path / "land")))
    cat = Catalog(spark, str(tmp_path / "cat"), base=t.root)
    checked, unchecked_hashes = [], O.unchecked_hashes

    def noted(*args):
        found = unchecked_hashes(*args)
        checked.append({r.object_path for r in found.collect()})
        return found

    monkeypatch.setattr(O, "unchecked_hashes", noted)
    runs = [{r.batch_id: r.status for r in ingest.ingest_audit(t, cat).collect()} for _ in range(2)]
    assert runs == [{"b1": "COMPLETED", "b2": "FAILED", "b3": "COMPLETED"}] * 2
    assert checked == [{path_of(sound), path_of(bad)}, {path_of(bad)}]


def test_verified_objects_are_reported_with_the_run_that_checked_them(spark, tmp_path, monkeypatch):
    readings, file_facts = [], reconcile.file_facts
    monkeypatch.setattr(reconcile, "file_facts", lambda files: readings.append(files) or file_facts(files))
    contents = [distinct_png(i) for i in range(4)]
    land = damaged(tmp_path, "land", (contents[0], contents[0]), (contents[1], b"x"), (contents[2], contents[2]), (contents[3], b"y"))
    land.batch("b1", *one("a.png", contents[0])).batch("b2", *one("b.png", contents[1]))
    later = Landing().batch("b3", [], {"c.png": contents[2], "b.png": contents[1]})
    for name, table in LATER.items():
        land.tables[table] = later.tables[name]
    rows = deliveries.verify_objects_once(spark, land.write(str(tmp_path / "land"))).collect()
    assert {(r.object_path, r.checked_in, r.sound, *r.failed_batches) for r in rows} == {
        (path_of(contents[0]), "first", True),
        (path_of(contents[1]), "first", False, "b2", "b3"),
        (path_of(contents[2]), "later", True),
    }
    assert len(readings) == 2  # the report reads the records that the two ingests have written


def test_broken_objects_are_restored_from_any_right_copy(spark, tmp_path):
    stored_twice, landed, lost, sound = (distinct_png(i) for i in range(4))
    land = damaged(tmp_path, "land", (stored_twice, None), (landed, b"damaged"), (lost, b"damaged too"), (sound, sound))
    land.add("object_store", object_path=path_of(stored_twice, ".jpg"), content=stored_twice, stored_at=T0)
    land.batch("unusable", [], {"any name": landed}, has_manifest=False)
    root, folder = land.write(str(tmp_path / "land")), str(tmp_path / "cat")
    rows = deliveries.object_store_repair(spark, root, catalog=folder).collect()
    assert {(r.object_path, r.problem, r.repaired, r.restored_from) for r in rows} == {
        (path_of(stored_twice), "missing_file", True, "object_store"),
        (path_of(landed), "hash_mismatch", True, "landed_files"),
        (path_of(lost), "hash_mismatch", False, None),
    }
    cat = Catalog(spark, folder, base=root)
    store = {r.object_path: bytes(r.content) for r in cat.table("object_store").collect()}
    assert store == {
        path_of(stored_twice): stored_twice, path_of(stored_twice, ".jpg"): stored_twice,
        path_of(landed): landed, path_of(lost): b"damaged too", path_of(sound): sound,
    }
    again = deliveries.object_store_repair(spark, root, catalog=folder).collect()
    assert [r.object_path for r in again] == [path_of(lost)]


def test_unknown_bytes_have_no_hash_path_copy_or_object(spark, tmp_path):
    land = Landing().batch("b", [("x.png", "1"), ("y.png", "2"), ("z.png", "3")], {"x.png": PNG28})
    for name in ("y.png", "z.png"):
        land.add("landed_files", batch_id="b", filename=name, entry_type="file", size_bytes=90, modified_at=T0)
    root = land.write(str(tmp_path / "land"))
    assert {(r.filename, r.object_path) for r in jobs.object_path(spark, root).collect()} == {
        ("x.png", path_of(PNG28)), ("y.png", None), ("z.png", None)
    }
    assert {(r.row_number, r.is_duplicate) for r in jobs.duplicate_content(spark, root).collect()} == {(1, False), (2, False), (3, False)}
    assert jobs.shared_hashes(spark, root).collect() == []
    assert [r.object_path for r in catalog_jobs.object_store_write(spark, root).collect()] == [path_of(PNG28)]
    folder = str(tmp_path / "cat")
    assert [tuple(r) for r in catalog_jobs.ingest_audit(spark, root, catalog=folder).collect()] == [("b", "COMPLETED_WITH_FAILURES", 3, 1, 2)]
    assert [bytes(r.content) for r in Catalog(spark, folder).table("object_store").collect()] == [PNG28]


def test_dry_run_leaves_a_real_runs_records_visible(spark, tmp_path):
    root = Landing().batch("b", *one("a.png", PNG28)).write(str(tmp_path / "land"))
    cat, t = Catalog(spark, str(tmp_path / "cat")), landing_tables(spark, root)
    ingest.ingest_compact(t, cat, clock=cat.next_start())
    ingest.ingest_compact(t, cat, force=True, validate_only=True, clock=cat.next_start())
    assert [r.object_path for r in cat.visible("records").collect()] == [path_of(PNG28)]


NAME_ONLY = ["record_union", "missing_files", "orphan_files", "record_id_compact", "record_id_audit", "label_parse",
             "provenance_stamp", "duplicate_filenames", "presence_checks", "label_checks"]


@pytest.mark.parametrize("name", NAME_ONLY)
def test_queries_about_names_never_read_bytes(spark, tmp_path, monkeypatch, name):
    from pixledger.operators import reconcile

    root = Landing().batch("b", *one("a.png", PNG28)).write(str(tmp_path))
    plans, materialize = [], reconcile.materialize
    monkeypatch.setattr(reconcile, "materialize", lambda df: plans.append(df) or materialize(df))
    plans.append(getattr(jobs, name)(spark, root))
    assert len(plans) == 2
    assert not [p for p in plans if "content" in p._jdf.queryExecution().executedPlan().toString()]
