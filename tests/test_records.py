"""Records, checks and verdicts on small landing areas with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pixledger.plans import jobs
from tests.landing import BADCRC, NOT_A_PNG, PNG20, PNG28, PNG28x20, Landing, distinct_png, mixed_batch


def rows_by(df, *key):
    if len(key) == 1:
        return {r[key[0]]: r.asDict() for r in df.collect()}
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def mixed(tmp_path_factory):
    """The reference's mixed batch: ten images, seed 123, the six defects."""
    root = str(tmp_path_factory.mktemp("mixed"))
    return mixed_batch(Landing(), "batch_001", 10, 123).write(root)


def test_mixed_batch_counts(spark, mixed):
    audit = jobs.batch_summary(spark, mixed).first()
    assert (audit["total_records"], audit["passed_records"], audit["failed_records"]) == (14, 8, 6)
    assert audit["status"] == "COMPLETED_WITH_FAILURES"
    compact = jobs.batch_summary(spark, mixed, profile="compact").first()
    assert (compact["total_records"], compact["passed_records"], compact["failed_records"]) == (14, 8, 6)
    events = jobs.validation_events(spark, mixed)
    assert events.count() == 112
    assert events.filter(F.col("status") == "FAIL").count() == 13


def test_mixed_batch_reasons(spark, mixed):
    compact = rows_by(jobs.compact_verdict(spark, mixed), "row_number")
    union = rows_by(jobs.record_union(spark, mixed), "row_number")
    by_name = {union[k]["filename"]: compact[k] for k in compact}
    assert by_name["img_000001.png"]["failure_reasons"] == ["label_out_of_range:12"]
    assert by_name["img_000003.png"]["failure_reasons"] == ["duplicate_content_hash_in_batch"]
    assert by_name["missing_image.png"]["failure_reasons"] == ["image_file_missing"]
    assert by_name["missing_image.png"]["content_hash"] == ""
    assert by_name["corrupted_image.png"]["reason_codes"] == ["image_not_readable"]
    assert by_name["wrong_dimensions.png"]["failure_reasons"] == ["invalid_dimensions:20x20"]
    assert by_name["orphan_without_metadata.png"]["failure_reasons"] == [
        "metadata_missing_for_image_file",
        "label_missing",
    ]
    assert union[14]["filename"] == "orphan_without_metadata.png"
    assert union[14]["metadata_present"] is False

    audit = {r["failure_reason"] for r in jobs.audit_verdict(spark, mixed).collect()}
    assert "label_in_range_0_9: Label is outside expected range 0-9: 12" in audit
    assert "dimensions_28x28: Expected (28, 28), got (20, 20)" in audit
    assert "unique_content_hash_in_batch: Duplicate content hash within batch" in audit
    assert (
        "metadata_present: Image file has no metadata row; label_present: Missing label; "
        "label_is_integer: Label is not an integer: None; "
        "label_in_range_0_9: Label is outside expected range 0-9: None"
    ) in audit
    missing = [r for r in audit if r and r.startswith("file_exists")]
    assert missing == [
        "file_exists: Image file does not exist: /landing/test/batch_001/images/missing_image.png; "
        "image_readable: Image cannot be opened; "
        "dimensions_28x28: Image file missing, dimensions unavailable; "
        "unique_content_hash_in_batch: Hash unavailable because file is missing or unreadable"
    ]


def test_single_record_cases(spark, tmp_path):
    """A valid image, label 12, a 20x20 image and a repeated hash, each in its own batch."""
    land = Landing()
    land.batch("b1", [("a.png", "7")], {"a.png": PNG28})
    land.batch("b2", [("a.png", "12")], {"a.png": PNG28})
    land.batch("b3", [("a.png", "4")], {"a.png": PNG20})
    land.batch("b4", [("a.png", "4"), ("b.png", "4")], {"a.png": PNG28, "b.png": PNG28})
    root = land.write(str(tmp_path))
    verdicts = rows_by(jobs.audit_verdict(spark, root), "batch_id", "failure_reason")
    got = {(b, s) for (b, s) in verdicts}
    assert ("b1", None) in got
    assert ("b2", "label_in_range_0_9: Label is outside expected range 0-9: 12") in got
    assert ("b3", "dimensions_28x28: Expected (28, 28), got (20, 20)") in got
    assert ("b4", "unique_content_hash_in_batch: Duplicate content hash within batch") in got
    assert ("b4", None) in got


@pytest.fixture(scope="module")
def edges(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edges"))
    land = Landing()
    # Header only, nothing landed; header only with two files.
    land.batch("e_empty", [], {})
    land.batch("e_orphans", [], {"b.png": distinct_png(2), "a.png": distinct_png(1)})
    # Labels, blank names, short and long lines, empty and whitespace-only lines.
    land.batch(
        "e_labels",
        [
            ("p7.png", "+7"), ("z7.png", "007"), ("f.png", "7.0"), ("cat.png", "cat"), ("neg.png", "-1"),
            ("z12.png", "012"), None, ("   ", "3"), ("", "5"), ("short.png",), ("long.png", "2", "extra"),
            (" pad.png\t", " +7 "),
        ],
        {
            "p7.png": distinct_png(11), "z7.png": distinct_png(12), "f.png": distinct_png(13),
            "cat.png": distinct_png(14), "neg.png": distinct_png(15), "z12.png": distinct_png(16),
            "short.png": distinct_png(17), "long.png": distinct_png(18), "pad.png": distinct_png(19),
        },
    )
    # Odd files: empty, hidden and temporary names, a folder, 28x20, a damaged checksum, case variants.
    land.batch(
        "e_files",
        [("empty.png", "1"), ("wide.png", "1"), ("bad.png", "1"), ("CASE.png", "1"), ("../up.png", "1")],
        {
            "empty.png": b"", "wide.png": PNG28x20, "bad.png": BADCRC, "case.png": distinct_png(21),
            ".hidden": distinct_png(22), "_tmp.png": distinct_png(23), "sub": None, "up.png": distinct_png(24),
        },
    )
    # Unusable batches.
    land.batch("e_bom", [("a.png", "1")], {"a.png": PNG28}, header="﻿filename,label")
    land.batch("e_extra", [("img_001.png", "1", "x")], {}, header="filename,label,unexpected")
    land.batch("e_nomanifest", [], {"a.png": PNG28}, has_manifest=False)
    land.batch("e_noimages", [("a.png", "1")], {}, has_images_dir=False)
    land.batch("e_quoted", [("a.png", "1")], {"a.png": PNG28}, header='"filename","label"\r')
    return land.write(root)


def test_discovery_errors(spark, edges):
    found = {r["batch_id"]: r["error"] for r in jobs.batch_discovery(spark, edges).collect()}
    assert found["e_bom"] == "schema_mismatch"
    assert found["e_extra"] == "schema_mismatch"
    assert found["e_nomanifest"] == "missing_manifest"
    assert found["e_noimages"] == "missing_images_dir"
    assert found["e_quoted"] is None and found["e_empty"] is None
    checked = {r["batch_id"]: r for r in jobs.manifest_schema_check(spark, edges).collect()}
    assert checked["e_extra"]["message"].startswith("metadata.csv schema mismatch")
    assert checked["e_extra"]["fields"] == ["filename", "label", "unexpected"]
    assert "e_nomanifest" not in checked


def test_empty_and_orphan_only_batches(spark, edges):
    summary = {r["batch_id"]: r for r in jobs.batch_summary(spark, edges).collect()}
    assert (summary["e_empty"]["total_records"], summary["e_empty"]["status"]) == (0, "COMPLETED")
    orphans = rows_by(jobs.orphan_files(spark, edges).filter("batch_id = 'e_orphans'"), "filename")
    assert {k: v["row_number"] for k, v in orphans.items()} == {"a.png": 1, "b.png": 2}
    assert "e_bom" not in summary and "e_nomanifest" not in summary


def test_label_and_name_edges(spark, edges):
    recs = {
        r["row_number"]: r
        for r in jobs.compact_verdict(spark, edges).filter("batch_id = 'e_labels'").collect()
    }
    union = {r["row_number"]: r for r in jobs.record_union(spark, edges).filter("batch_id = 'e_labels'").collect()}
    labels = {r["row_number"]: r["label"] for r in jobs.label_parse(spark, edges).filter("batch_id = 'e_labels'").collect()}
    assert len(union) == 11  # the empty line takes no number
    assert labels[1] == 7 and labels[2] == 7 and labels[3] is None and labels[5] == -1
    assert recs[1]["validation_status"] == "PASS" and recs[2]["validation_status"] == "PASS"
    assert recs[3]["failure_reasons"] == ["label_not_integer:7.0"]
    assert recs[4]["failure_reasons"] == ["label_not_integer:cat"]
    assert recs[5]["failure_reasons"] == ["label_out_of_range:-1"]
    assert recs[6]["failure_reasons"] == ["label_out_of_range:12"]
    assert union[7]["filename"] == "" and union[8]["filename"] == ""
    assert recs[7]["failure_reasons"] == ["filename_missing", "image_file_missing"]
    assert recs[8]["failure_reasons"] == ["filename_missing", "duplicate_filename_in_batch", "image_file_missing"]
    assert union[9]["label_raw"] == "" and recs[9]["failure_reasons"] == ["label_missing"]
    assert recs[10]["validation_status"] == "PASS"
    assert union[11]["filename"] == "pad.png" and union[11]["label_raw"] == "+7"
    audit = {
        r["failure_reason"]
        for r in jobs.audit_verdict(spark, edges).filter("batch_id = 'e_labels'").collect()
        if r["failure_reason"]
    }
    assert "label_in_range_0_9: Label is outside expected range 0-9: 012" in audit


def test_file_edges(spark, edges):
    union = {r["filename"]: r for r in jobs.record_union(spark, edges).filter("batch_id = 'e_files'").collect()}
    assert set(union) == {"empty.png", "wide.png", "bad.png", "CASE.png", "../up.png", "case.png", ".hidden", "_tmp.png", "up.png"}
    assert union[".hidden"]["metadata_present"] is False and union["_tmp.png"]["metadata_present"] is False
    compact = {r["row_number"]: r for r in jobs.compact_verdict(spark, edges).filter("batch_id = 'e_files'").collect()}
    by_name = {name: compact[u["row_number"]] for name, u in union.items()}
    assert by_name["empty.png"]["reason_codes"] == ["image_not_readable"]
    assert by_name["empty.png"]["content_hash"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert by_name["wide.png"]["failure_reasons"] == ["invalid_dimensions:28x20"]
    assert by_name["bad.png"]["validation_status"] == "PASS"
    assert by_name["CASE.png"]["failure_reasons"] == ["image_file_missing"]
    assert by_name["../up.png"]["failure_reasons"] == ["image_file_missing"]
    checks = {r["row_number"]: r for r in jobs.image_checks(spark, edges).filter("batch_id = 'e_files'").collect()}
    bad = checks[union["bad.png"]["row_number"]]
    assert (bad["readable"], bad["width"], bad["height"], bad["dims_ok"]) == (False, 28, 28, False)
    audit = {r["image_id"]: r for r in jobs.audit_verdict(spark, edges).filter("batch_id = 'e_files'").collect()}
    ids = {r["row_number"]: r["image_id"] for r in jobs.record_id_audit(spark, edges).collect() if r["batch_id"] == "e_files"}
    assert audit[ids[union["bad.png"]["row_number"]]]["failed_checks"] == ["image_readable", "dimensions_28x28"]


def test_profile_disagreements_and_zones(spark, edges):
    diff = jobs.profile_disagreements(spark, edges).filter("batch_id = 'e_files'").collect()
    assert [(r["compact_status"], r["audit_status"]) for r in diff] == [("PASS", "FAILED")]
    zones = jobs.zone_routing(spark, edges).collect()
    for z in zones:
        if z["raw_object_path"] is None:
            assert z["curated_object_path"] is None and z["quarantine_object_path"] is None
        else:
            assert (z["curated_object_path"] is None) != (z["quarantine_object_path"] is None)
            assert z["raw_object_path"] in (z["curated_object_path"], z["quarantine_object_path"])


def test_invariants(spark, edges, mixed):
    for root in (edges, mixed):
        summary = jobs.batch_summary(spark, root).collect()
        report = {r["batch_id"]: r for r in jobs.orphan_missing_report(spark, root).collect()}
        recon = {r["batch_id"]: r for r in jobs.catalog_reconciliation(spark, root).collect()}
        for s in summary:
            b = s["batch_id"]
            assert s["total_records"] == report[b]["manifest_records"] + report[b]["orphans"]
            assert s["total_records"] == s["passed_records"] + s["failed_records"]
            assert recon[b]["consistent"] and recon[b]["events"] == 8 * s["total_records"]
