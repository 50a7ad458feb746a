"""Seeded samples, PNG export, landing folders written and read back, and ingesting them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pixledger.functions.png import decode_gray_png
from pixledger.plans import catalog_jobs as CJ
from pixledger.plans import ingest as I
from pixledger.plans import jobs
from pixledger.plans.catalog import Catalog
from pixledger.plans.prepare import export_rows, seeded_sample
from pixledger.sources.folders import read_landing, write_landing
from tests.landing import NOT_A_PNG, PNG28, Landing


def pixel_landing(tmp_path, n=40, width=28, height=28):
    land = Landing()
    for key in range(n):
        land.add(
            "digit_pixels", key=key * 3 + 1, label=key % 10, width=width, height=height,
            pixels=[(key + i) % 256 for i in range(width * height)],
        )
    return land.write(str(tmp_path / "pixels"))


def test_seeded_sample_is_exact_repeatable_and_seeded(spark, tmp_path):
    root = pixel_landing(tmp_path)
    pixels = spark.read.parquet(os.path.join(root, "digit_pixels.parquet"))
    a = seeded_sample(pixels, n_batches=3, sample_size=7, seed=42).collect()
    b = seeded_sample(pixels, n_batches=3, sample_size=7, seed=42).collect()
    assert sorted(a) == sorted(b)
    per_batch = {}
    for row in a:
        per_batch.setdefault(row["batch_id"], set()).add(row["key"])
    assert sorted(per_batch) == ["batch_001", "batch_002", "batch_003"]
    assert all(len(keys) == 7 for keys in per_batch.values())
    assert len({frozenset(k) for k in per_batch.values()}) > 1
    big = seeded_sample(pixels, n_batches=2, sample_size=1000, seed=1, prefix="s").collect()
    assert len(big) == 80 and {r["batch_id"] for r in big} == {"s_001", "s_002"}
    other = seeded_sample(pixels, n_batches=1, sample_size=7, seed=43).collect()
    assert {r["key"] for r in other} == per_batch["batch_002"]


def test_batches_of_one_seed_store_each_object_once(spark, tmp_path):
    root = pixel_landing(tmp_path)
    rows = CJ.shared_seed_reuse(spark, root, n_batches=3, sample_size=6).orderBy("batch_id").collect()
    assert [tuple(r) for r in rows] == [("batch_001", 6, 6, 6, 0), ("batch_002", 6, 6, 0, 6), ("batch_003", 6, 6, 0, 6)]


def test_export_write_read_back_and_ingest_cleanly(spark, tmp_path):
    root = pixel_landing(tmp_path, n=12)
    pixels = spark.read.parquet(os.path.join(root, "digit_pixels.parquet"))
    rows = export_rows(pixels, F.lit("batch_x")).collect()
    assert [r["row_number"] for r in sorted(rows, key=lambda r: r["key"])] == list(range(1, 13))
    first = sorted(rows, key=lambda r: r["row_number"])[0]
    assert first["filename"] == "img_000001.png" and first["label"] == "0"
    width, height, values = decode_gray_png(bytes(first["content"]))
    assert (width, height) == (28, 28) and values == [(0 + i) % 256 for i in range(784)]

    landing = str(tmp_path / "landing")
    exported = CJ.prepare_sample_batches(spark, root, n_batches=2, sample_size=5, seed=7, landing=landing)
    assert exported.count() == 10
    assert sorted(os.listdir(landing)) == ["batch_001", "batch_002"]
    with open(os.path.join(landing, "batch_001", "metadata.csv"), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "filename,label" and lines[1].startswith("img_000001.png,") and len(lines) == 6

    tables = read_landing(spark, landing)
    assert tables.landed_files.count() == 10
    cat = Catalog(spark, str(tmp_path / "cat"))
    result = {r["batch_id"]: r for r in I.ingest_audit(tables, cat).collect()}
    assert {b: (r["status"], r["total_records"], r["failed_records"]) for b, r in result.items()} == {
        "batch_001": ("COMPLETED", 5, 0),
        "batch_002": ("COMPLETED", 5, 0),
    }


def test_folders_keep_hidden_empty_and_odd_entries(spark, tmp_path):
    landing = tmp_path / "landing"
    images = landing / "b1" / "images"
    (images / "sub").mkdir(parents=True)
    (images / "a.png").write_bytes(PNG28)
    (images / ".hidden").write_bytes(PNG28 + b"x")
    (images / "_tmp_upload.png").write_bytes(NOT_A_PNG)
    (images / "empty.png").write_bytes(b"")
    # A manifest with a blank line, a whitespace-only line, a short line and a quoted newline.
    (landing / "b1" / "metadata.csv").write_bytes(
        b'filename,label\r\na.png,7\r\n\r\n   \r\nempty.png\r\n"odd\nname.png",3\r\n'
    )
    (landing / "b2").mkdir()
    (landing / "b2" / "metadata.csv").write_bytes("﻿filename,label\n".encode("utf-8"))
    tables = read_landing(spark, str(landing))
    batches = {r["batch_id"]: r for r in tables.landing_batches.collect()}
    assert batches["b1"]["manifest_header"] == "filename,label\r" and batches["b1"]["has_images_dir"]
    assert batches["b2"]["has_images_dir"] is False
    files = {r["filename"]: r for r in tables.landed_files.collect()}
    assert set(files) == {"a.png", ".hidden", "_tmp_upload.png", "empty.png", "sub"}
    assert files["sub"]["entry_type"] == "directory" and files["empty.png"]["size_bytes"] == 0
    lines = sorted((r["line_no"], r["filename"], r["label"], r["n_fields"]) for r in tables.manifest_rows.collect())
    assert [n for _, _, _, n in lines] == [2, 0, 1, 1, 2]
    tables_dir = str(tmp_path / "tables")
    os.makedirs(tables_dir)
    for name in ("landing_batches", "manifest_rows", "landed_files"):
        getattr(tables, name).write.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    union = {r["filename"]: r for r in jobs.record_union(spark, tables_dir).collect()}
    assert set(union) == {"a.png", "", "empty.png", "odd\nname.png", ".hidden", "_tmp_upload.png"}
    assert union[".hidden"]["metadata_present"] is False


def test_write_landing_is_repeatable(spark, tmp_path):
    df = spark.createDataFrame(
        [("b", 1, "x.png", "1", bytearray(PNG28)), ("b", 2, "y.png", "2", bytearray(PNG28))],
        "batch_id string, row_number bigint, filename string, label string, content binary",
    )
    root = str(tmp_path / "out")
    write_landing(df, root).collect()
    write_landing(df, root).collect()
    assert sorted(os.listdir(os.path.join(root, "b", "images"))) == ["x.png", "y.png"]
    with open(os.path.join(root, "b", "metadata.csv"), encoding="utf-8") as f:
        assert f.read() == "filename,label\nx.png,1\ny.png,2\n"


def test_object_files_export_writes_once(spark, tmp_path):
    from pixledger.plans import catalog_jobs

    land = Landing()
    land.add("object_store", object_path="objects/ab/abc.png", content=PNG28, stored_at=None)
    land.add("object_store", object_path="objects/cd/cde.bin", content=b"", stored_at=None)
    root = land.write(str(tmp_path / "tables"))
    target = str(tmp_path / "objects")
    first = {r["object_path"]: r["written"] for r in catalog_jobs.object_files_export(spark, root, target).collect()}
    assert first == {"objects/ab/abc.png": True, "objects/cd/cde.bin": True}
    with open(os.path.join(target, "objects/ab/abc.png"), "rb") as f:
        assert f.read() == PNG28
    again = {r["object_path"]: r["written"] for r in catalog_jobs.object_files_export(spark, root, target).collect()}
    assert again == {"objects/ab/abc.png": False, "objects/cd/cde.bin": False}
