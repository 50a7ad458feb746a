"""The exported dataset holds each sound, clearly labelled image once."""

from __future__ import annotations

import csv
import hashlib
import os

from pixledger.plans.dataset_export import export_curated_images
from tests.landing import PNG28, T0, Landing, distinct_png


def test_only_sound_and_clearly_labelled_images_are_exported(spark, tmp_path):
    land = Landing()
    good, unclear, damaged, failed = PNG28, distinct_png(1), distinct_png(2), distinct_png(3)
    digest = lambda content: hashlib.sha256(content).hexdigest()
    records = [(good, 4, "PASSED"), (good, None, "PASSED"), (good, 4, "PASSED"), (good, 5, "FAILED"), (unclear, 1, "PASSED"), (unclear, 2, "PASSED"),
               (damaged, 3, "PASSED"), (failed, 3, "FAILED")]
    land.add("catalog_runs", run_id="a-1", batch_id="a", status="COMPLETED", started_at=T0, completed_at=T0)
    land.add("catalog_runs", run_id="a-2", batch_id="a", status="FAILED", started_at=T0.replace(year=T0.year + 1), completed_at=None)
    land.add("catalog_images", run_id="a-2", row_number=1, filename="x", label=9, validation_status="PASSED", sha256_hash=digest(failed))
    for number, (content, label, verdict) in enumerate(records, 1):
        land.add("catalog_images", run_id="a-1", row_number=number, filename="x", label=label, validation_status=verdict, sha256_hash=digest(content))
    # The sound copy lies under two other names; the damaged object's name promises other bytes.
    for path, content in {"objects/1": good, "objects/2": good, f"objects/{digest(damaged)}": damaged[:-1], "objects/3": unclear}.items():
        land.add("object_store", object_path=path, content=content, stored_at=T0)
    out = str(tmp_path / "out")
    rows = export_curated_images(spark, land.write(str(tmp_path / "tables")), out).collect()
    assert {tuple(r) for r in rows} == {
        (digest(good), 4, 3, "exported"), (digest(unclear), None, 2, "label_unclear"), (digest(damaged), 3, 1, "bytes_lost"),
    }
    with open(f"{out}/curated/metadata.csv", encoding="utf-8") as f:
        lines = list(csv.reader(f))
    assert lines[0] == ["filename", "label"] and [label for _, label in lines[1:]] == ["4"]
    assert os.listdir(f"{out}/curated/images") == [lines[1][0]]
    with open(f"{out}/curated/images/{lines[1][0]}", "rb") as f:
        assert f.read() == good
