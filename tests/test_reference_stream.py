"""Reference counts kept run by run equal a full recount, also after a crash, a restart and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest

from pixledger.plans.catalog import Catalog
from pixledger.sources.tables import landing_tables
from pixledger.streaming import reference_stream as S
from tests.landing import T0, Landing

HOUR = dt.timedelta(hours=1)
RUNS = [
    ("a-1", "COMPLETED", ["h1", "h1", "h2", None]),
    ("b-1", "COMPLETED", ["h1"]),
    ("a-2", "COMPLETED_WITH_FAILURES", ["h2", "h3"]),
    ("b-2", "FAILED", ["h4"]),
    ("b-3", "COMPLETED", ["h3"]),
    ("a-3", "COMPLETED", ["h2"]),
]


@pytest.fixture
def tables(spark, tmp_path):
    land = Landing()
    for hour, (run_id, status, hashes) in enumerate(RUNS):
        land.add("catalog_runs", run_id=run_id, batch_id=run_id[0], status=status, started_at=T0 + hour * HOUR, completed_at=T0 + (hour + 1) * HOUR)
        for number, digest in enumerate(hashes, 1):
            land.add("catalog_images", run_id=run_id, row_number=number, filename="x", sha256_hash=digest)
    for digest in ("h1", "h2", "h3", "h4"):
        land.add("object_registry", sha256_hash=digest)
    return land.write(str(tmp_path / "tables"))


def counts(rows):
    return {r.sha256_hash: (r.referencing_records, r.unused_since and r.unused_since.hour - T0.hour) for r in rows.collect()}


#: b-3, the fifth run, drops the last use of h1; nothing finished ever used h4.
EXPECTED = {"h1": (0, 4), "h2": (1, None), "h3": (1, None), "h4": (0, None)}


def test_stream_counts_once_and_goes_on_after_a_restart(spark, tables, tmp_path):
    folder = str(tmp_path / "catalogue")
    assert counts(S.object_reference_upkeep(spark, tables, folder)) == EXPECTED
    assert counts(S.object_reference_upkeep(spark, tables, folder)) == EXPECTED


def test_runs_in_any_groups_with_a_crash_and_repeats(spark, tables, tmp_path, monkeypatch):
    t = landing_tables(spark, tables)
    cat = Catalog(spark, str(tmp_path / "catalogue"))
    part = lambda *ids: t.catalog_runs.where(t.catalog_runs.run_id.isin(*ids))
    S.count_references(cat, part("a-1", "b-1"), t.catalog_images)
    assert counts(S.reference_counts(cat, t.object_registry)) == {"h1": (3, None), "h2": (1, None), "h3": (0, None), "h4": (0, None)}

    write = Catalog.append

    def fail_last(self, name, rows):
        if name == "reference_groups":
            raise OSError("stopped")
        write(self, name, rows)

    with monkeypatch.context() as patched:
        patched.setattr(Catalog, "append", fail_last)
        with pytest.raises(OSError):
            S.count_references(cat, part("a-2", "b-2"), t.catalog_images)
    for ids in (["a-2", "b-2"], ["a-1", "a-2"], ["b-3", "a-3"], ["a-3"]):
        S.count_references(cat, part(*ids), t.catalog_images)
    assert counts(S.reference_counts(cat, t.object_registry)) == EXPECTED
