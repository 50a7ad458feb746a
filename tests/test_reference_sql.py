"""Every query with reference SQL returns exactly the rows DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

from pixledger.plans import catalog_jobs, dataset_export, history, jobs
from pixledger.plans.sql import reference_names, reference_sql
from pixledger.streaming import reference_stream
from tests.compare import differences

QUERIES = {
    name: next(getattr(module, name) for module in (jobs, catalog_jobs, history, dataset_export, reference_stream) if hasattr(module, name))
    for name in reference_names()
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    problems = differences(QUERIES[name](spark, tables), reference_sql(name), tables)
    assert not problems, "\n".join(problems)
