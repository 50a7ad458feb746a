"""Physical plans: file bytes never cross a shuffle, Python runs only in Arrow batches, scans prune."""

from __future__ import annotations

import re

import pytest

from pixledger.operators.reconcile import pairing_plan
from pixledger.plans import jobs
from pixledger.sources.tables import landing_tables


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(plan: str) -> list[str]:
    """The input column lists of every shuffle and broadcast in a formatted plan."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [
        re.search(r"Input \[\d+\]: \[(.*)\]", b).group(1)
        for b in blocks
        if re.match(r"\(\d+\) (ShuffleExchange|Exchange|BroadcastExchange)", b) and "Input [" in b
    ]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return landing_tables(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("integrity", [True, False])
def test_bytes_never_shuffled_in_the_pairing(spark, tables, integrity):
    plan = formatted(pairing_plan(tables.landing_batches, tables.manifest_rows, tables.landed_files, integrity))
    inputs = exchange_inputs(plan)
    assert inputs, plan
    assert not [i for i in inputs if re.search(r"\bcontent#", i)], plan
    assert "BatchEvalPython" not in plan
    assert ("ArrowEvalPython" in plan) is integrity


def test_scans_read_only_needed_columns(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    late = formatted(jobs.late_files(spark, sf))
    assert "content" not in " ".join(re.findall(r"ReadSchema: (struct<.*>)", late))
    history = formatted(jobs.run_history(spark, sf))
    assert re.search(r"ReadSchema: struct<run_id:string,batch_id:string,status:string,validate_only:boolean", history)
