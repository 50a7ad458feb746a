"""From raw documents to token files: filter, remove near copies and leaks, mix sources, encode.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written to the session's
shared folder and read back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixledger.llm.decontamination import remove_leaks
from pixledger.llm.ngram_join import keep_one_per_group
from pixledger.llm.quality_rules import passes, rule_ledger
from pixledger.llm.source_mixing import mix_sources, repeat_whole
from pixledger.llm.token_file import tokenized
from pixledger.session import materialize


#: Rows that Spark reads or hands to Python at once. Texts and their sets are long, so few of them fill a task's memory.
ROWS_PER_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.parquet.columnarReaderBatchSize": 512}


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the current quality policy accepts.

    As the first stage this also lowers the session's batch sizes to ``ROWS_PER_BATCH``.
    """
    for setting, rows in ROWS_PER_BATCH.items():
        if int(spark.conf.get(setting)) > rows:
            spark.conf.set(setting, rows)
    return rule_ledger(docs).where(passes("2")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group sharing at least 80% of their five-word shingles."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, always whole."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return repeat_whole(docs, materialize(mix_sources(docs, labels, whole_docs=True)))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus as a token file, one row per document in it."""
    return tokenized(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage in order to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
