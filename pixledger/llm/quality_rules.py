"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores one bit per failed rule next to the
measurements, so a policy (a named mask of rules) or an ablation (what a rule removes on its own)
needs no second look at the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.words import WORD

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 8

#: Rule name -> SQL condition under which a document fails it. A rule's bit is its position.
RULES = {
    "too_short": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 30 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
#: Policy version -> rules that reject a document.
POLICIES = {
    "base": ("too_short", "repeated_windows"),
    "2": ("too_short", "repeated_windows", "symbol_heavy", "repeated_lines"),
}


def repeated_words(words: list[str]) -> int:
    """Words lying in 8-word windows that occur at least twice, the first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if len(numbers) == len(words):
        return 0
    step = 1
    while step < WINDOW:  # number the windows of 2, 4 and 8 words exactly
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        ids = np.unique(pairs, return_inverse=True)[1]
        step *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``ledger``: the measurements and ``failed``, the failure bits.

    A null or empty text has no words and fails ``too_short``. Rows are neither dropped nor merged.
    """

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure_text(t) for t in texts], columns=names, dtype="int64")

    bits = " + ".join(
        f"IF({re.sub(r'\b(n_\w+|word_chars)', r'ledger.\1', rule)}, {1 << bit}, 0)"
        for bit, rule in enumerate(RULES.values())
    )
    measured = docs.withColumn("ledger", measure("text"))
    return measured.withColumn("ledger", F.col("ledger").withField("failed", F.expr(bits)))


def policy_mask(version: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def passes(version: str):
    """Whether the ledger's document passes a policy."""
    return F.col("ledger.failed").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(ledger: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that no other rule would reject."""
    mask = policy_mask(version)
    patterns = ledger.groupBy(F.col("ledger.failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
        for rule in POLICIES[version]
    ])
    return (
        patterns.select("bits", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.expr("IF((bits & bit) != 0, count, 0)")).alias("failed"),
            F.sum(F.expr("IF(bits = bit, count, 0)")).alias("failed_alone"),
        )
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the base and the current policy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return rule_ledger(docs).select(
        "doc_id",
        *[f"ledger.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes("base")).alias("base_failed"),
        passes("2").alias("kept"),
        F.col("ledger.failed").alias("failed_bits"),
    )
