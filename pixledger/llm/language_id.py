"""Identify languages by cross-parsing entropy.

For each language a suffix automaton holds every substring of some labelled words. A text is parsed
into the longest phrases the automaton knows; the language that describes it most briefly wins. A
phrase costs the logarithm of the places it can point to, so languages with little and with much
labelled text compare fairly. Words are parsed one by one, with the blanks around them, so that the
phrase count of a frequent word is worked out once per task.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Fractions, superscripts, Roman numerals and the like, which ``\w`` takes for letters.
NUMBER_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]+")
#: Far faster than ``LETTERS``, but with number signs.
RUNS = re.compile(r"[^\W\d_]+")
#: Bounds of the labelled sample: documents per language, characters of each, characters of words in all.
SAMPLE_DOCS, SAMPLE_DOC_CHARS, SAMPLE_CHARS = 300, 5000, 60_000
#: Single characters that a phrase can be instead of a place in the labelled words.
ALPHABET = 100
#: Words whose phrase counts one task remembers.
REMEMBERED = 200_000


def letter_words(text: str | None) -> list[str]:
    """The runs of letters in ``text``, in lower case; only runs with number signs are searched twice."""
    runs = RUNS.findall((text or "").lower())
    if not runs or "".join(runs).isalpha():
        return runs
    return [word for run in runs for word in ([run] if run.isalpha() else LETTERS.findall(run))]


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return moves


def phrases(moves: list[dict[str, int]], text: str) -> int:
    """How many longest matches, or single unknown characters, ``text`` is made of."""
    count, state = 0, 0
    for c in text:
        to = moves[state].get(c) if state else None
        if to is None:
            count += 1
            to = moves[0].get(c, 0)
        state = to
    return count


@lru_cache(maxsize=2)
def _parser(model: tuple[tuple[str, str], ...]):
    automata = [suffix_automaton(words) for _, words in model]

    @lru_cache(maxsize=REMEMBERED)
    def counts(word: str) -> tuple[int, ...]:
        return tuple(phrases(moves, f" {word} ") for moves in automata)

    return counts


def learn(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """(language, training words) from a bounded sample of the different texts of each ``lang``."""
    texts = (
        labelled.select("lang", F.substring("text", 1, SAMPLE_DOC_CHARS).alias("text"))
        .where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
        .withColumn("hash", F.xxhash64("text"))
    )
    # Copies are dropped by hash first, so that only the chosen texts are moved.
    chosen = (
        texts.select("lang", "hash")
        .distinct()
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
        .where(F.col("rank") <= SAMPLE_DOCS)
    )
    sample = texts.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).toPandas()
    words = {
        lang: list(dict.fromkeys(w for t in rows.sort_values("rank")["text"] for w in letter_words(t)))
        for lang, rows in sample.groupby("lang")
    }
    return tuple((lang, f" {' '.join(ws)} "[: SAMPLE_CHARS + 1]) for lang, ws in sorted(words.items()) if ws)


def identify(text: Column, model: tuple[tuple[str, str], ...]) -> Column:
    """Struct of ``lang_pred`` and ``score``, the relative lead over the second language.

    Null texts and those without a letter are ``und`` with score 0; ties go to the first name.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [lang for lang, _ in shared.value]
        costs = [math.log(len(words) + ALPHABET) for _, words in shared.value]
        counts = _parser(shared.value)
        for texts in batches:
            rows = []
            for value in texts:
                words = letter_words(value)
                if not words or not names:
                    rows.append(("und", 0.0))
                    continue
                totals = map(sum, zip(*map(counts, words)))
                best, *others = sorted(zip([n * cost for n, cost in zip(totals, costs)], names))
                rows.append((best[1], 1 - best[0] / others[0][0] if others else 1.0))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
