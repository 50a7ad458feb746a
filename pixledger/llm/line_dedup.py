"""Delete passages that repeat earlier ones, sentence by sentence, found by winnowing.

A sentence ends with its line or with a full stop, question or exclamation mark before a blank. The
windows are the shortest runs of sentences that have enough words, from and up to every sentence. Each
window marks its sentence with the smallest hash, so equal passages share a mark at the same place.
Marks found in several places are extended both ways to the windows around them. Any longer repeat is a
chain of such windows, so a window's first place in the corpus is always a full repeat, and the
sentences of every later place are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.words import KEY, row_key
from pixledger.session import materialize

#: Words that a repeated run must have to be deleted.
MIN_WORDS = 25
#: The mark that ends a sentence within a line, with closing quotes and brackets.
SENTENCE_END = re.compile(rb"[.!?](?:[\"')\]]|\xe2\x80[\x99\x9c\x9d]|\xc2\xbb)*(?=[ \t])")
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def sentences(line: bytes) -> list[bytes]:
    """The sentences of a line, each with the blanks before it."""
    cuts = [0, *(end.end() for end in SENTENCE_END.finditer(line)), len(line)]
    return [line[a:b] for a, b in zip(cuts, cuts[1:])]


def window_minima(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The place of the smallest hash in each window ``start <= place < end``, the first of equal ones."""
    smaller = lambda a, b: np.where(hashes[b] < hashes[a], b, a)
    levels = [np.arange(len(hashes))]
    while 2 ** len(levels) <= (end - start).max():
        half = 2 ** (len(levels) - 1)
        levels.append(smaller(levels[-1][:-half], levels[-1][half:]))
    found = np.empty(len(start), np.int64)
    level_of = np.frexp(end - start)[1] - 1
    for level, places in enumerate(levels):
        here = level_of == level
        found[here] = smaller(places[start[here]], places[end[here] - 2**level])
    return found


def marked_windows(text: bytes, min_words: int) -> tuple[np.ndarray, ...] | None:
    """The windows over the sentences that hold a word, in order of the places that they mark.

    For each window the marked place, the hash of its sentence, the hash of the whole window, its start
    and its end. None for texts with too few words.
    """
    parts = [(len(part.split()), part) for line in text.split(b"\n") for part in sentences(line)]
    parts = [(n, xxhash.xxh3_64_intdigest(part.strip())) for n, part in parts if n]
    before = np.cumsum([0, *(n for n, _ in parts)])
    if before[-1] < min_words:
        return None
    places = np.arange(len(parts) + 1)
    ends = np.searchsorted(before, before + min_words)
    starts = np.searchsorted(before, before - min_words, side="right") - 1
    fits, reaches, width = ends <= len(parts), starts >= 0, len(places)
    windows = np.concatenate([places[fits] * width + ends[fits], starts[reaches] * width + places[reaches]])
    start, end = np.divmod(np.unique(windows), width)
    hashes = np.array([h for _, h in parts], np.uint64)
    powers, inverses = (
        np.cumprod(np.array([1, *[base] * len(parts)], np.uint64)) for base in (BASE, pow(BASE, -1, 2**64))
    )
    sums = np.cumsum(np.concatenate([np.zeros(1, np.uint64), hashes]) * powers)
    at = window_minima(hashes, start, end)
    order = np.argsort(at, kind="stable")
    at, start, end = at[order], start[order], end[order]
    whole = (sums[end] - sums[start]) * inverses[start]
    return at, hashes[at].view(np.int64), whole.view(np.int64), start.astype(np.int32), end.astype(np.int32)


def join_groups(rows: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """Inner join of ``rows`` with one row per group, where ``n`` counts the group's rows.

    Groups with over a thousandth of all rows, fewer than a thousand by definition, are broadcast. Their
    rows stay where they are, so no task gets a whole large group.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") > total / 1000
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, by).unionByName(rows.join(hot, by, "left_anti").join(groups.where(~large), by))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(key columns, ``sentences``): the positions to delete among a document's sentences that hold a word."""

    def marks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [marked_windows(text, min_words) for text in batch["text"].to_pylist()]
            rows = [i for i, windows in enumerate(found) if windows is not None]
            if not rows:
                continue
            at, mark, *window = (np.concatenate(column) for column in zip(*(found[i] for i in rows)))
            row = np.repeat(rows, [len(found[i][0]) for i in rows])
            first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(at, prepend=-1))
            around = pa.StructArray.from_arrays([pa.array(column) for column in window], names=["hash", "start", "end"])
            lists = pa.ListArray.from_arrays(pa.array([*first, len(at)], pa.int32()), around)
            keys = [batch[name].take(pa.array(row[first])) for name in KEY]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(mark[first]), lists], names=[*KEY, "mark", "windows"])

    texts = docs.where("text IS NOT NULL").select(
        *row_key(F.col("doc_id"), F.col("text")), F.col("text").cast("binary").alias("text")
    )
    schema = "key_id long, key_text long, mark long, windows array<struct<hash: long, start: int, end: int>>"
    marks = materialize(texts.mapInArrow(marks_of, schema))
    shared = materialize(marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1"))
    windows = materialize(join_groups(marks, shared, "mark").select(*KEY, F.inline("windows")))
    place = F.struct(*KEY, "start")
    firsts = materialize(windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1"))
    return (
        join_groups(windows, firsts, "hash")
        .where(place > F.col("first"))
        .select(*KEY, "start", "end")
        .distinct()
        .groupBy(*KEY)
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1)))).alias("sentences"))
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``n_removed`` sentences and the remaining ``text`` of every document.

    The first document, by id, keeps a passage; a later full copy keeps no sentence of it. Lines
    without a word stay. Null texts stay null; rows repeated with the same id and text count as one place,
    and both keep it. Other columns are ignored.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def kept(text, gone):
            gone, at, out = set(gone), -1, []
            for line in text.encode().split(b"\n"):
                stay = []
                for part in sentences(line):
                    has_word = bool(part.strip())
                    at += has_word
                    stay.append(not (has_word and at in gone))
                if all(stay):
                    out.append(line)
                elif rest := b"".join(part for part, stays in zip(sentences(line), stay) if stays).strip():
                    # Blanks between a deleted and a kept sentence go where the line now starts.
                    out.append(rest if not stay[0] else line[: len(line) - len(line.lstrip())] + rest)
            return b"\n".join(out).decode()

        return pd.Series([t if g is None or t is None else kept(t, g) for t, g in zip(texts, removed)], dtype=object)

    runs = materialize(repeated_runs(docs, min_words))
    keyed = docs.select("doc_id", "text", *row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(runs, KEY, "left").select(
        "doc_id",
        F.coalesce(F.size("sentences"), F.lit(0)).cast("long").alias("n_removed"),
        cut("text", "sentences").alias("text"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
