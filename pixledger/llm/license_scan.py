"""Find license notices in texts, exact or slightly misspelt.

Notices are compared word by word, in lower case and without punctuation. For a notice that may
differ in k characters, its text is cut into k + 1 pieces: at least one of them must occur exactly.
Only around such a piece does the ``regex`` module look for the notice with at most k edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices searched with one edit for every twelve characters, and the part that must be spelt exactly
#: because it tells licenses apart.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 ", " 2 "),
    ("apache-2", "apache license version 2 ", " 2 "),
    ("apache-2", "apache license 2 ", " 2 "),
    ("cc-by-nc", "creative commons attribution noncommercial", ""),
    ("gpl", "under the gnu general public license", ""),
    ("lgpl", "under the gnu lesser general public license", ""),
    ("mit", "released under the mit license", " mit "),
    ("mit", "under the mit license", " mit "),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", ""),
]
CHARS_PER_EDIT = 12


def _seeds(notice: str, edits: int) -> list[tuple[int, str]]:
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


SEARCHES = [
    (label, notice, edits, _seeds(notice, edits), regex.compile(f"(?b)(?:{notice}){{e<={edits}}}"), exact)
    for label, notice, exact in NOTICES
    for edits in [len(notice) // CHARS_PER_EDIT]
]


def normalise(text: str | None) -> str:
    """The words of ``text``, A-Z in lower case, each between single blanks."""
    words = NOT_WORD.sub(b" ", (text or "").encode("utf-8", "replace").lower()).strip()
    return f" {words.decode('utf-8')} " if words else " "


def fuzzy_spans(words: str) -> list[tuple[str, int, int, float]]:
    """(label, start, end, similarity) of the notices in normalised text."""
    found = {}
    for label, notice, edits, seeds, pattern, exact in SEARCHES:
        for offset, seed in seeds:
            at = words.find(seed)
            while at >= 0:
                start = max(0, at - offset - edits)
                hit = pattern.search(words, start, at - offset + len(notice) + edits)
                if hit and exact in hit[0]:
                    similarity = 1 - sum(hit.fuzzy_counts) / len(notice)
                    key = (label, *hit.span())
                    found[key] = max(similarity, found.get(key, 0.0))
                at = words.find(seed, at + 1)
    return [(*key, similarity) for key, similarity in sorted(found.items())]


def scan_text(text: str | None) -> dict:
    words = normalise(text)
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        at, seen, counted = words.find(f" {phrase} "), 0, 0
        while at >= 0:
            seen += words.count(" ", counted, at)
            counted = at
            starts.append(seen)
            base.add(label)
            at = words.find(f" {phrase} ", at + 1)
    spans = fuzzy_spans(words)
    return {
        "n_words": words.count(" ") - 1,
        "n_base": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {s[0] for s in spans})),
        "score": 1.0 if base else max((s[3] for s in spans), default=0.0),
        "spans": [{"label": a, "start": b, "end": c, "similarity": d} for a, b, c, d in spans],
    }


RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label: string, start: int, end: int, similarity: double>>"
)


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document: places of exact phrases, labels, best similarity and notice spans.

    Null and empty texts have no words, empty labels and score 0. Spans count characters of the
    normalised text.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([scan_text(t) for t in batch["text"]], index=batch.index)
            for name in ("first_word", "last_word"):
                if len(rows):
                    rows[name] = rows[name].astype("Int64")
            if len(rows):
                yield pd.concat([batch[["doc_id"]].astype("Int64"), rows], axis=1)

    return docs.select("doc_id", "text").mapInPandas(scan, RESULT)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
