"""Column expressions for words, shingles and row keys that several text operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Keeps rows with a null id joinable.
NO_ID = -(2**63)


def split_words(text: Column, separator: str) -> Column:
    """The non-empty pieces of ``text`` between separators; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def shingles(words: Column, n: int, piece) -> Column:
    """``piece([word, ...])`` for every run of ``n`` words, in order; none for fewer words."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: piece([F.get(words, i + k) for k in range(n)]))


def row_key(doc_id: Column, text: Column) -> list[Column]:
    """Two non-null columns that tell rows apart even where ids are null or repeated."""
    return [F.coalesce(doc_id, F.lit(NO_ID)).alias("key_id"), F.xxhash64(text).alias("key_text")]


KEY = ["key_id", "key_text"]


def bit_filter(rows: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits in which the top bits of each hash in ``column`` are set.

    Its size doesn't depend on the number of rows: a fuller filter lets more hashes pass, but it never
    rejects one of its own.
    """
    cell = rows.select(F.shiftrightunsigned(column, 64 - bits).alias("cell"))
    packed = cell.groupBy(F.expr("cell DIV 64").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(cell % 64 AS INT)))").alias("bits")
    )
    filled = np.zeros(1 << (bits - 6), dtype=np.int64)
    table = packed.toArrow()
    filled[table["place"].to_numpy()] = table["bits"].to_numpy()
    return filled.view(np.uint64)


def in_filter(hashes: np.ndarray, filled: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``hashes`` may be in a ``bit_filter``."""
    cell = np.asarray(hashes, dtype=np.int64).view(np.uint64) >> np.uint64(64 - bits)
    return (filled[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
