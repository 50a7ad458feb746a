"""Rank all documents for each item of a query set, by weighted term frequency.

The search is reversed: the items are few, the documents many. An inverted index over the items'
terms goes to every task, and each document's term counts stream through it once. A task keeps a
bounded heap of best documents per item, and the heaps of all tasks are merged at the end.

Items are taken in blocks of bounded length, so the index that a task holds never outgrows its memory;
a longer query set only means more blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.session import materialize

BEST = 10
#: Terms of the items that share one index; a longer item has a block of its own.
BLOCK_TERMS = 500_000
#: Term weights count in thousandths, a term's share of the score in millionths.
SCALE, FULL = 1000, 1_000_000_000
#: How much the length of a document matters, in percent, and how slowly repeats saturate.
LENGTH_SHARE, SATURATION = 75, 8
#: Scores that a task holds at once.
CELLS = 2_000_000
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_LOWER = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of anything beyond ASCII; only A-Z is read in lower case."""
    return (text or b"").translate(_LOWER).split()


class ItemIndex:
    """Inverted lists of the items that hold each term, with the term's occurrences in them."""

    def __init__(self, texts: list[bytes | None]):
        held = [Counter(terms(text)) for text in texts]
        self.n_items = len(texts)
        self.term_ids = {term: i for i, term in enumerate(dict.fromkeys(t for counts in held for t in counts))}
        postings = sorted((self.term_ids[t], item, n) for item, counts in enumerate(held) for t, n in counts.items())
        term, self.items, self.times = np.array(postings, dtype=np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(term, np.arange(len(self.term_ids) + 1))

    def scores(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """Per document and item, the sum of ``value`` over the postings of the documents' terms."""
        out = np.zeros(n_docs * self.n_items, dtype=np.int64)
        lengths = self.starts[term + 1] - self.starts[term]
        ahead = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.starts[term] - ahead, lengths)
        np.add.at(out, np.repeat(doc * self.n_items, lengths) + self.items[at], np.repeat(value, lengths) * self.times[at])
        return out.reshape(n_docs, self.n_items)


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, list[bytes | None]]]:
    """(ids, texts) of the distinct items, in blocks of at most ``BLOCK_TERMS`` terms or one item."""
    ids, texts, held = [], [], 0
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        n = len(terms(row.text))
        if ids and held + n > BLOCK_TERMS:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row.item_id)
        texts.append(bytes(row.text) if row.text is not None else None)
        held += n
    if ids:
        yield ids, texts


def _term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of every document: its length, and its counts of the index's terms."""
    known = index.term_ids

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                ids, n = np.unique([i for i in map(known.get, words) if i is not None], return_counts=True)
                lengths.append(len(words))
                found.append(ids.astype(np.int32))
                counts.append(n.astype(np.int32))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, ints), pa.array(counts, ints)],
                names=["doc_id", "n_terms", "terms", "counts"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _best(counts: DataFrame, index: ItemIndex, best: int) -> DataFrame:
    """(item, doc_id, score) with the ``best`` documents of each item among those of each task."""
    size = counts.where("n_terms > 0").agg(F.count("*").alias("n"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = size.n, size.terms or 1
    weights = np.full(len(index.term_ids), math.floor(SCALE * math.log(2 * n_docs + 2)), dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row.term] = math.floor(SCALE * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = [[] for _ in range(index.n_items)]
        least = np.ones(index.n_items, dtype=np.int64)
        step = max(1, CELLS // max(1, index.n_items))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                ids = batch["doc_id"].to_pylist()
                held = batch["terms"].value_lengths().to_numpy()
                doc = np.repeat(np.arange(len(ids)), held)
                term, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                norm = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["n_terms"].to_numpy() * n_docs // n_terms
                value = weights[term] * (FULL * tf // (SCALE * tf + SATURATION * norm[doc]))
                scores = index.scores(doc, term, value, len(ids))
                for at, item in zip(*np.nonzero(scores >= least)):
                    # Of equal scores the smallest id wins, one without an id last.
                    entry = (int(scores[at, item]), ids[at] is not None, -(ids[at] or 0))
                    if len(heaps[item]) < best:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                        least[item] = heaps[item][0][0]
        rows = [(item, -n if known else None, score) for item, heap in enumerate(heaps) for score, known, n in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))],
            names=["item", "doc_id", "score"],
        )

    return counts.where("size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Equal scores rank by id, a null id last. Documents without any of an item's terms are never listed,
    so null or empty items and documents appear nowhere. Repeated rows of ``items`` count once; rows
    of ``docs`` are ranked one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, texts in _item_blocks(items):
        index = ItemIndex(texts)
        heaps = _best(materialize(_term_counts(docs, index)), index, best)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame([*enumerate(ids)], "item long, item_id long")
        found = found.unionByName(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return ranked_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
