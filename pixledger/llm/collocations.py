"""Find phrases whose words stand together far more often than chance.

Every word leads one window: itself and the words that follow it in its clause, padded to the longest
phrase length. Only these windows are counted. A ROLLUP over their columns then sums the counts of
ever shorter prefixes, which are the frequencies of all phrases, since each place of a phrase is the
start of exactly one window.

A phrase can only be frequent if each of its neighbouring word pairs is. Pairs are therefore counted
first, in a fixed number of hashed cells, and windows end before the first pair that is too rare. Cells
are shared, so a rare pair may stay, but a frequent one is never lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.llm.words import bit_filter, in_filter
from pixledger.session import materialize

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: Cells for counting pairs: the filter sent to every task has one bit per cell, 4 MB in all.
CELL_BITS = 25
#: Bytes of text that a task turns into windows at once.
CHUNK_BYTES = 4_000_000
#: Rows that a task hands to Spark at once.
ROWS_OUT = 100_000
#: Most occurrences of a cell that a task holds back; more are reported at once.
CELL_FULL = 255
#: Hashes of distinct words that a task remembers as reported.
REPORTED = 500_000
#: A word never holds one of these marks, so one of them can stand for the end of a clause.
CLAUSE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"."
_LOWER = bytes.maketrans(CLAUSE_ENDS + bytes(range(65, 91)), END * len(CLAUSE_ENDS) + bytes(range(97, 123)))
MIX = np.uint64(0x9E3779B97F4A7C15)
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text with ``END`` wherever a clause ends; only A-Z is read in lower case."""
    return [*(text or b"").translate(_LOWER).replace(END, b" . ").split(), END]


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


END_HASH = _hashes([END])[0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Languages of a few texts, the texts, the hashes of all their tokens and the text each is from.

    The tokens themselves take ten times the room of their text, so those of one text are held at a time.
    """
    for batch in batches:
        lengths = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(lengths // CHUNK_BYTES, prepend=0))
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start < end:
                texts = batch["text"][start:end]
                hashed = [_hashes(tokens(text.as_py())) for text in texts]
                row = np.repeat(np.arange(end - start), [len(part) for part in hashed])
                yield batch["lang"][start:end], texts, np.concatenate(hashed), row


def _tokens_at(places: np.ndarray, texts: pa.Array, row: np.ndarray) -> Iterator[bytes]:
    """The tokens at ascending places of a chunk."""
    used, first = np.unique(row[places], return_index=True)
    for text, start, inside in zip(used, np.searchsorted(row, used), np.split(places, first[1:])):
        split = tokens(texts[int(text)].as_py())
        yield from (split[at] for at in inside - start)


def _pair_hashes(hashes: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """One hash for each token and its successor; one less than there are tokens."""
    mixed = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(31))) * MIX + hashes[1:] + languages[:-1]
    return (mixed ^ (mixed >> np.uint64(29))) * MIX


def _language_hashes(langs: pa.Array, row: np.ndarray) -> np.ndarray:
    return _hashes([lang.encode() for lang in langs.to_pylist()])[row]


def _pairs_and_words(texts: DataFrame) -> DataFrame:
    """(key, n) with the count of each cell of pairs, and (key, word) with the hash of each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(key, n=None, word=None):
            nulls = lambda kind: pa.nulls(len(key), kind)
            columns = [pa.array(key.astype(np.int64)), nulls(pa.int64()) if n is None else pa.array(n.astype(np.int64)),
                       nulls(pa.binary()) if word is None else pa.array(word, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["key", "n", "word"])

        cells, reported = np.zeros(1 << CELL_BITS, dtype=np.uint8), np.empty(0, dtype=np.uint64)
        for langs, texts, hashes, row in _chunks(batches):
            inside = (hashes[:-1] != END_HASH) & (hashes[1:] != END_HASH)
            pairs = _pair_hashes(hashes, _language_hashes(langs, row))[inside]
            found, n = np.unique(pairs >> np.uint64(64 - CELL_BITS), return_counts=True)
            n += cells[found]
            full = n > CELL_FULL
            cells[found] = np.where(full, 0, n)
            if full.any():
                yield rows(found[full] << np.uint64(64 - CELL_BITS), n=n[full])
            keys, first = np.unique(hashes, return_index=True)
            new = ~np.isin(keys, reported, assume_unique=True)
            if new.any():
                reported = keys[new] if len(reported) > REPORTED else np.concatenate([reported, keys[new]])
                places = np.sort(first[new])
                for start in range(0, len(places), ROWS_OUT):
                    part = places[start : start + ROWS_OUT]
                    yield rows(hashes[part], word=list(_tokens_at(part, texts, row)))
        used = np.flatnonzero(cells)
        for start in range(0, len(used), ROWS_OUT):
            part = used[start : start + ROWS_OUT]
            yield rows(part << (64 - CELL_BITS), n=cells[part])

    return texts.mapInArrow(count, "key long, n long, word binary")


def _frequent_cells(counted: DataFrame, min_count: int) -> np.ndarray:
    """One bit per cell: whether its pairs occur often enough together."""
    cells = counted.where("word IS NULL").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return bit_filter(cells, "key", CELL_BITS)


def _windows(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, w1 ... w5, n): how often each padded window leads off; 0 pads."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, _, hashes, row in _chunks(batches):
            langs = langs.dictionary_encode()
            pairs = _pair_hashes(hashes, _language_hashes(langs.dictionary, langs.indices.to_numpy()[row]))
            goes_on = in_filter(pairs.view(np.int64), shared.value, CELL_BITS) & (hashes[1:] != END_HASH)
            columns = [hashes]
            for k in range(1, LONGEST):
                # The k-th word belongs to the window if the one before it does and the pair is frequent.
                after = np.zeros(len(hashes), dtype=np.uint64)
                after[: len(hashes) - k] = np.where(goes_on[k - 1 :] & (columns[-1][: len(hashes) - k] != 0), hashes[k:], 0)
                columns.append(after)
            language = langs.indices.to_numpy()[row]
            at = np.flatnonzero(hashes != END_HASH)
            key = language[at].astype(np.uint64)
            for column in columns:
                key = (key ^ (key >> np.uint64(32))) * MIX + column[at]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            for start in range(0, len(first), ROWS_OUT):
                part = at[first[start : start + ROWS_OUT]]
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(language[part])), *(pa.array(c[part].view(np.int64)) for c in columns),
                     pa.array(n[start : start + ROWS_OUT])],
                    names=["lang", *COLUMNS, "n"],
                )

    return texts.mapInArrow(lead, f"lang string, {', '.join(f'{c} long' for c in COLUMNS)}, n long")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, words, f) of all phrases of up to five words with f >= ``min_count``, and the words' hashes.

    ``words`` holds hashes; the empty phrase counts all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    counted = materialize(_pairs_and_words(texts))
    rolled = _windows(texts, _frequent_cells(counted, min_count)).rollup("lang", *COLUMNS).agg(
        F.sum("n").alias("f"), F.grouping_id().alias("left_out")
    )
    # The total over all languages has no language column left either.
    length = F.greatest(LONGEST - F.bit_count("left_out"), F.lit(0))
    phrases = (
        rolled.where((F.col("f") >= min_count) & F.col("lang").isNotNull())
        .select("lang", F.slice(F.array(*COLUMNS), F.lit(1), length).alias("words"), "f")
        # A prefix that ends in padding repeats a shorter one.
        .where("size(words) = 0 OR element_at(words, -1) != 0")
    )
    words = counted.where("word IS NOT NULL").groupBy("key").agg(F.min("word").cast("string").alias("word"))
    return materialize(phrases), words


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words per language, with the cut that speaks least for them.

    A phrase scores ``1000 * a * n / (l * r)``, rounded down, at the cut into a first part and a rest
    where that is lowest: ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the
    language. Phrases that only occur inside one longer phrase are left out. Documents without a language
    form the language ``und``; null and empty texts hold no words; repeated rows all count. A language
    without a phrase that occurs ``min_count`` times has no rows.
    """
    phrases, words = phrase_counts(docs, min_count)
    totals = phrases.where("size(words) = 0").select("lang", F.col("f").alias("n"))
    several = phrases.where("size(words) > 1")
    # If a phrase is never seen outside some longer one, then neither is it outside one a word longer.
    longer = several.where("size(words) > 2").select(
        "lang", "f", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words")
    )
    alone = several.join(longer, ["lang", "words", "f"], "left_anti").withColumnRenamed("f", "a")
    cuts = alone.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).withColumns(
        {"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words) - k)")}
    )
    parts = lambda name, count: phrases.select("lang", F.col("words").alias(name), F.col("f").alias(count))
    score = F.expr("CAST((1000BD * CAST(a AS DECIMAL(19, 0)) * n) DIV (CAST(l AS DECIMAL(19, 0)) * r) AS BIGINT)")
    scored = (
        cuts.join(parts("first", "l"), ["lang", "first"])
        .join(parts("rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn("score", score)
        .groupBy("lang", "words", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    scored = materialize(scored)
    used = scored.select("lang", "words", F.posexplode("words").alias("at", "key")).join(words, "key")
    spelt = used.groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    named = scored.join(spelt, ["lang", "words"]).withColumn("phrase", F.array_join("spelt.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        named.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest fixed phrases of each language in the corpus."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
