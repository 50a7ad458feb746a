"""Token ids in ORC files, ordered by document id.

ORC stores the ids run-length encoded as integers, in stripes that are read in parallel. Row indexes
and a Bloom filter on ``doc_id`` let a lookup skip every stripe that cannot hold the document.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.session import materialize, new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Words whose ids a Python worker remembers, also from one task to the next.
REMEMBERED = 600_000
#: Texts that a task encodes at once.
ROWS_AT_ONCE = 500
FILE_SCHEMA = "part int, doc_id bigint, text_hash bigint, token_ids array<int>"


#: Where a mark follows a letter or digit, the two are never in one token.
BEFORE_MARK = re.compile(rb"(?<=[a-z0-9])(?=[.,;:!?])")
#: Stands between words that are encoded together; words with it are encoded alone.
BETWEEN = "|"


class WordEncoder:
    """Token ids of words, as 32-bit integers; every word is encoded once and then remembered.

    If the tokenizer reads capitals as small letters and parts words from marks, so does this class
    beforehand, which leaves fewer words to remember. If words of the letters a to z reach its model
    unchanged, they are given to the model directly.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(tokenizer_path), {}
        self.folds = self._ids("Ab,") == self._ids("ab") + self._ids(",")
        self.between = self._ids(BETWEEN)
        named = any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())
        self.direct = not named and all(self._ids(word) == self._model_ids(word) for word in (ascii_lowercase, *ascii_lowercase))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _words(self, text: bytes | None) -> list[bytes]:
        text = text or b""
        # Names of special tokens count as such only in their own spelling.
        return (BEFORE_MARK.sub(b" ", text.lower()) if self.folds and b"<|" not in text else text).split()

    def _learn(self, new: list[bytes]) -> None:
        if self.direct:
            letters = [word for word in new if word.isalpha() and word.islower()]
            self.known.update((word, array("i", self._model_ids(word.decode())).tobytes()) for word in letters)
            new = [word for word in new if not (word.isalpha() and word.islower())]
        together = [word for word in new if BETWEEN.encode() not in word] if len(self.between) == 1 else []
        for start in range(0, len(together), 1000):
            words = together[start : start + 1000]
            ids = np.array(self._ids(f" {BETWEEN} ".join(word.decode() for word in words)), dtype=np.int32)
            ends = [*np.flatnonzero(ids == self.between[0]), len(ids)]
            starts = [0, *(end + 1 for end in ends)]
            self.known.update((word, ids[a:b].tobytes()) for word, a, b in zip(words, starts, ends, strict=False))
        for word in set(new).difference(together):
            self.known[word] = np.array(self._ids(word.decode()), dtype=np.int32).tobytes()

    def encode(self, texts: list[bytes | None], end: bytes) -> list[bytes]:
        """The ids of each text, followed by ``end``."""
        split = [self._words(text) for text in texts]
        used = set().union(*split)
        new = [*used.difference(self.known)]
        if len(self.known) + len(new) > REMEMBERED:
            # The words learnt first are the frequent ones, so the later half goes.
            for word in [*self.known][REMEMBERED // 2 :]:
                if word not in used:
                    del self.known[word]
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) + end for words in split]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_path)


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write (part, doc_id, token_ids) to ORC files under ``folder``.

    Null texts count as empty; every document ends with ``end_id``. Rows are in ascending order of
    id, null ids first, repeated ids in order of a text hash. ``part`` numbers the files in order.

    Texts are encoded word by word, so the tokenizer must drop white space, as word-level BPE does.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.int32(end_id).tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = encoder.encode(batch["text"].to_pylist(), end)
                offsets = np.cumsum([0, *map(len, texts)]) // 4
                ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(texts))])
                columns = [batch["part"], batch["doc_id"], batch["text_hash"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "text_hash", "token_ids"])

    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    (
        ordered.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long"), "text_hash", F.col("text").cast("binary").alias("text"))
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .orc(folder)
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(part, doc_id, text_hash, token_ids) as written; a filter on ``doc_id`` skips stripes without it."""
    return spark.read.schema(FILE_SCHEMA).orc(folder)


def positions(rows: DataFrame) -> DataFrame:
    """Each document's ``start`` (ids before it in the whole corpus), ``n_tokens`` and ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers. Only lengths and checksums
    leave the scan; sums run within a file, and the files' totals are summed across the corpus.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ids, at = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at, at[1:])]
            columns = [batch["part"], batch["doc_id"], batch["text_hash"], pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "text_hash", "n_tokens", "ids_crc32"])

    schema = "part int, doc_id long, text_hash long, n_tokens long, ids_crc32 long"
    measured = materialize(rows.mapInArrow(measure, schema))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = measured.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    return (
        measured.withColumn("ahead", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(parts, "part")
        .select("doc_id", (F.col("part_start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenized(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as a token file in the shared folder and describe it from what is read back."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = new_work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_path, folder)
    return positions(read_tokens(docs.sparkSession, folder))


def token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the corpus's token file."""
    return tokenized(spark.read.parquet(f"{tables_dir}/documents.parquet"))
