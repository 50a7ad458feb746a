"""Write web pages to WARC files compressed with a Zstandard dictionary, and read them back.

Each file starts with a skippable frame that holds its dictionary, trained on the file's first
records. Every record is a frame of its own, so a reader can start at any record's offset. A page
whose payload another page already has is written as a revisit, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.session import materialize, new_work_dir

DICTIONARY_FRAME = 0x184D2A5D
#: Bounds of what a file's dictionary is trained on, and its size.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 16_384, 65_536
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE = "urn:page:"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, owner: int | None, date: str) -> bytes:
    """One WARC record: a revisit if another page, ``owner``, holds the payload."""
    name = lambda i: f"<{PAGE}{'' if i is None else i}>"
    revisit = owner is not None and owner != page_id
    block = b"" if revisit else HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url:
        fields["WARC-Target-URI"] = "".join(url.split())
    if revisit:
        fields["WARC-Refers-To"] = name(owner)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or plain sample text where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files; returns their ``path`` and ``n_records``.

    Null html is an empty payload. Of pages with equal payloads the one with the largest id is the
    response. Rows with that same id and payload, and pages whose ids are all null, are responses
    too. A file gets its final name once it is complete, so a repeated task replaces its own file.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary")).alias("digest")
    owners = materialize(
        pages.select("page_id", digest).groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = lambda i: None if pd.isna(i) else int(i)
        records = (
            record(plain(r.page_id), r.url, r.html.encode("utf-8"), plain(r.owner), date)
            for batch in batches
            for r in batch.astype({"page_id": "Int64", "owner": "Int64"}).itertuples(index=False)
        )
        first = list(islice(records, SAMPLE_RECORDS))
        if not first:
            return
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        unfinished = f"{name}.{uuid.uuid4().hex}"
        store.create_dir(root, recursive=True)
        shared = dictionary([r[:SAMPLE_BYTES] for r in first])
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared))
        n = 0
        with store.open_output_stream(unfinished, compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared)
            for one in chain(first, records):
                out.write(compressor.compress(one))
                n += 1
        store.move(unfinished, name)
        yield pd.DataFrame({"name": [name.removeprefix(f"{root}/")], "n_records": [n]})

    rows = pages.withColumn("digest", digest).join(owners, "digest", "left").drop("digest")
    written = materialize(rows.mapInPandas(write, "name string, n_records long"))
    return written.select(F.concat(F.lit(f"{folder}/"), "name").alias("path"), "n_records")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, payload) of every record in an open archive."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    lines = io.BufferedReader(unpack.stream_reader(stream, read_across_frames=True), 1 << 20)
    while lines.readline():
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(lines.readline, b"\r\n"))
        block = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        yield fields, block.partition(b"\r\n\r\n")[2]


def read_archives(archives: DataFrame) -> DataFrame:
    """Describe every record of the archives at ``path``; digests are taken from what is stored."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda name: int(name[len(PAGE) + 1 : -1]) if name and len(name) > len(PAGE) + 2 else None
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows = (
                    (
                        number(f["WARC-Record-ID"]),
                        len(payload) if f["WARC-Type"] == "response" else int(f["X-Payload-Length"]),
                        sha1_base32(payload) if f["WARC-Type"] == "response" else f["WARC-Payload-Digest"][5:],
                        f["WARC-Type"],
                        number(f.get("WARC-Refers-To")),
                        f.get("WARC-Target-URI"),
                    )
                    for f, payload in read_records(stream)
                )
                while part := list(islice(rows, 10_000)):
                    frame = pd.DataFrame(part, columns=[c.split()[0] for c in schema.split(", ")], dtype=object)
                    yield frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInPandas(read, schema)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and describe the records read back from the archives."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return read_archives(write_archives(pages, new_work_dir(spark, "warc")))
