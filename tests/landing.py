"""Small landing areas built row by row for tests, written as the same Parquet tables jobs read.

All content here is made up for the tests: tiny PNGs built with struct and zlib, and a few
deliberately broken files.
"""

from __future__ import annotations

import datetime as dt
import os
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from pixledger.functions.png import encode_gray_png
from pixledger.sources.tables import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)

# All-black 8-bit gray PNGs: 28x28, 20x20 and 28 wide by 20 high.
PNG28 = bytes.fromhex(
    "89504e470d0a1a0a0000000d494844520000001c0000001c080000000057668048000000104944415478da63601805a3"
    "6014100300032c0001d70be97c0000000049454e44ae426082"
)
PNG20 = bytes.fromhex(
    "89504e470d0a1a0a0000000d4948445200000014000000140800000000a8e242d10000000e4944415478da63601805"
    "831d000001a400017e20ab190000000049454e44ae426082"
)
PNG28x20 = bytes.fromhex(
    "89504e470d0a1a0a0000000d494844520000001c000000140800000000bb3502250000000f4944415478da63601805"
    "a38032000002440001f370bbbc0000000049454e44ae426082"
)
# PNG28 with the IDAT checksum zeroed.
BADCRC = PNG28.replace(bytes.fromhex("d70be97c"), bytes.fromhex("00000000"))
NOT_A_PNG = b"this is not a png"


def distinct_png(i: int, width: int = 28, height: int = 28) -> bytes:
    """A valid gray PNG whose pixels depend on ``i``, so every ``i`` gives other bytes."""
    pixels = [(i * 7 + k) % 256 for k in range(width * height)]
    pixels[:4] = list(i.to_bytes(4, "big"))
    return encode_gray_png(width, height, pixels)


def _arrow_type(dtype):
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.ShortType):
        return pa.int16()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    if isinstance(dtype, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dtype, T.BinaryType):
        return pa.binary()
    if isinstance(dtype, T.ArrayType):
        return pa.list_(_arrow_type(dtype.elementType))
    raise TypeError(dtype)


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(f.name, _arrow_type(f.dataType)) for f in SCHEMAS[name].fields])


def write_table(root: str, name: str, rows: list[dict]) -> None:
    schema = arrow_schema(name)
    full = [{f.name: r.get(f.name) for f in schema} for r in rows]
    pq.write_table(pa.Table.from_pylist(full, schema=schema), os.path.join(root, f"{name}.parquet"))


class Landing:
    """Collects batches, manifests, files and earlier catalogue state, then writes the tables."""

    def __init__(self, root_name: str = "/landing/test"):
        self.root_name = root_name
        self.tables: dict[str, list[dict]] = {name: [] for name in SCHEMAS}

    def batch(
        self,
        batch_id: str,
        rows: list | None = None,
        files: dict[str, bytes | None] | None = None,
        header: str | None = "filename,label",
        has_manifest: bool = True,
        has_images_dir: bool = True,
        landed_at: dt.datetime = T0,
        modified_at: dt.datetime | None = None,
    ) -> "Landing":
        """``rows`` holds (filename, label) pairs, a 1-tuple for a short line, None for an empty line.
        A file whose bytes are None is a directory."""
        self.tables["landing_batches"].append(
            dict(
                batch_id=batch_id,
                landing_root=self.root_name,
                landed_at=landed_at,
                has_manifest=has_manifest,
                has_images_dir=has_images_dir,
                manifest_header=header if has_manifest else None,
            )
        )
        for i, row in enumerate(rows or [], start=2):
            if row is None:
                rec = dict(filename=None, label=None, n_fields=0)
            elif len(row) == 1:
                rec = dict(filename=row[0], label=None, n_fields=1)
            else:
                rec = dict(filename=row[0], label=row[1], n_fields=len(row))
            self.tables["manifest_rows"].append(dict(batch_id=batch_id, line_no=i, **rec))
        for name, content in (files or {}).items():
            self.tables["landed_files"].append(
                dict(
                    batch_id=batch_id,
                    filename=name,
                    entry_type="directory" if content is None else "file",
                    size_bytes=None if content is None else len(content),
                    modified_at=modified_at or landed_at - dt.timedelta(minutes=5),
                    content=content,
                )
            )
        return self

    def add(self, table: str, **row) -> "Landing":
        self.tables[table].append(row)
        return self

    def write(self, root: str) -> str:
        os.makedirs(root, exist_ok=True)
        for name, rows in self.tables.items():
            write_table(root, name, rows)
        return root


def mixed_batch(landing: Landing, batch_id: str, n: int, seed: int) -> Landing:
    """N numbered images with labels (seed + i - 1) % 10 and the six classic defects."""
    rows, files = [], {}
    for i in range(1, n + 1):
        name = f"img_{i:06d}.png"
        rows.append((name, str((seed + i - 1) % 10)))
        files[name] = distinct_png(i)
    rows[0] = (rows[0][0], "12")
    files["img_000003.png"] = files["img_000002.png"]
    rows += [("missing_image.png", "4"), ("corrupted_image.png", "3"), ("wrong_dimensions.png", "8")]
    files["corrupted_image.png"] = NOT_A_PNG
    files["wrong_dimensions.png"] = PNG20
    files["orphan_without_metadata.png"] = distinct_png(10_000)
    return landing.batch(batch_id, rows, files)


def crc_ok(data: bytes) -> bool:
    """True when every chunk of a PNG has a correct CRC (test helper, independent of the library)."""
    pos = 8
    while pos + 12 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        body = data[pos + 4 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length : pos + 12 + length])
        if zlib.crc32(body) != crc:
            return False
        if body[:4] == b"IEND":
            return True
        pos += 12 + length
    return False
