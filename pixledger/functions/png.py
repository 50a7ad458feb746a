"""PNG structure checks and encoding.

The header facts (signature, IHDR chunk, its CRC, width and height) are plain Spark SQL over the
bytes. Walking the remaining chunks has a data-dependent number of steps, so it runs as a
vectorised pandas UDF that touches only files whose header already checked out.
"""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# Ship this module's functions to Python workers by value, so executors need no install of the
# package to run the chunk walk or the encoder.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The eight bytes every PNG file starts with.
PNG_SIGNATURE_HEX = "89504E470D0A1A0A"
# Length field (13) and type ('IHDR') of the chunk that must follow the signature.
IHDR_LENGTH_HEX = "0000000D"
IHDR_TYPE_HEX = "49484452"
# Signature (8) + IHDR length (4) + type (4) + data (13) + CRC (4).
HEADER_BYTES = 33


def _u32(content: Column, offset: int) -> Column:
    """Big-endian unsigned 32-bit value at a 0-based byte offset, as BIGINT."""
    return F.conv(F.hex(F.substring(content, offset + 1, 4)), 16, 10).cast("bigint")


def header_readable(content: Column) -> Column:
    """True when ``content`` opens as a PNG: signature, a complete IHDR chunk and its CRC."""
    return (
        (F.length(content) >= HEADER_BYTES)
        & (F.substring(content, 1, 8) == F.unhex(F.lit(PNG_SIGNATURE_HEX)))
        & (F.substring(content, 9, 4) == F.unhex(F.lit(IHDR_LENGTH_HEX)))
        & (F.substring(content, 13, 4) == F.unhex(F.lit(IHDR_TYPE_HEX)))
        & (F.crc32(F.substring(content, 13, 17)) == _u32(content, 29))
    )


def header_problem(content: Column) -> Column:
    """Why the header does not open, or NULL when it does."""
    return (
        F.when(F.length(content) == 0, F.lit("empty file"))
        .when(
            F.substring(content, 1, 8) != F.unhex(F.lit(PNG_SIGNATURE_HEX)),
            F.lit("cannot identify image file"),
        )
        .when(F.length(content) < HEADER_BYTES, F.lit("truncated IHDR chunk"))
        .when(
            (F.substring(content, 9, 4) != F.unhex(F.lit(IHDR_LENGTH_HEX)))
            | (F.substring(content, 13, 4) != F.unhex(F.lit(IHDR_TYPE_HEX))),
            F.lit("first chunk is not a 13-byte IHDR"),
        )
        .when(
            F.crc32(F.substring(content, 13, 17)) != _u32(content, 29),
            F.lit("broken data stream: CRC error in IHDR chunk"),
        )
    )


def header_width(content: Column) -> Column:
    return _u32(content, 16).try_cast("int")


def header_height(content: Column) -> Column:
    return _u32(content, 20).try_cast("int")


def chunk_problem(data: bytes | None) -> str | None:
    """Walk the chunks after IHDR. None means every chunk is complete with a correct CRC up to IEND.

    Bytes after IEND are ignored, as image readers do.
    """
    if data is None:
        return None
    view = memoryview(data)
    n = len(view)
    pos = HEADER_BYTES
    while True:
        if pos + 12 > n:
            return f"truncated file: chunk header missing at byte {pos}"
        (length,) = struct.unpack_from(">I", view, pos)
        end = pos + 12 + length
        if end > n:
            return f"truncated file: chunk at byte {pos} needs {length} data bytes"
        kind = bytes(view[pos + 4 : pos + 8])
        (crc,) = struct.unpack_from(">I", view, end - 4)
        if zlib.crc32(view[pos + 4 : end - 4]) != crc:
            name = kind.decode("latin-1")
            return f"broken data stream: CRC error in {name} chunk"
        if kind == b"IEND":
            return None
        pos = end


@pandas_udf(T.StringType())
def _chunk_problems(contents: pd.Series) -> pd.Series:
    return contents.map(chunk_problem)


def integrity_problem(content: Column, readable_header: Column) -> Column:
    """Why a file with a readable header is not intact, or NULL when it is intact (Python walk).

    Only header-readable bytes are shipped to Python; the rest cross as NULL.
    """
    return _chunk_problems(F.when(readable_header, content))


# Chunks walked as Spark expressions before a file is handed to the Python walk. A typical PNG
# needs two steps after its header (IDAT, IEND); three leave room for one more chunk and keep the
# generated code small enough to compile quickly.
WALK_STEPS = 3
_INT_MAX = 2**31 - 1
_DONE = "\u0000intact"
_IEND_HEX = "49454E44"


def _u32_at(content: Column, offset: Column) -> Column:
    """Big-endian unsigned 32-bit value at a 0-based byte offset given as a column."""
    start = F.least(offset + 1, F.lit(_INT_MAX)).cast("int")
    return F.conv(F.hex(content.substr(start, F.lit(4))), 16, 10).cast("bigint")


def with_chunk_walk(df: DataFrame, content: str, readable: str, out: str = "chunk_problem") -> DataFrame:
    """Add ``out``: why a header-readable file is not intact, NULL when intact or not readable.

    Walks the chunks after IHDR with Spark's ``crc32``, one named column per step, so the
    expressions stay small and run in generated code. Files that need more than ``WALK_STEPS``
    chunks are finished by the Python walk; every other row reaches Python as NULL.
    """
    body = F.col(content)
    size = F.length(body).cast("bigint")
    pos, status = "_walk_pos", "_walk_status"
    df = df.withColumns(
        {
            pos: F.lit(HEADER_BYTES).cast("bigint"),
            status: F.when(~F.coalesce(F.col(readable), F.lit(False)), F.lit(_DONE)),
        }
    )
    for _ in range(WALK_STEPS):
        at = F.col(pos)
        length = _u32_at(body, at)
        end = at + 12 + length
        kind = body.substr(F.least(at + 5, F.lit(_INT_MAX)).cast("int"), F.lit(4))
        covered = body.substr(
            F.least(at + 5, F.lit(_INT_MAX)).cast("int"), F.least(length + 4, F.lit(_INT_MAX)).cast("int")
        )
        step = (
            F.when(F.col(status).isNotNull(), F.col(status))
            .when(at + 12 > size, F.format_string("truncated file: chunk header missing at byte %d", at))
            .when(end > size, F.format_string("truncated file: chunk at byte %d needs %d data bytes", at, length))
            .when(
                F.crc32(covered) != _u32_at(body, end - 4),
                F.concat(F.lit("broken data stream: CRC error in "), F.decode(kind, "ISO-8859-1"), F.lit(" chunk")),
            )
            .when(kind == F.unhex(F.lit(_IEND_HEX)), F.lit(_DONE))
        )
        df = df.withColumns({status: step, pos: F.when(F.col(status).isNull(), end).otherwise(at)})
    unfinished = F.col(status).isNull()
    problem = F.when(unfinished, _chunk_problems(F.when(unfinished, body))).when(
        F.col(status) != _DONE, F.col(status)
    )
    return df.withColumn(out, problem).drop(pos, status)


def encode_gray_png(width: int, height: int, pixels) -> bytes:
    """Encode row-major 8-bit gray values as a PNG (no filter on each scan line)."""

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    grid = np.asarray(pixels, dtype=np.int64).astype(np.uint8).reshape(height, width)
    raw = np.hstack([np.zeros((height, 1), dtype=np.uint8), grid]).tobytes()
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    return (
        bytes.fromhex(PNG_SIGNATURE_HEX)
        + chunk(b"IHDR", ihdr)
        + chunk(b"IDAT", zlib.compress(raw, 9))
        + chunk(b"IEND", b"")
    )


@pandas_udf(T.BinaryType())
def _encode_pngs(width: pd.Series, height: pd.Series, pixels: pd.Series) -> pd.Series:
    return pd.Series([encode_gray_png(int(w), int(h), p) for w, h, p in zip(width, height, pixels)])


def png_from_pixels(width: Column, height: Column, pixels: Column) -> Column:
    """An 8-bit gray PNG of a row-major pixel array, encoded in Arrow batches."""
    return _encode_pngs(width, height, pixels)


def decode_gray_png(data: bytes) -> tuple[int, int, list[int]]:
    """Decode an 8-bit gray, non-interlaced PNG (all five scan-line filters) to row-major values."""
    if data[:8] != bytes.fromhex(PNG_SIGNATURE_HEX):
        raise ValueError("not a PNG")
    pos, idat, width, height = 8, b"", 0, 0
    while pos < len(data):
        (length,) = struct.unpack_from(">I", data, pos)
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        if kind == b"IHDR":
            width, height, depth, colour = struct.unpack(">IIBB", body[:10])
            if depth != 8 or colour != 0:
                raise ValueError("only 8-bit gray PNGs are decoded")
        elif kind == b"IDAT":
            idat += body
        elif kind == b"IEND":
            break
        pos += 12 + length
    raw = zlib.decompress(idat)
    out: list[int] = []
    prev = [0] * width
    stride = width + 1
    for y in range(height):
        kind = raw[y * stride]
        line = list(raw[y * stride + 1 : (y + 1) * stride])
        for x in range(width):
            a = line[x - 1] if x else 0
            b = prev[x]
            c = prev[x - 1] if x else 0
            if kind == 1:
                line[x] = (line[x] + a) & 0xFF
            elif kind == 2:
                line[x] = (line[x] + b) & 0xFF
            elif kind == 3:
                line[x] = (line[x] + (a + b) // 2) & 0xFF
            elif kind == 4:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                line[x] = (line[x] + pred) & 0xFF
        out.extend(line)
        prev = line
    return width, height, out
