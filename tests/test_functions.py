"""Column functions: hashes, record ids, object paths, stripping, label parsing, CSV headers, PNG facts."""

from __future__ import annotations

import csv
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from pixledger.functions import png
from pixledger.functions.identity import audit_record_id, compact_record_id, object_path, object_suffix, sha256_hex
from pixledger.functions.text import csv_fields, parse_label, strip_field, without_trailing_cr
from tests.landing import BADCRC, NOT_A_PNG, PNG20, PNG28, PNG28x20, crc_ok, distinct_png


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def test_same_bytes_same_hash_and_known_values(spark):
    assert one(spark, sha256_hex, b"same bytes", "binary") == (
        "58100dc8fc06562ce3e578231dc948e083520ee49c4b4ee5a5a28bb4b4003feb"
    )
    assert one(spark, sha256_hex, b"different bytes", "binary") == (
        "538a741c622733afe147819e939d82cc071edfbeb3eb49ed701a55975ac288b3"
    )
    assert one(spark, sha256_hex, b"same bytes", "binary") == one(spark, sha256_hex, b"same bytes", "binary")


def test_record_ids_match_known_values(spark):
    df = spark.createDataFrame([("batch_001", 1, "img_000001.png")], "b string, r bigint, f string")
    row = df.select(
        compact_record_id(F.col("b"), F.col("r"), F.col("f")).alias("c"),
        audit_record_id(F.col("b"), F.col("f"), F.col("r")).alias("a"),
    ).first()
    assert row["c"] == "41b1c243f01b51bd6d7741a4"
    assert row["a"] == "3303159e787a4c85aaaf7877"


@pytest.mark.parametrize(
    "name, suffix",
    [("a.PNG", ".png"), ("a", ".bin"), ("a.tar.GZ", ".gz"), (".png", ".bin"), ("x.", ".bin"), ("b..c", ".c"), ("", ".bin")],
)
def test_object_suffix(spark, name, suffix):
    assert one(spark, object_suffix, name) == suffix


def test_object_path_layout(spark):
    df = spark.createDataFrame([("abcdef" + "0" * 58, "x.PNG")], "h string, f string")
    assert df.select(object_path(F.col("h"), F.col("f"))).first()[0] == "objects/ab/abcdef" + "0" * 58 + ".png"


@pytest.mark.parametrize(
    "raw, stripped",
    [(" a ", "a"), ("\t7\t", "7"), (" x　", "x"), ("\x1c y \x1f", "y"), ("a b", "a b"), (None, ""), ("   ", "")],
)
def test_strip_field(spark, raw, stripped):
    assert one(spark, strip_field, raw) == stripped


@pytest.mark.parametrize(
    "raw, label",
    [
        ("7", 7), ("+7", 7), ("007", 7), ("-0", 0), ("-1", -1), ("12", 12), ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None), ("7.0", None), ("1e0", None), ("cat", None), ("0_7", None), ("٧", None),
        ("", None), (None, None), ("+", None),
    ],
)
def test_parse_label(spark, raw, label):
    assert one(spark, parse_label, raw) == label


@pytest.mark.parametrize(
    "header, fields",
    [
        ("filename,label", ["filename", "label"]),
        ('"filename","label"', ["filename", "label"]),
        ("filename,label\r", ["filename", "label"]),
        ("﻿filename,label", ["﻿filename", "label"]),
        ("filename, label", ["filename", " label"]),
        ("Filename,Label", ["Filename", "Label"]),
        ("filename;label", ["filename;label"]),
        ("filename,label,extra", ["filename", "label", "extra"]),
        ('"a,b",c', ["a,b", "c"]),
        ('"say ""hi""",x', ['say "hi"', "x"]),
        ("a,,b,", ["a", "", "b", ""]),
        ("", []),
    ],
)
def test_csv_header_fields(spark, header, fields):
    assert one(spark, lambda c: csv_fields(without_trailing_cr(c)), header) == fields


@pytest.mark.parametrize(
    "header",
    ['"filename" ,label', 'filename,"label" ', '"filename"x,"label"y', ",filename,label", "a,,", '"a""b",c', f'"{"x," * 50_000}",label'],
)
def test_header_fields_equal_the_csv_module(spark, header):
    assert one(spark, csv_fields, header) == next(csv.reader([header]))


@pytest.mark.parametrize(
    "content, readable, intact, size",
    [
        (PNG28, True, True, (28, 28)),
        (PNG20, True, True, (20, 20)),
        (PNG28x20, True, True, (28, 20)),
        (BADCRC, True, False, (28, 28)),
        (PNG28 + b"trailing text after IEND", True, True, (28, 28)),
        (PNG28[:40], True, False, (28, 28)),
        (PNG28[:20], False, False, (None, None)),
        (b"", False, False, (None, None)),
        (NOT_A_PNG, False, False, (None, None)),
        (PNG28[:29] + b"\x00\x00\x00\x00" + PNG28[33:], False, False, (None, None)),
    ],
)
def test_png_facts(spark, content, readable, intact, size):
    df = spark.createDataFrame([(bytearray(content),)], "c binary")
    ok = png.header_readable(F.col("c"))
    row = df.select(
        ok.alias("ok"),
        F.when(ok, png.header_width(F.col("c"))).alias("w"),
        F.when(ok, png.header_height(F.col("c"))).alias("h"),
        png.integrity_problem(F.col("c"), ok).alias("problem"),
        png.header_problem(F.col("c")).alias("why"),
    ).first()
    assert row["ok"] is readable
    assert (row["ok"] and row["problem"] is None) is intact
    assert (row["w"], row["h"]) == size
    assert (row["why"] is None) is readable


def test_encoded_png_round_trips_and_checks_out():
    pixels = [(x * 3 + y * 5) % 256 for y in range(28) for x in range(28)]
    data = png.encode_gray_png(28, 28, pixels)
    assert crc_ok(data)
    assert png.chunk_problem(data) is None
    assert png.decode_gray_png(data) == (28, 28, pixels)
    assert distinct_png(1) != distinct_png(2)


def test_jvm_chunk_walk_agrees_with_python_walk(spark):
    long_png = png.encode_gray_png(4, 4, list(range(16)))
    # Many small chunks after IHDR force the Python fallback for this file.
    ancillary = b"".join(
        struct.pack(">I", 1) + b"tEXt" + b"x" + struct.pack(">I", zlib.crc32(b"tEXtx")) for _ in range(png.WALK_STEPS + 2)
    )
    many = long_png[:33] + ancillary + long_png[33:]
    cases = [PNG28, PNG20, BADCRC, PNG28 + b"after IEND", PNG28[:40], PNG28[:-4], b"", NOT_A_PNG, many, many[:-5]]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(cases)], "i int, c binary")
    df = df.withColumn("ok", png.header_readable(F.col("c")))
    got = {r["i"]: r["problem"] for r in png.with_chunk_walk(df, "c", "ok", "problem").collect()}
    for i, c in enumerate(cases):
        readable = df.filter(F.col("i") == i).first()["ok"]
        expected = png.chunk_problem(c) if readable else None
        assert got[i] == expected, (i, got[i], expected)
    assert got[8] is None and got[9] is not None
