"""Change-mask decoding and key-bit layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.masks import any_bit_set, decode_mask, mask_bit_width
from tidemark.operators.keychange import batch_relative_key_bits, fixed_key_bits


def _one(spark, expr_col, mask):
    df = spark.createDataFrame([(mask,)], "m string")
    return df.select(expr_col.alias("v")).first()["v"]


@pytest.mark.parametrize("mask,expected", [
    ("01", [1]), ("0440", [7, 11]), ("1FFF", list(range(1, 14))), ("0fff", list(range(1, 13))),
    ("", []), (None, None), ("N/A", None), (" 01", None), ("00", []),
    ("800000000000000000", [72]), ("010000000000000000", [65]),
])
def test_decode(spark, mask, expected):
    assert _one(spark, decode_mask("m"), mask) == expected


@pytest.mark.parametrize("mask,width", [
    ("0", 1), ("00", 1), ("01", 1), ("07", 3), ("3F", 6), ("FF", 8), ("0100", 9), ("1fff", 13),
    ("800000000000000000", 72),
])
def test_width(spark, mask, width):
    assert _one(spark, mask_bit_width(F.col("m")), mask) == width


def test_bits_beyond_64(spark):
    df = spark.createDataFrame([("010000000000000000",), ("800000000000000000",)], "m string")
    got = [r["k"] for r in df.select(any_bit_set("m", [64]).alias("k")).collect()]
    assert got == [True, False]


def test_invalid_masks_never_flag(spark):
    df = spark.createDataFrame([(None,), ("",), ("N/A",), ("0G",)], "m string")
    assert all(not r["k"] for r in df.select(any_bit_set("m", [0, 1, 2]).alias("k")).collect())


# (M, key ordinals, masks in the batch, N, fixed flagged, batch-relative flagged)
MASK_CASES = [
    (6, [1], ["01", "04", "3F"], 6, ["01", "3F"], ["01", "3F"]),
    (6, [1], ["01"], 1, ["01"], []),
    (6, [1], ["01", "04", "FF"], 8, ["01", "FF"], ["04", "FF"]),
    (6, [6], ["20", "3F"], 6, ["20", "3F"], []),
    (6, [1, 2], ["02", "04", "3F"], 6, ["02", "3F"], ["02", "3F"]),
    (12, [9], ["FF", "0100"], 8, ["0100"], []),
    (72, [65], ["010000000000000000", "800000000000000000"], 72,
     ["010000000000000000"], ["010000000000000000"]),
]


@pytest.mark.parametrize("m,ords,masks,n,fixed,relative", MASK_CASES)
def test_layouts(spark, m, ords, masks, n, fixed, relative):
    df = spark.createDataFrame([(x,) for x in masks], "m string")
    greatest = max(masks)
    assert _one(spark, mask_bit_width(F.col("m")), greatest) == n
    fbits = fixed_key_bits(ords)
    _, rbits = batch_relative_key_bits(ords, m, n)
    got_f = [r["m"] for r in df.where(any_bit_set("m", fbits)).collect()]
    got_r = [r["m"] for r in df.where(any_bit_set("m", rbits)).collect()]
    assert got_f == fixed
    assert got_r == relative


def test_batch_relative_without_width():
    assert batch_relative_key_bits([1, 2], 13, None) == (None, [])
