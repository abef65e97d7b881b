"""Column expressions: null tokens, white space, timestamps and rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sourcelens.functions import (
    READER_NULL_TOKENS,
    WHITESPACE,
    bound_timestamp,
    clean_text_value,
    half_even_ratio,
    parse_iso_timestamp,
)


def test_whitespace_set_is_python_isspace():
    assert all(ch.isspace() for ch in WHITESPACE)
    assert " " in WHITESPACE and "　" in WHITESPACE and "\t" in WHITESPACE
    assert "​" not in WHITESPACE


def test_clean_text_three_passes(spark):
    values = ["NA", " NA ", "None", " None ", "nan", "\tx ", "", "  ", "N/A", "null", "a  b", None, "#N/A N/A"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_text_value("v")).collect()]
    assert got == [None, "NA", None, None, None, "x", None, None, None, None, "a  b", None, None]
    assert len(READER_NULL_TOKENS) == 19


def test_parse_iso_timestamp(spark):
    cases = {
        "2024-01-01 10:00:00": dt.datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00.123456": dt.datetime(2024, 1, 1, 10, 0, 0, 123456),
        "2024-02-29 00:00:00": dt.datetime(2024, 2, 29),
        "2023-02-29 00:00:00": None,
        "2024-13-45 25:00:00": None,
        "15/03/2024 10:00": None,
        "2024-01-01": None,
        "0000-01-01 00:00:00": None,
        "2024-01-01 10:00:00+02:00": None,
        "2024.01.01 10:00:00": None,
        "not a date": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = dict(df.select("v", parse_iso_timestamp("v")).collect())
    assert got == cases


def test_bounds_keep_both_edges(spark):
    values = ["1999-12-31 23:59:59", "2000-01-01 00:00:00", "2100-01-01 00:00:00", "2100-01-01 00:00:01"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(bound_timestamp(parse_iso_timestamp("v"))).collect()]
    assert got == [None, dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1), None]


def test_half_even_rounding(spark):
    # published rate and share vectors of a real run, plus the two halfway cases
    cases = [
        (1, 16, 0.062), (203, 400, 0.507), (1575, 2001, 0.787), (64, 403, 0.159), (22, 245, 0.09),
        (9, 12, 0.75), (0, 2, 0.0), (1803, 2001, 0.901), (168, 403, 0.417), (89, 245, 0.363),
        (11, 12, 0.917), (10, 75, 0.133), (65, 75, 0.867), (86, 762, 0.113), (676, 762, 0.887),
        (9, 117, 0.077), (108, 117, 0.923), (706, 6341, 0.111), (52, 6341, 0.008), (5583, 6341, 0.88),
        (3, 0, None),
    ]
    df = spark.createDataFrame([(k, n) for k, n, _ in cases], "k long, n long")
    got = [r[0] for r in df.select(half_even_ratio("k", "n")).collect()]
    assert got == [want for _, _, want in cases]


def test_rounding_matches_numpy_rint_on_a_grid(spark):
    import numpy as np

    pairs = [(k, n) for n in range(1, 120) for k in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = [r[0] for r in df.select(half_even_ratio("k", "n")).collect()]
    want = [float(np.rint(k / n * 1000) / 1000) for k, n in pairs]
    assert got == want


def test_strip_is_not_plain_trim(spark):
    df = spark.createDataFrame([("\t x \n",)], "v string")
    assert df.select(clean_text_value("v"), F.trim("v")).first() == ("x", "\t x \n")
