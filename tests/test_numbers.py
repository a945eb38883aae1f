"""Number parsing and Python-style formatting expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gridpulse.functions.numbers import (
    decimal_number,
    leading_number,
    python_float_text,
    strict_number,
    with_python_float_repr,
)


def _eval(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


REPR_VALUES = [
    0.0, -0.0, 1.0, 60.0, 150.0, 49.68, 50.2, 50.05 - 50.0, 50.02 - 50.0, -0.029000000000003467,
    0.17099999999999937, 1e-4, 9.99e-5, 5e-05, 1e16, 9999999999999998.0, 1e20, 123456789.123,
    -1e-7, 0.1, 1.5e300, 2.5e-300, float("nan"), float("inf"), float("-inf"),
]


def test_python_float_repr_matches_python(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(REPR_VALUES)], "i int, x double")
    got = [r.text for r in with_python_float_repr(df, {"text": "x"}).orderBy("i").collect()]
    assert got == [repr(v) for v in REPR_VALUES]


def test_leading_number_examples(spark):
    values = ["-3,5", "1,5s", "12,0s", "abc", "  7e2x", None, "", "+4"]
    assert _eval(spark, values, leading_number) == [-3.5, 1.5, 12.0, 0.0, 700.0, None, 0.0, 4.0]


def test_decimal_number_whole_text_only(spark):
    values = ["49.990", " 50 ", "49,990", "1e3", "-0.5", "", "50.", "abc"]
    assert _eval(spark, values, decimal_number) == [49.99, 50.0, None, 1000.0, -0.5, None, None, None]


def test_strict_number_collector_rule(spark):
    values = ["49,99", "1e3", "+1", ".5", " 5", "", "-12.25", "7"]
    assert _eval(spark, values, strict_number) == [49.99, None, None, None, None, None, -12.25, 7.0]


@pytest.mark.parametrize(
    "text,expected",
    [("50.1", 50.1), (" 50 ", 50.0), ("nan", "nan"), ("-Infinity", -math.inf), ("inf", math.inf),
     ("49,9", None), ("", None), ("abc", None), ("5.", 5.0), (".5", 0.5), ("1E3", 1000.0)],
)
def test_python_float_text(spark, text, expected):
    got = _eval(spark, [text], python_float_text)[0]
    if expected == "nan":
        assert got is not None and math.isnan(got)
    else:
        assert got == expected
