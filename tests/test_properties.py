"""Property checks against plain-Python definitions."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from gridpulse.functions.numbers import python_float_text

NUMERIC_TEXT = st.text(alphabet="0123456789.eE+- \tnaifNAIFty", min_size=0, max_size=12)


def _py_float(s: str):
    try:
        return float(s)
    except ValueError:
        return None


@settings(max_examples=1, deadline=None)
@given(st.lists(NUMERIC_TEXT, min_size=400, max_size=400))
def test_python_float_text_matches_float(spark, texts):
    texts = texts + ["1.", ".5", "+.5e-3", "iNf", "-Infinity", "nan", " 7 ", "1e", "e1", "+-1", "1_0", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", python_float_text(df.s).alias("v")).collect()}
    for i, t in enumerate(texts):
        want = _py_float(t) if "_" not in t else None
        g = got[i]
        if want is None:
            assert g is None, t
        elif math.isnan(want):
            assert g is not None and math.isnan(g), t
        else:
            assert g == want, t


def _sequential(times, wait):
    out, last = [], None
    for i, t in enumerate(times):
        if last is None or t - last >= wait:
            out.append(i)
            last = t
    return out


GAPS = st.lists(st.sampled_from([0, 1, 2, 5, 30, 59, 60, 61, 99, 100, 119, 120, 121, 240, 500, 5000]), min_size=1, max_size=300)
