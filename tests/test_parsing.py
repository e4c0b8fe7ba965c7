"""The text parsing rules against a plain-Python statement of the same rules, on random text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bourse.functions.parsing import parse_date, parse_price, parse_volume


def py_price(t):
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_volume(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        return None
    v = int(t.split(".")[0])
    return v if -2 ** 63 <= v < 2 ** 63 else None


def py_date(t):
    m = t is not None and re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


number_text = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10 ** 20, 10 ** 20).map(str),
    st.integers(0, 10 ** 6).map(lambda i: f"{i}.0"),
    st.sampled_from(["", "abc", "nan", "NaN", "inf", "-Infinity", "1e999", ".5", "5.", "+3", "1,5", " 7", "0x1p3"]),
    st.text(alphabet="0123456789.-+eE", max_size=8),
)
date_text = st.one_of(
    st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: f"{d.year:04d}-{d.month}-{d.day}"),
    st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.isoformat()),
    st.sampled_from(["2016-02-30", "2017", "17-1-1", "2016-13-01", "2016-3-7", "", "2016/03/07"]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(number_text, date_text), min_size=1, max_size=30))
def test_parsing_rules(spark, values):
    df = spark.createDataFrame(values, "t string, d string")
    rows = df.select(parse_price("t").alias("p"), parse_volume("t").alias("v"), parse_date("d").alias("dd")).collect()
    for (t, d), r in zip(values, rows):
        want = py_price(t)
        assert (r.p is None and want is None) or r.p == want
        assert r.v == py_volume(t)
        assert r.dd == py_date(d)
