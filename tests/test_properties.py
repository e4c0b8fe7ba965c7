"""Laws the reports obey: partitioning does not matter, coverage rules nest, repeats only add volume."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bourse.operators.reshape import union_tagged
from bourse.plans import pairs, sector_report, ticker_summary
from bourse.sources import files
from tests.compare import _norm


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=str)


def test_results_ignore_partitioning(spark, odd):
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    listings = spark.read.parquet(f"{odd}/listings.parquet")
    shuffled = quotes.repartition(7, "date")
    assert _rows(ticker_summary.ticker_summary(quotes)) == _rows(ticker_summary.ticker_summary(shuffled))
    a = sector_report.sector_year_report(sector_report.ticker_year_stats(quotes, listings))
    b = sector_report.sector_year_report(sector_report.ticker_year_stats(shuffled, listings))
    assert _rows(a) == _rows(b)
    assert _rows(pairs.similar_pairs(pairs.monthly_change(quotes))) == \
        _rows(pairs.similar_pairs(pairs.monthly_change(shuffled)))


def test_full_year_pairs_are_same_month_pairs(spark, sf001):
    quotes = spark.read.parquet(f"{sf001}/quotes.parquet")
    for year in (2001, 2010, 2017):
        monthly = pairs.monthly_change(quotes, year)
        full = {(r.ticker_1, r.ticker_2) for r in pairs.similar_pairs(monthly, 2.0).collect()}
        same = {(r.ticker_1, r.ticker_2) for r in pairs.similar_pairs(monthly, 2.0, coverage="same_months").collect()}
        assert full <= same


def test_doubling_rows_doubles_volume_only(spark, odd):
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    listings = spark.read.parquet(f"{odd}/listings.parquet")
    once = {(r.sector, r.year, r.ticker): r for r in sector_report.ticker_year_stats(quotes, listings).collect()}
    twice = {(r.sector, r.year, r.ticker): r
             for r in sector_report.ticker_year_stats(quotes.unionByName(quotes), listings).collect()}
    assert set(once) == set(twice)
    for k, r in once.items():
        t = twice[k]
        assert t.total_volume == 2 * r.total_volume
        assert (t.first_close, t.last_close, t.first_date, t.last_date) == \
               (r.first_close, r.last_close, r.first_date, r.last_date)
    assert _rows(ticker_summary.ticker_summary(quotes)) == \
        _rows(ticker_summary.ticker_summary(quotes.unionByName(quotes)))


def test_union_tagged_keeps_rows_and_names(spark):
    # Two made-up timing tables of the same shape.
    a = spark.createDataFrame([(1, 0.5)], "job int, minutes double")
    b = spark.createDataFrame([(1, 0.7), (2, 0.9)], "job int, minutes double")
    out = union_tagged({"spark": a, "hive": b}, "tech")
    assert sorted(map(tuple, out.collect())) == [(1, 0.5, "spark"), (1, 0.7, "hive"), (2, 0.9, "hive")]


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=60, deadline=None)
@given(st.lists(finite, min_size=1, max_size=20))
def test_plain_double_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r.t for r in df.select(files.plain_double_text(F.col("x")).alias("t")).collect()]
    for v, t in zip(values, texts):
        assert "E" not in t and "." in t
        assert float(t) == v and math.copysign(1, float(t)) == math.copysign(1, v)
