"""The momentum backtest against reference SQL and made-up prices, and pairs of companies."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from bourse.plans import pairs


def made_up_months(spark, series: dict):
    """One made-up quote a month per ticker, from January 2015."""
    rows = [(t, dt.date(2015 + i // 12, 1 + i % 12, 5), c, dt.datetime(2018, 1, 1))
            for t, closes in series.items() for i, c in enumerate(closes) if c is not None]
    return spark.createDataFrame(rows, "ticker string, date date, close double, received_at timestamp")


def test_tickers_of_one_company_count_together(spark):
    months = [(t, dt.date(2017, m, d), c) for m in range(1, 13) for t, d, c in
              [("A", 2, 100.0), ("A", 20, 110.0), ("B", 2, 300.0), ("B", 20, 310.0), ("C", 2, 10.0), ("C", 20, 10.5), ("D", 2, 1.0), ("D", 20, 1.05)]]
    quotes = spark.createDataFrame(months + months[:5], "ticker string, date date, close double")
    listings = spark.createDataFrame([("A", "Two, \"Inc\""), ("B", "Two, \"Inc\""), ("B", "Two, \"Inc\""), ("C", "One"), ("X", "None")], "ticker string, name string")
    (pair,) = pairs.similar_companies(pairs.company_monthly_change(quotes, listings)).collect()
    assert (pair.company_1, pair.company_2) == ("One", "Two, \"Inc\"")
    assert all(m.pct_1 == pytest.approx(5) and m.pct_2 == pytest.approx(5) for m in pair.months) and len(pair.months) == 12
