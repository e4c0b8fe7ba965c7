"""Reports over whole histories: reference SQL, plain loops over small made-up prices, and their laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bourse import queries as Q
from bourse.plans import pairs
from tests.compare import assert_same_rows

START = dt.date(2015, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    
    ("nearest_tickers", pairs.NEAREST_TICKERS_SQL)])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert assert_same_rows(getattr(Q, name)(spark, root), root, sql) > 0


def made_up_quotes(spark, closes: dict):
    """One made-up quote per ticker and day, received that evening."""
    rows = [(t, START + dt.timedelta(days=i), c, dt.datetime(2015, 1, 1, 20) + dt.timedelta(days=i))
            for t, series in closes.items() for i, c in enumerate(series)]
    return spark.createDataFrame(rows, "ticker string, date date, close double, received_at timestamp")


def plain_trend_changes(series, short, long):
    rows, before, used = [], None, []
    for i, close in enumerate(series):
        if close is None or not 0 < close < float("inf"):
            continue
        used.append(close)
        if len(used) < long:
            continue
        a, b = sum(used[-short:]) / short, sum(used[-long:]) / long
        if abs(a - b) <= 1e-9 * b:
            continue
        direction = "up" if a > b else "down"
        if before not in (None, direction):
            rows.append((START + dt.timedelta(days=i), direction))
        before = direction
    return rows
