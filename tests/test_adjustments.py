"""Price versions, adjusted closes, gaps and market betas: reference SQL and the laws they must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse import queries as Q
from bourse.plans import adjustments, quality
from bourse.sources.tables import read_quotes
from tests.compare import assert_same_rows

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("price_versions_job", adjustments.PRICE_VERSIONS_SQL), ("adjusted_history_job", adjustments.ADJUSTED_HISTORY_SQL),
    ])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert assert_same_rows(getattr(Q, name)(spark, root), root, sql) > 0


@pytest.mark.parametrize("instant", [dt.datetime(2004, 1, 1, tzinfo=UTC), dt.datetime(2012, 5, 6, 20, tzinfo=UTC), dt.datetime(2030, 1, 1, tzinfo=UTC)])
def test_prices_at_an_instant_are_the_latest_received_by_then(spark, odd, instant):
    quotes = read_quotes(spark, odd)
    columns = ["ticker", "date", "open", "close", "adj_close", "low", "high", "volume"]
    then = quality.dedup_quotes(quotes.where(F.col("received_at") <= F.lit(instant))).select(columns)
    got = adjustments.prices_at(adjustments.price_versions(quotes), instant).select(columns)
    assert got.exceptAll(then).isEmpty() and then.exceptAll(got).isEmpty()


def test_factors_of_later_actions_and_reasons_of_unusable_ones(spark, scratch):
    # Made-up prices on five days, a split, dividends and announcements that cannot be used.
    days = [dt.date(2016, 1, d) for d in range(1, 6)]
    arrived = dt.datetime(2016, 2, 1)
    quotes = spark.createDataFrame([("A", 0.0, 10.0, 9.0, 0.0, 0.0, 5, d, arrived) for d in days],
                                   "ticker string, open double, close double, adj_close double, low double, high double, volume long, date date, received_at timestamp")
    actions = spark.createDataFrame([
        (1, "A", days[2], "split", 4.0), (2, "A", days[2], "split", 2.0), (3, "A", days[4], "dividend", 1.0), (4, "A", days[3], "dividend", 10.0),
        (5, "A", days[3], "merger", 1.0), (6, "A", days[1], "split", None), (7, "A", days[0], "dividend", 1.0), (8, "B", days[0], "split", -1.0)],
        "action_id long, ticker string, ex_date date, kind string, value double")
    got = adjustments.adjusted_history_job(quotes, actions, "adjusted_made_up", f"{scratch}/unusable").orderBy("date").collect()
    assert [r.adjusted_close for r in got] == pytest.approx([4.5, 4.5, 9.0, 9.0, 10.0])
    unusable = {r.action_id: r.reason.split()[0] for r in spark.read.parquet(f"{scratch}/unusable").collect()}
    assert unusable == {4: "dividend", 5: "unknown", 6: "value", 7: "dividend", 8: "value"}
