"""Streaming reports equal their batch twins, also across a stop and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bourse.plans import quality, sector_report, ticker_summary
from bourse.streaming import reports
from bourse.streaming.feed import quote_stream
from tests.compare import _norm, assert_same_rows


def _land_files(spark, quotes, folder, first_year, last_year):
    """Write the feed's rows received in [first_year, last_year] as one Parquet file per arrival year."""
    for year in range(first_year, last_year + 1):
        part = quotes.where(F.year("received_at") == year)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp_{year}")
        for name in os.listdir(f"{folder}/tmp_{year}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/tmp_{year}/{name}", f"{folder}/feed/{year}.parquet")


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", ["ticker_summary", "sector_report", "upsert", "daily_volume", "arrival_lag"])
def test_stream_survives_restart(spark, odd, scratch, name):
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    listings = spark.read.parquet(f"{odd}/listings.parquet")
    os.makedirs(f"{scratch}/feed")
    state = f"{scratch}/state"

    def run():
        feed = quote_stream(spark, f"{scratch}/feed", max_files_per_trigger=2)
        if name == "ticker_summary":
            return reports.ticker_summary_stream(spark, feed, state)
        if name == "sector_report":
            return reports.sector_report_stream(spark, feed, listings, state)
        if name == "upsert":
            return reports.quotes_upsert_stream(spark, feed, state)
        if name == "daily_volume":
            return reports.daily_volume_stream(spark, feed, state)
        return reports.arrival_lag_stream(spark, feed, state)

    _land_files(spark, quotes, scratch, 2005, 2010)
    run().count()
    _land_files(spark, quotes, scratch, 2011, 2018)
    got = run()
    if name == "ticker_summary":
        want = ticker_summary.ticker_summary(quotes, ordered=False)
    elif name == "sector_report":
        want = sector_report.sector_year_report(sector_report.ticker_year_stats(quotes, listings), ordered=False)
    elif name == "upsert":
        want = quality.dedup_quotes(quotes).drop("copies")
    else:
        want = None
    if want is not None:
        assert _rows(got.select(*want.columns)) == _rows(want)
    else:
        sql = reports.DAILY_VOLUME_STREAM_SQL if name == "daily_volume" else reports.ARRIVAL_LAG_STREAM_SQL
        assert_same_rows(got, odd, sql)


def test_compaction_keeps_the_table_and_later_updates(spark, odd, scratch):
    from bourse.streaming import changelog
    from bourse.streaming.reports import _run

    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    os.makedirs(f"{scratch}/feed")
    state = f"{scratch}/state"
    schema = "date date, ticker string, rows bigint"

    def run():
        feed = quote_stream(spark, f"{scratch}/feed", max_files_per_trigger=3)
        return _run(feed.groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("rows")), state)

    from pyspark.sql import types as T
    struct = T._parse_datatype_string(schema)
    _land_files(spark, quotes, scratch, 2005, 2009)
    table = run()
    before = _rows(changelog.latest_by_key(spark, table, struct, ["date", "ticker"]))
    upto = changelog.compact(spark, table, struct, ["date", "ticker"])
    assert upto is not None and changelog.compact(spark, table, struct, ["date", "ticker"]) == upto
    assert _rows(changelog.latest_by_key(spark, table, struct, ["date", "ticker"])) == before
    _land_files(spark, quotes, scratch, 2010, 2018)
    run()
    got = changelog.latest_by_key(spark, table, struct, ["date", "ticker"])
    want = quotes.groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("rows"))
    assert _rows(got) == _rows(want.select("date", "ticker", "rows"))


def test_continuous_start_processes_and_stops(spark, odd, scratch):
    from bourse.streaming import changelog
    from bourse.streaming.feed import start_continuous

    os.makedirs(f"{scratch}/feed")
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    _land_files(spark, quotes, scratch, 2005, 2006)
    feed = quote_stream(spark, f"{scratch}/feed")
    counts = feed.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    query = start_continuous(counts, changelog.epoch_writer(f"{scratch}/table"), f"{scratch}/cp", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("rows", T.LongType())])
    got = changelog.latest_by_key(spark, f"{scratch}/table", schema, ["date"])
    want = quotes.where(F.year("received_at").between(2005, 2006)).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    assert _rows(got) == _rows(want)
