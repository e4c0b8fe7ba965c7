"""Deliveries against stored tables: reference SQL, and what must hold when a delivery repeats, fails or comes late."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from bourse import queries as Q
from bourse.plans import deliveries
from bourse.sources import catalog
from bourse.sources.tables import read_listing_lines, read_listings, read_quotes
from tests.compare import assert_same_rows

LISTING = "ticker string, exchange string, name string, sector string, industry string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("listing_refresh_job", deliveries.LISTING_REFRESH_SQL), ("price_reconciliation_job", deliveries.PRICE_RECONCILIATION_SQL),
    ("report_restatement_job", deliveries.REPORT_RESTATEMENT_SQL)])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert assert_same_rows(getattr(Q, name)(spark, root), root, sql) > 0


def test_listing_changes_name_the_columns_that_differ(spark):
    stored = spark.createDataFrame([("SAME", "NYSE", "Same", None, "N/A"), ("NA", "NYSE", "N/A", "Tech", "Chips"), ("GONE", "X", "Y", "Z", "W")], LISTING)
    new = spark.createDataFrame([("SAME", "NYSE", "Same", "N/A", ""), ("NA", "nyse", None, "Tech ", "Chips"), ("FRESH", None, None, None, None)], LISTING)
    got = {r.ticker: (r.status, r.changed_columns) for r in deliveries.listing_changes(stored, new).collect()}
    assert got == {"SAME": ("unchanged", []), "NA": ("changed", ["exchange", "name", "sector"]), "GONE": ("removed", []), "FRESH": ("added", [])}


def test_refresh_replaces_the_table_and_a_second_one_changes_nothing(spark, sf001, scratch):
    lines = read_listing_lines(spark, sf001)
    catalog.save_table(read_listings(spark, sf001).limit(20), "refreshed_listings")
    first = deliveries.listing_refresh_job(spark, "refreshed_listings", lines, f"{scratch}/1")
    assert first.where("status = 'added'").count() > 0
    stored = {tuple(r) for r in spark.table("refreshed_listings").collect()}
    assert stored == {tuple(r) for r in deliveries.delivered_listings(lines).collect()}
    again = deliveries.listing_refresh_job(spark, "refreshed_listings", lines, f"{scratch}/2")
    assert {r.status for r in again.collect()} == {"unchanged"} and again.count() == len(stored)


def test_failed_refresh_leaves_the_old_rows(spark, sf001, scratch):
    listings = read_listings(spark, sf001).limit(5)
    catalog.save_table(listings, "kept_listings")
    before = {tuple(r) for r in spark.table("kept_listings").collect()}
    broken = listings.withColumn("name", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        catalog.replace_rows(spark, "kept_listings", broken, f"{scratch}/broken")
    assert {tuple(r) for r in spark.table("kept_listings").collect()} == before


def test_closes_are_compared_by_date_across_repeats(spark):
    days = [dt.date(2016, 1, d) for d in range(1, 6)]
    rows = [("A", days[0], 1.0, "table"), ("A", days[0], 2.0, "table"), ("A", days[0], 2.0, "export"),  # one close in common
            ("A", days[1], 1.0, "table"), ("A", days[1], 3.0, "export"), ("A", days[2], 1.0, "table"), ("A", days[2], 4.0, "export"),
            ("A", days[3], None, "table"), ("A", days[3], 1.0, "export"), ("", days[0], 1.0, "table"), (None, days[0], 1.0, "table"),
            ("NA", days[0], float("nan"), "table"), ("NA", None, 1.0, "export"), ("NA", days[4], 1.0, "table")]
    history = spark.createDataFrame(rows + rows[:4], "ticker string, date date, close double, source string")
    got = sorted(map(tuple, deliveries.price_differences(history).collect()))
    assert got == [("A", 3, 4, 3, 2, days[1]), ("NA", 1, 0, 0, 0, None)]


def test_more_prices_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "TASK_ROWS", 100)
    # Made-up rows: 50 tickers on 20 days, the same in both sources.
    history = spark.range(2000).select(
        F.concat(F.lit("T"), F.col("id") % 50).alias("ticker"), F.date_add(F.lit("2016-01-01").cast("date"), (F.col("id") / 50 % 20).cast("int")).alias("date"),
        F.lit(1.0).alias("close"), F.when(F.col("id") < 1000, "table").otherwise("export").alias("source"))
    report = deliveries.price_differences(history)
    plan = report._jdf.queryExecution().executedPlan().toString()
    # Rows are dealt out once, by ticker and date, and then once more by ticker when there is one row a day.
    assert re.findall(r"hashpartitioning\(ticker#\d+, date#\d+, (\d+)\)", plan) == ["21"] and plan.count("Exchange hashpartitioning") == 2
    assert {tuple(r)[1:] for r in report.collect()} == {(20, 20, 20, 0, None)} and report.count() == 50


def test_sources_are_read_once_and_stored_whole(spark, sf001):
    quotes, lines = read_quotes(spark, sf001), spark.read.parquet(f"{sf001}/price_lines.parquet")
    report = deliveries.price_reconciliation_job(quotes, lines, "reconciled_prices")
    assert "quotes.parquet" not in report._jdf.queryExecution().executedPlan().toString()
    stored = spark.table("reconciled_prices")
    assert stored.columns == ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date", "source"]
    assert stored.where("source = 'table'").count() == quotes.count()


def test_restatement_scans_prices_once_and_a_late_cutoff_changes_nothing(spark, sf001):
    quotes, listings = read_quotes(spark, sf001), read_listings(spark, sf001)
    report = deliveries.report_restatement(quotes, listings)
    assert report._jdf.queryExecution().executedPlan().toString().count("quotes.parquet]") == 1
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert deliveries.report_restatement(quotes, listings, late).count() == 0
    early = dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)
    first = deliveries.report_restatement(quotes, listings, early)
    assert first.count() == Q.sector_year_report(spark, sf001).count() and first.where("old_top_volume IS NOT NULL").count() == 0
