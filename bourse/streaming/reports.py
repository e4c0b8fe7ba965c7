"""Streaming reports: per-key state in the stream, the report assembled from the result log.

Every stream keeps its aggregate state in Spark's state store, emits updated
keys each micro-batch (update mode, so late rows of any age still update their
key and none is dropped) and appends them to a changelog.  The final tables
equal the batch reports over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions.columns import pct_change, usable, year_range
from bourse.functions.dates import utc_date
from bourse.operators.first_last import first_last_aggs
from bourse.operators.joins import lookup_join
from bourse.plans import sector_report
from bourse.plans.quality import VERSION_ORDER
from bourse.sources.tables import QUOTE_COLUMNS, QUOTES_SCHEMA
from bourse.streaming.changelog import epoch_writer, latest_by_key
from bourse.streaming.feed import run_available

_PAIR = T.StructType([T.StructField("d", T.DateType()), T.StructField("v", T.DoubleType())])


def _run(stream: DataFrame, state_dir: str) -> str:
    """Run the stream over everything that has arrived; returns the result table's folder."""
    table = f"{state_dir}/table"
    run_available(stream, epoch_writer(table), f"{state_dir}/checkpoint")
    return table


def ticker_summary_stream(spark: SparkSession, quotes: DataFrame, state_dir: str) -> DataFrame:
    """Job 1 kept current over the feed: per-ticker first/last (date, close), least low, greatest high."""
    rows = quotes.where(usable("ticker", "date", "close", "low", "high", doubles=("close", "low", "high")))
    state = rows.groupBy("ticker").agg(*first_last_aggs("date", "close"),
                                       F.min("low").alias("min_price"), F.max("high").alias("max_price"))
    log = _run(state, state_dir)
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("_first", _PAIR),
                           T.StructField("_last", _PAIR), T.StructField("min_price", T.DoubleType()),
                           T.StructField("max_price", T.DoubleType())])
    cur = latest_by_key(spark, log, schema, ["ticker"])
    return cur.select("ticker", F.col("_first.d").alias("first_date"), F.col("_last.d").alias("last_date"),
                      pct_change(F.col("_first.v"), F.col("_last.v")).alias("pct_change"),
                      "min_price", "max_price")


def sector_report_stream(spark: SparkSession, quotes: DataFrame, listings: DataFrame, state_dir: str,
                         start_year: int = sector_report.START_YEAR,
                         end_year: int = sector_report.END_YEAR) -> DataFrame:
    """Job 2 kept current: per (ticker, year) state in the stream, sectors joined from the fixed lookup."""
    rows = quotes.where(year_range("date", start_year, end_year)
                        & usable("ticker", "date", "close", "volume", doubles=("close",)))
    state = rows.groupBy("ticker", F.year("date").alias("year")).agg(
        *first_last_aggs("date", "close"), F.sum("volume").alias("total_volume"))
    log = _run(state, state_dir)
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("year", T.IntegerType()),
                           T.StructField("_first", _PAIR), T.StructField("_last", _PAIR),
                           T.StructField("total_volume", T.LongType())])
    cur = latest_by_key(spark, log, schema, ["ticker", "year"])
    stats = lookup_join(cur, sector_report.sector_lookup(listings), "ticker").select(
        "sector", "year", "ticker", F.col("_first.d").alias("first_date"), F.col("_last.d").alias("last_date"),
        F.col("_first.v").alias("first_close"), F.col("_last.v").alias("last_close"),
        pct_change(F.col("_first.v"), F.col("_last.v")).alias("pct_change"), "total_volume")
    return sector_report.sector_year_report(stats, ordered=False)


def quotes_upsert_stream(spark: SparkSession, quotes: DataFrame, state_dir: str) -> DataFrame:
    """Upsert the feed into a table keyed by (ticker, date); the preferred version always wins.

    The stream keeps the best version per key seen so far; a row never replaces
    one with a later arrival time, whatever order the rows arrive in.
    """
    best = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_v")
    state = quotes.groupBy("ticker", "date").agg(best)
    log = _run(state, state_dir)
    vschema = T.StructType([QUOTES_SCHEMA[c] for c in VERSION_ORDER])
    schema = T.StructType([QUOTES_SCHEMA["ticker"], QUOTES_SCHEMA["date"], T.StructField("_v", vschema)])
    cur = latest_by_key(spark, log, schema, ["ticker", "date"])
    return cur.select(*[F.col(c) if c in ("ticker", "date") else F.col(f"_v.{c}").alias(c) for c in QUOTE_COLUMNS])


def daily_volume_stream(spark: SparkSession, quotes: DataFrame, state_dir: str) -> DataFrame:
    """Per trading date: rows, distinct tickers and traded volume, kept current over the feed.

    The stream keeps (date, ticker) state so that distinct tickers are exact;
    the per-date totals are summed from it.
    """
    state = quotes.groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.sum("volume").alias("volume"))
    log = _run(state, state_dir)
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType()),
                           T.StructField("rows", T.LongType()), T.StructField("volume", T.LongType())])
    cur = latest_by_key(spark, log, schema, ["date", "ticker"])
    return cur.groupBy("date").agg(F.sum("rows").cast("bigint").alias("quote_rows"),
                                   F.count(F.lit(1)).cast("bigint").alias("ticker_count"),
                                   F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"))


def arrival_lag_stream(spark: SparkSession, quotes: DataFrame, state_dir: str,
                       late_after_days: int = 3) -> DataFrame:
    """Per UTC arrival day: rows, rows more than ``late_after_days`` late, oldest trading date."""
    day = utc_date("received_at")
    rows = quotes.select(day.alias("arrival_day"), "date")
    state = rows.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.datediff("arrival_day", "date") > late_after_days).alias("late_rows"),
        F.min("date").alias("oldest_date"))
    log = _run(state, state_dir)
    schema = T.StructType([T.StructField("arrival_day", T.DateType()), T.StructField("rows", T.LongType()),
                           T.StructField("late_rows", T.LongType()), T.StructField("oldest_date", T.DateType())])
    return latest_by_key(spark, log, schema, ["arrival_day"])


# Reference SQL (DuckDB dialect) for the final tables of the feeds without a batch twin.
QUOTES_UPSERT_STREAM_SQL = """
SELECT ticker, open, close, adj_close, low, high, volume, date, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, close DESC NULLS LAST,
           open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
           volume DESC NULLS LAST) AS rn
  FROM quotes) WHERE rn = 1
"""

DAILY_VOLUME_STREAM_SQL = """
SELECT date, CAST(count(*) AS BIGINT) AS quote_rows, CAST(count(DISTINCT ticker) AS BIGINT) AS ticker_count,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
FROM quotes GROUP BY date
"""

ARRIVAL_LAG_STREAM_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - date > 3) AS BIGINT) AS late_rows,
       min(date) AS oldest_date
FROM quotes GROUP BY CAST(timezone('UTC', received_at) AS DATE)
"""
