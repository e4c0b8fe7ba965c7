"""Data quality of the price feed: one clean row per key, per-ticker checks, orphans, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.dates import utc_date
from bourse.sources.tables import QUOTE_COLUMNS

# Version preference among rows of one (ticker, date): latest arrival, then the
# greatest close, open, high, low, adjusted close and volume.  Struct ordering
# puts NULL lowest and NaN above every number.
VERSION_ORDER = ("received_at", "close", "open", "high", "low", "adj_close", "volume")


def latest_version(df: DataFrame, keys=("ticker", "date"), with_copies: bool = True) -> DataFrame:
    """One row per key: the preferred version by :data:`VERSION_ORDER`, fields as stored.

    One aggregation with map-side partial aggregation, so a key delivered a
    great many times is reduced before the shuffle.
    """
    keys = list(keys)
    best = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_v")
    aggs = [best] + ([F.count(F.lit(1)).alias("copies")] if with_copies else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in QUOTE_COLUMNS]
    return out.select(*cols, *(["copies"] if with_copies else []))


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """One clean row per (ticker, date) with the number of rows it replaces."""
    out = latest_version(quotes)
    return out.withColumn("copies", F.col("copies").cast("bigint"))


def _missing(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def quote_validation(quotes: DataFrame) -> DataFrame:
    """Per ticker: row count and counts of missing or bad prices, swapped ranges, copies, repeated dates.

    Three chained partial aggregations (exact row, then ticker and date, then
    ticker), so copies and repeated dates are counted without sorting any
    ticker's history in one task.
    """
    usable_range = ~_missing("low") & ~_missing("high")
    flags = {
        "missing_close": _missing("close"),
        "zero_close": F.col("close") == 0,
        "missing_volume": F.col("volume").isNull(),
        "low_above_high": usable_range & (F.col("low") > F.col("high")),
        "bad_rows": (_missing("close") | (F.col("close") == 0) | F.col("volume").isNull()
                     | _missing("low") | _missing("high") | (usable_range & (F.col("low") > F.col("high")))),
    }
    per_row = quotes.groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_row = per_row.select("ticker", "date", "_n",
                             *[F.when(v, F.col("_n")).otherwise(0).alias(k) for k, v in flags.items()])
    per_date = per_row.groupBy("ticker", "date").agg(
        F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("exact_copies"),
        *[F.sum(k).alias(k) for k in flags])
    per_ticker = per_date.groupBy("ticker").agg(
        F.sum("_n").alias("rows"), *[F.sum(k).alias(k) for k in flags],
        F.sum("exact_copies").alias("exact_copies"), F.sum(F.col("_n") - 1).alias("repeated_dates"))
    order = ["rows", "missing_close", "zero_close", "missing_volume", "low_above_high", "exact_copies",
             "repeated_dates", "bad_rows"]
    return per_ticker.select("ticker", *[F.col(c).cast("bigint").alias(c) for c in order])


def orphan_tickers(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers quoted but not listed ('unlisted') and listed but not quoted ('unquoted')."""
    quoted = quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("quote_rows"))
    listed = listings.select("ticker").distinct().withColumn("_listed", F.lit(True))
    both = quoted.join(listed, "ticker", "full_outer")
    side = F.when(F.col("_listed").isNull(), F.lit("unlisted")).when(F.col("quote_rows").isNull(), F.lit("unquoted"))
    return (both.where(F.col("_listed").isNull() | F.col("quote_rows").isNull())
            .select("ticker", side.alias("side"), F.coalesce("quote_rows", F.lit(0)).cast("bigint").alias("quote_rows")))


def late_quotes(quotes: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per (ticker, year): rows, rows arriving more than ``late_after_days`` late, longest delay."""
    delay = F.datediff(utc_date("received_at"), F.col("date"))
    rows = quotes.select("ticker", F.year("date").alias("year"), delay.alias("_d"))
    return rows.groupBy("ticker", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("_d") > late_after_days).cast("bigint").alias("late_rows"),
        F.max("_d").cast("int").alias("max_delay_days"))


# Reference SQL (DuckDB dialect), written with window ranking and separate
# per-key subqueries rather than chained aggregates.
DEDUP_QUOTES_SQL = """
SELECT ticker, open, close, adj_close, low, high, volume, date, received_at, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY ticker, date) AS copies,
         row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, close DESC NULLS LAST,
           open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
           volume DESC NULLS LAST) AS rn
  FROM quotes) WHERE rn = 1
"""

QUOTE_VALIDATION_SQL = """
WITH f AS (
  SELECT ticker,
    CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END AS missing_close,
    CASE WHEN close = 0 THEN 1 ELSE 0 END AS zero_close,
    CASE WHEN volume IS NULL THEN 1 ELSE 0 END AS missing_volume,
    CASE WHEN low IS NOT NULL AND NOT isnan(low) AND high IS NOT NULL AND NOT isnan(high) AND low > high
         THEN 1 ELSE 0 END AS low_above_high,
    CASE WHEN close IS NULL OR isnan(close) OR close = 0 OR volume IS NULL OR low IS NULL OR isnan(low)
           OR high IS NULL OR isnan(high) OR low > high THEN 1 ELSE 0 END AS bad_rows
  FROM quotes),
t AS (SELECT ticker, count(*) AS rows, sum(missing_close) AS missing_close, sum(zero_close) AS zero_close,
             sum(missing_volume) AS missing_volume, sum(low_above_high) AS low_above_high,
             sum(bad_rows) AS bad_rows FROM f GROUP BY ticker),
c AS (SELECT ticker, sum(n - 1) AS exact_copies FROM (
        SELECT ticker, count(*) AS n FROM quotes
        GROUP BY ticker, open, close, adj_close, low, high, volume, date, received_at) GROUP BY ticker),
d AS (SELECT ticker, sum(n - 1) AS repeated_dates FROM (
        SELECT ticker, count(*) AS n FROM quotes GROUP BY ticker, date) GROUP BY ticker)
SELECT ticker, CAST(rows AS BIGINT) AS rows, CAST(missing_close AS BIGINT) AS missing_close,
       CAST(zero_close AS BIGINT) AS zero_close, CAST(missing_volume AS BIGINT) AS missing_volume,
       CAST(low_above_high AS BIGINT) AS low_above_high, CAST(exact_copies AS BIGINT) AS exact_copies,
       CAST(repeated_dates AS BIGINT) AS repeated_dates, CAST(bad_rows AS BIGINT) AS bad_rows
FROM t JOIN c USING (ticker) JOIN d USING (ticker)
"""

ORPHAN_TICKERS_SQL = """
SELECT ticker, 'unlisted' AS side, CAST(count(*) AS BIGINT) AS quote_rows FROM quotes
WHERE ticker NOT IN (SELECT ticker FROM listings) GROUP BY ticker
UNION ALL
SELECT DISTINCT ticker, 'unquoted' AS side, CAST(0 AS BIGINT) AS quote_rows FROM listings
WHERE ticker NOT IN (SELECT ticker FROM quotes)
"""

LATE_QUOTES_SQL = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - date > 3) AS BIGINT) AS late_rows,
       CAST(max(CAST(timezone('UTC', received_at) AS DATE) - date) AS INTEGER) AS max_delay_days
FROM quotes GROUP BY ticker, year(date)
"""
