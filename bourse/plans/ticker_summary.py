"""Job 1: per-ticker price summary, at whole-history and yearly grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import pct_change, usable
from bourse.operators.first_last import boundary_rows, first_last_aggs, first_last_columns

SUMMARY_COLUMNS = ["ticker", "first_date", "last_date", "pct_change", "min_price", "max_price"]


def summary_rows(prices: DataFrame) -> DataFrame:
    """Rows the summary uses: ticker, date, close, low and high usable."""
    return prices.where(usable("ticker", "date", "close", "low", "high",
                               doubles=("close", "low", "high")))


def _summarize(rows: DataFrame, keys: list) -> DataFrame:
    agg = rows.groupBy(*keys).agg(*first_last_aggs("date", "close"),
                                  F.min("low").alias("min_price"), F.max("high").alias("max_price"))
    return agg.select(*keys, *first_last_columns(first_value="first_close", last_value="last_close"),
                      "min_price", "max_price")


def ticker_summary(prices: DataFrame, ordered: bool = True) -> DataFrame:
    """Per ticker: first and last date, close change between them, lowest low, highest high.

    ``first`` is the smallest close on the earliest date and ``last`` the largest
    close on the latest date; the change is NULL when ``first`` is 0 and 0 for a
    single row.  Lows and highs are taken as stored.  Ordered by last date
    descending, then ticker.
    """
    s = _summarize(summary_rows(prices), ["ticker"])
    out = s.select("ticker", "first_date", "last_date",
                   pct_change("first_close", "last_close").alias("pct_change"), "min_price", "max_price")
    return out.orderBy(F.desc("last_date"), "ticker") if ordered else out


def ticker_year_summary(prices: DataFrame) -> DataFrame:
    """The ticker summary per (ticker, calendar year) over the whole history."""
    rows = summary_rows(prices).withColumn("year", F.year("date"))
    s = _summarize(rows, ["ticker", "year"])
    return s.select("ticker", "year", "first_date", "last_date",
                    pct_change("first_close", "last_close").alias("pct_change"), "min_price", "max_price")


def boundary_quotes(quotes: DataFrame) -> DataFrame:
    """Every usable row on its ticker's first or last date, tagged ``side``.

    A ticker with a single date gives each of its rows twice, once per side;
    exact copies each appear.
    """
    rows = quotes.where(usable("ticker", "date", "close", doubles=("close",)))
    return boundary_rows(rows, ["ticker"], "date")


# Reference SQL (DuckDB dialect) stating the summaries by joining the per-ticker
# date bounds back to the rows, a different formulation from the aggregate above.
_SUMMARY_ROWS_SQL = """
    SELECT * FROM quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL
      AND close IS NOT NULL AND NOT isnan(close)
      AND low IS NOT NULL AND NOT isnan(low) AND high IS NOT NULL AND NOT isnan(high)"""

TICKER_SUMMARY_SQL = f"""
WITH r AS ({_SUMMARY_ROWS_SQL}),
b AS (SELECT ticker, min(date) AS fd, max(date) AS ld, min(low) AS mn, max(high) AS mx FROM r GROUP BY ticker),
f AS (SELECT r.ticker, min(close) AS fc FROM r JOIN b ON r.ticker = b.ticker AND r.date = b.fd GROUP BY r.ticker),
l AS (SELECT r.ticker, max(close) AS lc FROM r JOIN b ON r.ticker = b.ticker AND r.date = b.ld GROUP BY r.ticker)
SELECT b.ticker, fd AS first_date, ld AS last_date, (lc - fc) / NULLIF(fc, 0) * 100 AS pct_change,
       mn AS min_price, mx AS max_price
FROM b JOIN f USING (ticker) JOIN l USING (ticker)
ORDER BY last_date DESC, ticker
"""

TICKER_YEAR_SUMMARY_SQL = f"""
WITH r AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM ({_SUMMARY_ROWS_SQL})),
b AS (SELECT ticker, year, min(date) AS fd, max(date) AS ld, min(low) AS mn, max(high) AS mx
      FROM r GROUP BY ticker, year),
f AS (SELECT r.ticker, r.year, min(close) AS fc FROM r JOIN b
      ON r.ticker = b.ticker AND r.year = b.year AND r.date = b.fd GROUP BY r.ticker, r.year),
l AS (SELECT r.ticker, r.year, max(close) AS lc FROM r JOIN b
      ON r.ticker = b.ticker AND r.year = b.year AND r.date = b.ld GROUP BY r.ticker, r.year)
SELECT b.ticker, b.year, fd AS first_date, ld AS last_date, (lc - fc) / NULLIF(fc, 0) * 100 AS pct_change,
       mn AS min_price, mx AS max_price
FROM b JOIN f USING (ticker, year) JOIN l USING (ticker, year)
"""

BOUNDARY_QUOTES_SQL = """
WITH r AS (SELECT * FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL
           AND close IS NOT NULL AND NOT isnan(close)),
b AS (SELECT ticker, min(date) AS fd, max(date) AS ld FROM r GROUP BY ticker)
SELECT r.*, 'first' AS side FROM r JOIN b ON r.ticker = b.ticker AND r.date = b.fd
UNION ALL
SELECT r.*, 'last' AS side FROM r JOIN b ON r.ticker = b.ticker AND r.date = b.ld
"""


def ticker_drawdown(quotes: DataFrame) -> DataFrame:
    """Per ticker: the largest peak-to-trough fall of the daily close over its history.

    The daily close is the close of the preferred delivery of each (ticker,
    date) (latest arrival first), so a ticker's series has one row per trading
    date; the running peak is then a window over that bounded series.
    ``max_drawdown_pct`` is ``(trough - peak) / peak * 100`` (0 when the close
    never fell, NULL when the peak is 0); ties take the earliest trough, and
    ``peak_date`` is the latest date before the trough on which the close was
    at the peak.
    """
    from pyspark.sql import Window
    from bourse.plans.quality import latest_version

    daily = latest_version(quotes.select(*quotes.columns), with_copies=False) \
        .where(usable("ticker", "date", "close", doubles=("close",))) \
        .select("ticker", "date", "close")
    upto = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("close").alias("c"), F.col("date").alias("d"))).over(upto)
    steps = daily.withColumn("_peak", peak).withColumn(
        "_dd", pct_change(F.col("_peak.c"), F.col("close")))
    worst = steps.groupBy("ticker").agg(
        F.min(F.struct(F.col("_dd").isNull().alias("none"), F.col("_dd").alias("dd"), F.col("date").alias("trough_date"),
                       F.col("close").alias("trough_close"), F.col("_peak").alias("peak"))).alias("_w"))
    return worst.select("ticker", F.col("_w.peak.d").alias("peak_date"), F.col("_w.peak.c").alias("peak_close"),
                        F.col("_w.trough_date").alias("trough_date"), F.col("_w.trough_close").alias("trough_close"),
                        F.col("_w.dd").alias("max_drawdown_pct"))


TICKER_DRAWDOWN_SQL = """
WITH v AS (
  SELECT ticker, date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, close DESC NULLS LAST,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn FROM quotes) WHERE rn = 1 AND close IS NOT NULL AND NOT isnan(close)),
r AS (SELECT ticker, date, close,
             max(close) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM v),
p AS (SELECT *, (close - peak) / NULLIF(peak, 0) * 100 AS dd FROM r),
w AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dd ASC NULLS LAST, date ASC) AS k FROM p)
SELECT w.ticker,
       (SELECT max(v.date) FROM v WHERE v.ticker = w.ticker AND v.date <= w.date AND v.close = w.peak) AS peak_date,
       w.peak AS peak_close, w.date AS trough_date, w.close AS trough_close, w.dd AS max_drawdown_pct
FROM w WHERE k = 1
"""


def volume_spikes(quotes: DataFrame, multiple: float = 3.0) -> DataFrame:
    """Trading days whose volume exceeds ``multiple`` times the ticker's median daily volume that month.

    Each (ticker, date) counts once, with the volume of its preferred delivery
    (latest arrival first); days without a volume take no part.  The exact
    median is over at most one month of trading days per group, and ``ratio``
    is the day's volume over that median (NULL days with a zero median are not
    spikes).
    """
    from bourse.plans.quality import latest_version

    daily = (latest_version(quotes, with_copies=False).where(F.col("volume").isNotNull())
             .select("ticker", "date", "volume", F.year("date").alias("year"), F.month("date").alias("month")))
    medians = daily.groupBy("ticker", "year", "month").agg(F.median("volume").alias("monthly_median"))
    joined = daily.join(medians, ["ticker", "year", "month"])
    ratio = F.try_divide(F.col("volume").cast("double"), F.col("monthly_median"))
    return (joined.where(F.col("volume") > F.lit(float(multiple)) * F.col("monthly_median"))
            .select("ticker", "date", "volume", "monthly_median", ratio.alias("ratio")))


VOLUME_SPIKES_SQL = """
WITH v AS (
  SELECT ticker, date, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, close DESC NULLS LAST,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn FROM quotes) WHERE rn = 1 AND volume IS NOT NULL),
m AS (SELECT ticker, year(date) AS y, month(date) AS mo, median(volume) AS monthly_median FROM v GROUP BY ALL)
SELECT v.ticker, v.date, v.volume, CAST(m.monthly_median AS DOUBLE) AS monthly_median,
       v.volume / NULLIF(m.monthly_median, 0) AS ratio
FROM v JOIN m ON v.ticker = m.ticker AND year(v.date) = m.y AND month(v.date) = m.mo
WHERE v.volume > 3.0 * m.monthly_median
"""

# The summary as nested key-value text lines.  DuckDB writes doubles as their
# shortest digits, plainly for magnitudes between 1e-4 and 1e15, which is where
# prices and changes lie.
KEYED_TEXT_REPORT_SQL = f"""
WITH s AS ({TICKER_SUMMARY_SQL})
SELECT '(' || CASE WHEN contains(ticker, '''') AND NOT contains(ticker, '"') THEN '"' || ticker || '"'
                   ELSE '''' || ticker || '''' END
       || ', (''' || strftime(first_date, '%Y-%m-%d') || ''', ''' || strftime(last_date, '%Y-%m-%d') || ''', '
       || coalesce(CAST(pct_change AS VARCHAR), 'None') || ', ' || CAST(min_price AS VARCHAR) || ', '
       || CAST(max_price AS VARCHAR) || '))' AS line
FROM s
"""
