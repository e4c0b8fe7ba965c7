"""Job 2: per sector and year, the sector's change, best gainer and most traded ticker.

Everything is built on one per-(sector, year, ticker) aggregate.  The price rows
are reduced to (ticker, year) first and only then joined to the listing
dimension, so the join touches one row per ticker and year instead of one per
quote (valid because the listing holds each ticker once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import pct_change, sector_present, usable, year_range
from bourse.operators.first_last import first_last_aggs, first_last_columns
from bourse.operators.joins import bounded_broadcast, lookup_join
from bourse.operators.ranking import top_label_agg, top_with_ties

START_YEAR = 2009
END_YEAR = 2018

STATS_COLUMNS = ["sector", "year", "ticker", "first_date", "last_date", "first_close", "last_close",
                 "pct_change", "total_volume"]
REPORT_COLUMNS = ["sector", "year", "sector_pct_change", "top_gainer", "top_gainer_pct",
                  "top_volume_ticker", "top_volume"]


def clean_listings(listings: DataFrame) -> DataFrame:
    """Listings whose sector is present (not NULL, empty or 'N/A'), all columns as stored."""
    return listings.where(sector_present("sector"))


def sector_lookup(listings: DataFrame) -> DataFrame:
    """(ticker, sector) of the cleaned listings: the narrow side every sector join uses."""
    return clean_listings(listings).select("ticker", "sector")


def quotes_with_sector(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Every price row of a listed ticker with a present sector, plus that sector."""
    return lookup_join(quotes, sector_lookup(listings), "ticker")


def ticker_year_stats(prices: DataFrame, listings: DataFrame, start_year: int = START_YEAR,
                      end_year: int = END_YEAR, dims: tuple = ("sector",)) -> DataFrame:
    """Per (sector, year, ticker): first/last date and close, change and total volume.

    Uses rows with usable ticker, date, close and volume in the year range; the
    volume sums every used row, exact copies included.  ``dims`` are the
    listing columns carried as grouping keys (``("exchange", "sector")`` splits
    the report by exchange).
    """
    dims = list(dims)
    rows = prices.where(year_range("date", start_year, end_year)
                        & usable("ticker", "date", "close", "volume", doubles=("close",)))
    per_year = (rows.groupBy("ticker", F.year("date").alias("year"))
                .agg(*first_last_aggs("date", "close"), F.sum("volume").alias("total_volume")))
    stats = per_year.select("ticker", "year", *first_last_columns(first_value="first_close",
                                                                   last_value="last_close"),
                            "total_volume")
    lookup = clean_listings(listings).select("ticker", *dims)
    joined = lookup_join(stats, lookup, "ticker")
    return joined.select(*dims, "year", "ticker", "first_date", "last_date", "first_close", "last_close",
                         pct_change("first_close", "last_close").alias("pct_change"),
                         F.col("total_volume").cast("bigint").alias("total_volume"))


def _report_aggs() -> dict:
    gain = top_label_agg("pct_change", "ticker", ties="greatest")
    vol = top_label_agg("total_volume", "ticker", ties="least")
    return {
        "sums": [F.sum("first_close").alias("_f"), F.sum("last_close").alias("_l")],
        "gain": [gain.alias("_gain")],
        "vol": [vol.alias("_vol")],
    }


def sector_year_change(stats: DataFrame) -> DataFrame:
    """Per (sector, year): percent change from the sum of first closes to the sum of last closes."""
    a = stats.groupBy("sector", "year").agg(*_report_aggs()["sums"])
    return a.select("sector", "year", pct_change("_f", "_l").alias("sector_pct_change"))


def sector_top_gainer(stats: DataFrame) -> DataFrame:
    """Per (sector, year): the ticker with the greatest change (ties to the greatest ticker)."""
    a = stats.groupBy("sector", "year").agg(*_report_aggs()["gain"])
    return a.select("sector", "year", F.col("_gain.label").alias("top_gainer"),
                    F.col("_gain.score").alias("top_gainer_pct"))


def sector_top_volume(stats: DataFrame) -> DataFrame:
    """Per (sector, year): the ticker with the largest yearly volume (ties to the least ticker)."""
    a = stats.groupBy("sector", "year").agg(*_report_aggs()["vol"])
    return a.select("sector", "year", F.col("_vol.label").alias("top_volume_ticker"),
                    F.col("_vol.score").cast("bigint").alias("top_volume"))


def sector_year_report(stats: DataFrame, ordered: bool = True, keys: tuple = ("sector",)) -> DataFrame:
    """The job 2 report: change, top gainer and top volume in one aggregation, no joins between them.

    ``keys`` are the grouping columns besides the year, as carried by the stats.
    """
    keys = list(keys)
    aggs = _report_aggs()
    a = stats.groupBy(*keys, "year").agg(*aggs["sums"], *aggs["gain"], *aggs["vol"])
    out = a.select(*keys, "year", pct_change("_f", "_l").alias("sector_pct_change"),
                   F.col("_gain.label").alias("top_gainer"), F.col("_gain.score").alias("top_gainer_pct"),
                   F.col("_vol.label").alias("top_volume_ticker"),
                   F.col("_vol.score").cast("bigint").alias("top_volume"))
    return out.orderBy(*keys, "year") if ordered else out


def sector_year_report_by_exchange(prices: DataFrame, listings: DataFrame, start_year: int = START_YEAR,
                                   end_year: int = END_YEAR) -> DataFrame:
    """The job 2 report per listing exchange, sector and year, to compare venues."""
    stats = ticker_year_stats(prices, listings, start_year, end_year, dims=("exchange", "sector"))
    return sector_year_report(stats, keys=("exchange", "sector"))


def sector_monthly_change(prices: DataFrame, listings: DataFrame, year: int = 2017) -> DataFrame:
    """Per (sector, month) of ``year``: change from the sum of first closes to the sum of last closes.

    Each ticker contributes its month's first close (smallest on the earliest
    date) and last close (largest on the latest date) once; ``tickers`` counts
    the contributing tickers.
    """
    rows = prices.where(year_range("date", year, year) & usable("ticker", "date", "close", doubles=("close",)))
    per_month = (rows.groupBy("ticker", F.month("date").alias("month"))
                 .agg(*first_last_aggs("date", "close")))
    joined = lookup_join(per_month, sector_lookup(listings), "ticker")
    sums = joined.groupBy("sector", "month").agg(
        F.sum(F.col("_first.v")).alias("_f"), F.sum(F.col("_last.v")).alias("_l"),
        F.count(F.lit(1)).cast("bigint").alias("tickers"))
    return sums.select("sector", F.col("month").cast("int").alias("month"),
                       pct_change("_f", "_l").alias("sector_pct_change"), "tickers")


def top_gainers_with_ties(stats: DataFrame) -> DataFrame:
    """Every ticker whose yearly change equals its (sector, year)'s best non-NULL change."""
    return top_with_ties(stats.select("sector", "year", "ticker", "pct_change"),
                         ["sector", "year"], "pct_change")


def top_volume_with_ties(stats: DataFrame) -> DataFrame:
    """Every ticker whose yearly volume equals its (sector, year)'s largest."""
    return top_with_ties(stats.select("sector", "year", "ticker", "total_volume"),
                         ["sector", "year"], "total_volume")


def sector_years(quotes: DataFrame, listings: DataFrame, start_year: int = START_YEAR,
                 end_year: int = END_YEAR) -> DataFrame:
    """Distinct (sector, year) of the price rows in range; unlisted tickers give a NULL sector.

    Rows are reduced to distinct (ticker, year) before the left join, and the
    sector is taken as stored (empty and 'N/A' are values of their own).
    """
    ty = quotes.where(year_range("date", start_year, end_year)) \
               .select("ticker", F.year("date").alias("year")).distinct()
    joined = ty.join(bounded_broadcast(listings.select("ticker", "sector")), "ticker", "left")
    return joined.select("sector", "year").distinct().orderBy(F.asc_nulls_first("sector"), "year")


# Reference SQL (DuckDB dialect).  The statistics join each ticker-year's date
# bounds back to its rows; winners use window ranking instead of struct maxima.
_PRESENT_SQL = "sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'"

CLEAN_LISTINGS_SQL = f"SELECT * FROM listings WHERE {_PRESENT_SQL}"

QUOTES_WITH_SECTOR_SQL = f"""
SELECT q.*, l.sector FROM quotes q JOIN (SELECT ticker, sector FROM listings WHERE {_PRESENT_SQL}) l
ON q.ticker = l.ticker
"""

TICKER_YEAR_STATS_SQL = f"""
WITH r AS (SELECT ticker, date, close, volume, CAST(year(date) AS INTEGER) AS year FROM quotes
           WHERE date >= DATE '{START_YEAR}-01-01' AND date < DATE '{END_YEAR + 1}-01-01'
             AND ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL),
l AS (SELECT ticker, sector FROM listings WHERE {_PRESENT_SQL}),
b AS (SELECT ticker, year, min(date) AS fd, max(date) AS ld, sum(volume) AS tv FROM r GROUP BY ticker, year),
f AS (SELECT r.ticker, r.year, min(close) AS fc FROM r JOIN b
      ON r.ticker = b.ticker AND r.year = b.year AND r.date = b.fd GROUP BY r.ticker, r.year),
e AS (SELECT r.ticker, r.year, max(close) AS lc FROM r JOIN b
      ON r.ticker = b.ticker AND r.year = b.year AND r.date = b.ld GROUP BY r.ticker, r.year)
SELECT l.sector, b.year, b.ticker, fd AS first_date, ld AS last_date, fc AS first_close, lc AS last_close,
       (lc - fc) / NULLIF(fc, 0) * 100 AS pct_change, CAST(tv AS BIGINT) AS total_volume
FROM b JOIN f USING (ticker, year) JOIN e USING (ticker, year) JOIN l USING (ticker)
"""

SECTOR_YEAR_CHANGE_SQL = f"""
WITH s AS ({TICKER_YEAR_STATS_SQL})
SELECT sector, year, (sum(last_close) - sum(first_close)) / NULLIF(sum(first_close), 0) * 100 AS sector_pct_change
FROM s GROUP BY sector, year
"""

SECTOR_TOP_GAINER_SQL = f"""
WITH s AS ({TICKER_YEAR_STATS_SQL}),
k AS (SELECT sector, year, ticker, pct_change, row_number() OVER (
        PARTITION BY sector, year ORDER BY pct_change DESC NULLS LAST, ticker DESC) AS rn FROM s)
SELECT sector, year, CASE WHEN pct_change IS NULL THEN NULL ELSE ticker END AS top_gainer,
       pct_change AS top_gainer_pct
FROM k WHERE rn = 1
"""

SECTOR_TOP_VOLUME_SQL = f"""
WITH s AS ({TICKER_YEAR_STATS_SQL}),
k AS (SELECT sector, year, ticker, total_volume, row_number() OVER (
        PARTITION BY sector, year ORDER BY total_volume DESC, ticker ASC) AS rn FROM s)
SELECT sector, year, ticker AS top_volume_ticker, total_volume AS top_volume FROM k WHERE rn = 1
"""

SECTOR_YEAR_REPORT_SQL = f"""
SELECT c.sector, c.year, c.sector_pct_change, g.top_gainer, g.top_gainer_pct,
       v.top_volume_ticker, v.top_volume
FROM ({SECTOR_YEAR_CHANGE_SQL}) c
JOIN ({SECTOR_TOP_GAINER_SQL}) g USING (sector, year)
JOIN ({SECTOR_TOP_VOLUME_SQL}) v USING (sector, year)
ORDER BY c.sector, c.year
"""

TOP_GAINERS_WITH_TIES_SQL = f"""
WITH s AS ({TICKER_YEAR_STATS_SQL})
SELECT s.sector, s.year, s.ticker, s.pct_change FROM s
JOIN (SELECT sector, year, max(pct_change) AS m FROM s GROUP BY sector, year) b
ON s.sector = b.sector AND s.year = b.year AND s.pct_change = b.m
"""

TOP_VOLUME_WITH_TIES_SQL = f"""
WITH s AS ({TICKER_YEAR_STATS_SQL})
SELECT s.sector, s.year, s.ticker, s.total_volume FROM s
JOIN (SELECT sector, year, max(total_volume) AS m FROM s GROUP BY sector, year) b
ON s.sector = b.sector AND s.year = b.year AND s.total_volume = b.m
"""

SECTOR_YEARS_SQL = f"""
SELECT DISTINCT l.sector, CAST(year(q.date) AS INTEGER) AS year
FROM quotes q LEFT JOIN listings l ON q.ticker = l.ticker
WHERE q.date >= DATE '{START_YEAR}-01-01' AND q.date < DATE '{END_YEAR + 1}-01-01'
ORDER BY l.sector NULLS FIRST, year
"""

SECTOR_YEAR_REPORT_BY_EXCHANGE_SQL = f"""
WITH s AS (
  SELECT l.exchange, t.* FROM ({TICKER_YEAR_STATS_SQL}) t JOIN listings l ON t.ticker = l.ticker),
c AS (SELECT exchange, sector, year,
             (sum(last_close) - sum(first_close)) / NULLIF(sum(first_close), 0) * 100 AS sector_pct_change
      FROM s GROUP BY exchange, sector, year),
g AS (SELECT exchange, sector, year, CASE WHEN pct_change IS NULL THEN NULL ELSE ticker END AS top_gainer,
             pct_change AS top_gainer_pct FROM (
        SELECT *, row_number() OVER (PARTITION BY exchange, sector, year
                                     ORDER BY pct_change DESC NULLS LAST, ticker DESC) AS rn FROM s) WHERE rn = 1),
v AS (SELECT exchange, sector, year, ticker AS top_volume_ticker, total_volume AS top_volume FROM (
        SELECT *, row_number() OVER (PARTITION BY exchange, sector, year
                                     ORDER BY total_volume DESC, ticker ASC) AS rn FROM s) WHERE rn = 1)
SELECT c.exchange, c.sector, c.year, c.sector_pct_change, g.top_gainer, g.top_gainer_pct,
       v.top_volume_ticker, v.top_volume
FROM c JOIN g USING (exchange, sector, year) JOIN v USING (exchange, sector, year)
ORDER BY c.exchange, c.sector, c.year
"""

SECTOR_MONTHLY_CHANGE_SQL = f"""
WITH r AS (SELECT ticker, date, close, CAST(month(date) AS INTEGER) AS month FROM quotes
           WHERE date >= DATE '2017-01-01' AND date < DATE '2018-01-01'
             AND ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)),
b AS (SELECT ticker, month, min(date) AS fd, max(date) AS ld FROM r GROUP BY ticker, month),
f AS (SELECT r.ticker, r.month, min(close) AS fc FROM r JOIN b
      ON r.ticker = b.ticker AND r.month = b.month AND r.date = b.fd GROUP BY r.ticker, r.month),
e AS (SELECT r.ticker, r.month, max(close) AS lc FROM r JOIN b
      ON r.ticker = b.ticker AND r.month = b.month AND r.date = b.ld GROUP BY r.ticker, r.month),
l AS (SELECT ticker, sector FROM listings WHERE {_PRESENT_SQL})
SELECT l.sector, f.month, (sum(lc) - sum(fc)) / NULLIF(sum(fc), 0) * 100 AS sector_pct_change,
       CAST(count(*) AS BIGINT) AS tickers
FROM f JOIN e USING (ticker, month) JOIN l USING (ticker)
GROUP BY l.sector, f.month
"""
