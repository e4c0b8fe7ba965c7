"""Named queries over a folder of Parquet tables.

Each function takes a session and ``root``, the folder holding the tables
(``<root>/quotes.parquet``, ``<root>/listings.parquet``, ...), and returns the
query's result as a DataFrame without running it.  Jobs that write files or
tables put their output in a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.plans import adjustments, analytics, deliveries, incremental, jobs, pairs, profile, quality, sector_report
from bourse.plans import ticker_summary as ts
from bourse.session import run_dir
from bourse.sources import catalog, files, listing_text, price_text
from bourse.sources.tables import (
    LISTINGS_SCHEMA,
    read_listing_lines,
    read_listings,
    read_price_lines,
    read_quotes,
    read_table,
    read_timings,
    register_tables,
)
from bourse.streaming import reports as streams
from bourse.streaming.feed import quote_stream


# Job 1 ---------------------------------------------------------------------

def ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: first and last quote date, close change between them, lowest low, highest high."""
    return ts.ticker_summary(read_quotes(spark, root))


def ticker_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """The ticker summary per ticker and calendar year over the whole history."""
    return ts.ticker_year_summary(read_quotes(spark, root))


def ticker_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: the largest peak-to-trough fall of the daily close, with its dates."""
    return ts.ticker_drawdown(read_quotes(spark, root))


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Trading days whose volume exceeds three times the ticker's median daily volume that month."""
    return ts.volume_spikes(read_quotes(spark, root))


def boundary_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable price row on its ticker's first or last date, tagged with the side."""
    return ts.boundary_quotes(read_quotes(spark, root))


# Job 2 ---------------------------------------------------------------------

def _stats(spark: SparkSession, root: str) -> DataFrame:
    return sector_report.ticker_year_stats(read_quotes(spark, root), read_listings(spark, root))


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose sector is present: the dimension the sector report joins."""
    return sector_report.clean_listings(read_listings(spark, root))


def quotes_with_sector(spark: SparkSession, root: str) -> DataFrame:
    """Price rows of listed tickers with a present sector, with that sector attached."""
    return sector_report.quotes_with_sector(read_quotes(spark, root), read_listings(spark, root))


def ticker_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sector, year and ticker in 2009-2018: first/last date and close, change, volume."""
    return _stats(spark, root)


def sector_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and year: change from the sum of first closes to the sum of last closes."""
    return sector_report.sector_year_change(_stats(spark, root))


def sector_top_gainer(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and year: the ticker with the greatest yearly change."""
    return sector_report.sector_top_gainer(_stats(spark, root))


def sector_top_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and year: the ticker with the largest yearly volume."""
    return sector_report.sector_top_volume(_stats(spark, root))


def sector_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Job 2: sector change, top gainer and top volume per sector and year."""
    return sector_report.sector_year_report(_stats(spark, root))


def sector_year_report_by_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Job 2 per listing exchange, sector and year."""
    return sector_report.sector_year_report_by_exchange(read_quotes(spark, root), read_listings(spark, root))


def sector_monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and month of 2017: ratio-of-sums change of first and last closes."""
    return sector_report.sector_monthly_change(read_quotes(spark, root), read_listings(spark, root))


def top_gainers_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker reaching its sector-year's best change."""
    return sector_report.top_gainers_with_ties(_stats(spark, root))


def top_volume_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker reaching its sector-year's largest volume."""
    return sector_report.top_volume_with_ties(_stats(spark, root))


def sector_years(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sector and year pairs in 2009-2018, unlisted tickers as a NULL sector."""
    return sector_report.sector_years(read_quotes(spark, root), read_listings(spark, root))


# Job 3 ---------------------------------------------------------------------

def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month of 2017: change from the month's first to its last close."""
    return pairs.monthly_change(read_quotes(spark, root))


def monthly_change_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, year and month over the whole history: the monthly change."""
    return pairs.monthly_change_all_years(read_quotes(spark, root))


def monthly_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: its 2017 monthly changes in month order, as compared by the pair search."""
    return pairs.monthly_profiles(pairs.monthly_change(read_quotes(spark, root)))


def monthly_matches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and months of 2017 whose two monthly changes differ by at most 1 point."""
    return pairs.monthly_matches(pairs.monthly_change(read_quotes(spark, root)))


def similar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Job 3: ticker pairs within 1 point in every month of 2017."""
    return pairs.similar_pairs(pairs.monthly_change(read_quotes(spark, root)))


def similar_pairs_same_months(spark: SparkSession, root: str) -> DataFrame:
    """Job 3 for tickers with the same set of quoted months, full years included."""
    return pairs.similar_pairs(pairs.monthly_change(read_quotes(spark, root)), coverage="same_months")


def similar_pairs_wide(spark: SparkSession, root: str) -> DataFrame:
    """Job 3 with one text cell per month."""
    return pairs.similar_pairs_wide(similar_pairs(spark, root))


def similar_pairs_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Job 3 for every year from 2009 to 2018."""
    return pairs.similar_pairs_by_year(read_quotes(spark, root))


def nearest_tickers(spark: SparkSession, root: str) -> DataFrame:
    """The five tickers whose 2017 monthly changes come closest to each ticker's own."""
    return pairs.nearest_tickers(pairs.monthly_change(read_quotes(spark, root)))


# Whole histories -------------------------------------------------------------


def price_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of each price with the time in which it was current, stored as a table."""
    return catalog.save_table(adjustments.price_versions(read_quotes(spark, root)), _unique("price_versions"))


def adjusted_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Closes adjusted for splits and dividends, stored as a table; unusable actions are written apart."""
    return adjustments.adjusted_history_job(read_quotes(spark, root), read_table(spark, root, "corporate_actions"),
                                            _unique("adjusted_history"), run_dir(spark, "unusable_actions"))


# Data quality ----------------------------------------------------------------

def dedup_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticker and date: the latest delivered version, with the copy count."""
    return quality.dedup_quotes(read_quotes(spark, root))


def quote_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker data-quality counts."""
    return quality.quote_validation(read_quotes(spark, root))


def orphan_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers quoted but not listed, and listed but not quoted."""
    return quality.orphan_tickers(read_quotes(spark, root), read_listings(spark, root))


def late_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and year: rows arriving more than three days late and the longest delay."""
    return quality.late_quotes(read_quotes(spark, root))


# Profiles, subsets and reshaping ---------------------------------------------

def _price_and_listing(spark: SparkSession, root: str) -> dict:
    return {"quotes": read_quotes(spark, root), "listings": read_listings(spark, root)}


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the price and listing tables."""
    return profile.null_counts(_price_and_listing(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-missing values per column of the price and listing tables."""
    return profile.distinct_counts(_price_and_listing(spark, root))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating an earlier row's key, for the keys the reports rely on."""
    return profile.duplicate_count(_price_and_listing(spark, root))


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each input table."""
    names = ["quotes", "listings", "price_lines", "listing_lines", "timings"]
    return profile.table_shape({n: read_table(spark, root, n) for n in names})


def head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 500,000 price rows in arrival order: a repeatable test subset."""
    return profile.head_rows(read_quotes(spark, root))


def resample_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exactly round(N * 0.5) price rows drawn with replacement, seed 42."""
    return profile.resample_rows(read_quotes(spark, root))


def timings_long(spark: SparkSession, root: str) -> DataFrame:
    """The wide timing table as one row per run and input size."""
    return profile.timings_long(read_timings(spark, root))


# Raw CSV exports -------------------------------------------------------------

def read_prices_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the raw CSV price export; unusable fields become NULL."""
    return price_text.price_lines_to_rows(read_price_lines(spark, root))


def malformed_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw price lines with missing or unusable fields, naming the bad fields."""
    return price_text.malformed_price_lines(read_price_lines(spark, root))


def read_listings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Five text columns per line of the raw quoted CSV listing export."""
    return listing_text.listing_lines_to_rows(read_listing_lines(spark, root))


def malformed_listing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing lines that do not split into exactly five fields."""
    return listing_text.malformed_listing_lines(read_listing_lines(spark, root))


# Files and tables --------------------------------------------------------------

def report_tsv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The sector report written as headerless tab-separated text and read back."""
    path = run_dir(spark, "sector_report_tsv")
    files.write_tsv(sector_year_report(spark, root), path)
    return jobs.read_sector_report(spark, path)


def keyed_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The ticker summary written as one nested key-value line per ticker, read back."""
    path = run_dir(spark, "ticker_summary_text")
    summary = ts.ticker_summary(read_quotes(spark, root), ordered=False)
    files.write_keyed_text(summary, path, ["ticker"], order=[F.desc("last_date"), F.asc("ticker")])
    return files.read_ordered_text(spark, path)


def listings_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Listings written as CSV with a header and read back quote-aware."""
    path = run_dir(spark, "listings_csv")
    files.write_csv(read_listings(spark, root), path)
    return files.read_csv(spark, path, LISTINGS_SCHEMA)


def _unique(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _session_table(spark: SparkSession, base: str) -> str:
    """A result table name fixed for this application, so a rerun replaces the table.

    With a session-scoped catalog a later application does not see the table,
    but its folder in the warehouse remains; naming per application keeps a new
    run from colliding with that folder.
    """
    app = re.sub(r"[^0-9A-Za-z]", "_", spark.sparkContext.applicationId)
    return f"{base}_{app}"


def ticker_summary_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Job 1 over the named price table, saved as a result table."""
    register_tables(spark, root, ["quotes"])
    return jobs.ticker_summary_table_job(spark, "quotes", _session_table(spark, "ticker_summary_result"))


def sector_report_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Job 2 over the named price and listing tables, saved as a result table."""
    register_tables(spark, root, ["quotes", "listings"])
    return jobs.sector_report_table_job(spark, "quotes", "listings", _session_table(spark, "sector_report_result"))


def similar_pairs_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Job 3 over the named price table, saved in the wide layout."""
    register_tables(spark, root, ["quotes"])
    return jobs.similar_pairs_table_job(spark, "quotes", _session_table(spark, "similar_pairs_result"))


def similar_companies_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of companies whose 2017 months move together, written as text and read back."""
    path = jobs.similar_companies_job(read_quotes(spark, root), read_listings(spark, root), run_dir(spark, "similar_companies"))
    return jobs.read_pairs_report(spark, path).withColumnsRenamed({"ticker_1": "company_1", "ticker_2": "company_2"})


def resample_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Resampled copies at 0.125, 0.25, 0.5 and 2 times the rows, written as CSV, read back."""
    path = run_dir(spark, "resamples")
    jobs.resample_sizes_job(read_quotes(spark, root), path)
    return jobs.read_resamples(spark, path)


def data_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of both tables; writes clean listings and the test subsets."""
    return jobs.data_profile_job(read_quotes(spark, root), read_listings(spark, root), run_dir(spark, "profile"))


def timings_long_job(spark: SparkSession, root: str) -> DataFrame:
    """The long timing table written as CSV with a header, read back."""
    path = run_dir(spark, "timings_long")
    jobs.timings_long_job(read_timings(spark, root), path)
    return files.read_csv(spark, path, jobs.TIMINGS_LONG_SCHEMA)


# Rows received before this instant form the stored summary; later rows are the new batch.
INCREMENTAL_CUTOFF = "2016-01-01 00:00:00"


def ticker_summary_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The stored ticker summary after merging the rows received since the cutoff."""
    return incremental.ticker_summary_incremental(spark, read_quotes(spark, root), _unique("ticker_summary_state"),
                                                  INCREMENTAL_CUTOFF)


def listing_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """What a delivered listing export changes in the stored listing table, which it then replaces."""
    table = _unique("listings")
    catalog.save_table(read_listings(spark, root), table)
    return deliveries.listing_refresh_job(spark, table, read_listing_lines(spark, root), run_dir(spark, "listing_refresh"))


def price_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, where the stored prices and their raw export disagree; both are stored as one tagged table."""
    return deliveries.price_reconciliation_job(read_quotes(spark, root), read_price_lines(spark, root), _unique("price_history"))


def report_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    """Sector report figures that changed by price rows delivered since 2018, old beside new."""
    return deliveries.report_restatement(read_quotes(spark, root), read_listings(spark, root))


# Streams over the price feed -------------------------------------------------

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return quote_stream(spark, f"{root.rstrip('/')}/quotes.parquet")


def ticker_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    """Job 1 kept current over the price feed."""
    return streams.ticker_summary_stream(spark, _feed(spark, root), run_dir(spark, "ticker_summary_stream"))


def sector_report_stream(spark: SparkSession, root: str) -> DataFrame:
    """Job 2 kept current over the price feed, listings as a fixed lookup."""
    return streams.sector_report_stream(spark, _feed(spark, root), read_listings(spark, root),
                                        run_dir(spark, "sector_report_stream"))


def quotes_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """The feed upserted into a table keyed by ticker and date."""
    return streams.quotes_upsert_stream(spark, _feed(spark, root), run_dir(spark, "quotes_upsert_stream"))


def daily_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per trading date: rows, distinct tickers and volume, kept current."""
    return streams.daily_volume_stream(spark, _feed(spark, root), run_dir(spark, "daily_volume_stream"))


def arrival_lag_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, late rows and the oldest trading date, kept current."""
    return streams.arrival_lag_stream(spark, _feed(spark, root), run_dir(spark, "arrival_lag_stream"))


# Analytics -------------------------------------------------------------------

def approx_tickers_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: estimated distinct tickers (within a few percent) and exact rows."""
    return analytics.approx_tickers_per_year(read_quotes(spark, root))


def approx_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per sector: approximate median and 90th percentile of 2017 monthly changes."""
    return analytics.approx_change_quantiles(pairs.monthly_change(read_quotes(spark, root)), read_listings(spark, root))


def approx_similar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Similar 2017 pairs with their largest monthly gap."""
    return pairs.similar_pairs_with_gap(pairs.monthly_change(read_quotes(spark, root)))


def pair_components(spark: SparkSession, root: str) -> DataFrame:
    """Families of tickers linked by chains of similar pairs."""
    return analytics.pair_components(similar_pairs(spark, root))


def profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means clusters of 12-month change profiles."""
    return analytics.profile_clusters(pairs.monthly_change(read_quotes(spark, root)))


def sector_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sectors for listed tickers without one, from price behaviour."""
    return analytics.sector_imputation(read_quotes(spark, root), read_listings(spark, root))
