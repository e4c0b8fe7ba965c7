"""The three reports and their stages against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from bourse import queries as Q
from bourse.plans import pairs, sector_report, ticker_summary
from tests.compare import assert_same_rows

CASES = [
    ("ticker_summary", ticker_summary.TICKER_SUMMARY_SQL, True, 1e-9),
    ("ticker_year_summary", ticker_summary.TICKER_YEAR_SUMMARY_SQL, False, 1e-9),
    ("boundary_quotes", ticker_summary.BOUNDARY_QUOTES_SQL, False, 1e-9),
    ("ticker_drawdown", ticker_summary.TICKER_DRAWDOWN_SQL, False, 1e-9),
    ("volume_spikes", ticker_summary.VOLUME_SPIKES_SQL, False, 1e-9),
    ("clean_listings", sector_report.CLEAN_LISTINGS_SQL, False, 1e-9),
    ("quotes_with_sector", sector_report.QUOTES_WITH_SECTOR_SQL, False, 1e-9),
    ("ticker_year_stats", sector_report.TICKER_YEAR_STATS_SQL, False, 1e-9),
    ("sector_year_change", sector_report.SECTOR_YEAR_CHANGE_SQL, False, 1e-9),
    ("sector_top_gainer", sector_report.SECTOR_TOP_GAINER_SQL, False, 1e-9),
    ("sector_top_volume", sector_report.SECTOR_TOP_VOLUME_SQL, False, 1e-9),
    ("sector_year_report", sector_report.SECTOR_YEAR_REPORT_SQL, True, 1e-9),
    ("sector_year_report_by_exchange", sector_report.SECTOR_YEAR_REPORT_BY_EXCHANGE_SQL, True, 1e-9),
    ("sector_monthly_change", sector_report.SECTOR_MONTHLY_CHANGE_SQL, False, 1e-9),
    ("top_gainers_with_ties", sector_report.TOP_GAINERS_WITH_TIES_SQL, False, 1e-9),
    ("top_volume_with_ties", sector_report.TOP_VOLUME_WITH_TIES_SQL, False, 1e-9),
    ("sector_years", sector_report.SECTOR_YEARS_SQL, True, 1e-9),
    ("monthly_change", pairs.MONTHLY_CHANGE_SQL, False, 1e-9),
    ("monthly_change_all_years", pairs.MONTHLY_CHANGE_ALL_YEARS_SQL, False, 1e-9),
    ("monthly_profiles", pairs.MONTHLY_PROFILES_SQL, False, 1e-9),
    ("monthly_matches", pairs.MONTHLY_MATCHES_SQL, False, 0.011),
    ("similar_pairs", pairs.SIMILAR_PAIRS_SQL, False, 1e-9),
    ("similar_pairs_same_months", pairs.SIMILAR_PAIRS_SAME_MONTHS_SQL, False, 1e-9),
    ("similar_pairs_by_year", pairs.SIMILAR_PAIRS_BY_YEAR_SQL, False, 1e-9),
    ("similar_pairs_wide", pairs.SIMILAR_PAIRS_WIDE_SQL, False, 1e-9),
]


@pytest.mark.parametrize("name,sql,ordered,tol", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql, ordered, tol):
    root = f"{data_dir}/{folder}"
    df = getattr(Q, name)(spark, root)
    assert_same_rows(df, root, sql, ordered=ordered, rel=tol, abs_tol=tol)
