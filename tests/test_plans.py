"""Physical plan checks: one fact scan per report, no Python evaluation, no pair enumeration."""

from __future__ import annotations

import pytest

from bourse import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["ticker_summary", "sector_year_report", "ticker_year_stats", "monthly_change",
                                  "dedup_quotes", "quote_validation", "top_gainers_with_ties", "top_volume_with_ties",
                                  ])
def test_one_fact_scan(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert plan.count("quotes.parquet]") == 1


@pytest.mark.parametrize("name", ["monthly_matches", "similar_pairs", "similar_pairs_same_months",
                                  "similar_pairs_wide", "similar_pairs_by_year", "approx_similar_pairs"])
def test_pair_queries_never_enumerate_all_pairs(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["ticker_summary", "sector_year_report", "similar_pairs", "read_prices_csv",
                                  "malformed_listing_lines", "dedup_quotes", "quote_validation", "head_rows"])
def test_no_python_evaluation(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = Q.sector_year_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2009-01-01), LessThan(date,2019-01-01)" in plan \
        or "GreaterThanOrEqual(date,2009-01-01)" in plan


@pytest.mark.parametrize("name", ["ticker_summary", "sector_year_report", "monthly_change", "dedup_quotes",
                                  "quote_validation", "late_quotes", "ticker_year_summary"])
def test_rows_are_pre_aggregated_before_the_first_shuffle(spark, sf001, name):
    """The exchange right above the scan carries partial aggregates, never raw rows."""
    plan = getattr(Q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = max(i for i, line in enumerate(lines) if "quotes.parquet]" in line)
    above = [line for line in lines[:scan] if "Exchange hashpartitioning" in line]
    assert above, plan
    nearest = max(i for i, line in enumerate(lines[:scan]) if "Exchange hashpartitioning" in line)
    between = "\n".join(lines[nearest:scan])
    assert "partial_" in between, between


def test_distinct_counts_read_each_column_by_itself(spark, sf001):
    plan = _plan(Q.distinct_counts(spark, sf001))
    assert "Expand" not in plan
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert len(schemas) == 14 and not any("," in schema for schema in schemas)


def test_ties_are_limited_before_the_shuffle(spark, sf001):
    plan = _plan(Q.top_gainers_with_ties(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2
