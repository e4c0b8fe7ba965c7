"""Data-quality, profiling, subset and reshaping queries against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse import queries as Q
from bourse.plans import jobs, profile, quality
from bourse.sources import files
from bourse.sources.tables import QUOTES_SCHEMA, read_listings, read_quotes
from tests.compare import assert_same_rows

CASES = [
    ("dedup_quotes", quality.DEDUP_QUOTES_SQL, False),
    ("quote_validation", quality.QUOTE_VALIDATION_SQL, False),
    ("orphan_tickers", quality.ORPHAN_TICKERS_SQL, False),
    ("late_quotes", quality.LATE_QUOTES_SQL, False),
    ("null_counts", profile.NULL_COUNTS_SQL, False),
    ("distinct_counts", profile.DISTINCT_COUNTS_SQL, False),
    ("duplicate_count", profile.DUPLICATE_COUNT_SQL, False),
    ("table_shape", profile.TABLE_SHAPE_SQL, False),
    ("head_rows", profile.HEAD_ROWS_SQL, True),
    ("timings_long", profile.TIMINGS_LONG_SQL, False),
    ("data_profile_job", profile.DATA_PROFILE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql, ordered):
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(Q, name)(spark, root), root, sql, ordered=ordered)


def test_small_subset_is_taken_from_the_large_one(spark, sf001, scratch, monkeypatch):
    head, plans = profile.head_rows, []

    def noted(quotes, n):
        plans.append(quotes._jdf.queryExecution().executedPlan().toString())
        return head(quotes, n)

    monkeypatch.setattr(profile, "head_rows", noted)
    quotes = read_quotes(spark, sf001)
    jobs.data_profile_job(quotes, read_listings(spark, sf001), scratch)
    assert ["quotes.parquet" in plan for plan in plans] == [True, False]
    assert files.read_csv(spark, f"{scratch}/quotes_head_5", QUOTES_SCHEMA).collect() == head(quotes, 5).collect()


@pytest.mark.parametrize("count", [0, 3, 9])
def test_small_subset_of_few_odd_rows(spark, sf001, scratch, count):
    late, early = dt.datetime(2015, 1, 3), dt.datetime(2015, 1, 2)
    rows = [("B", received, None, close) for received in (late, None, early) for close in (None, 2.0, 2.0)][:count]
    quotes = spark.createDataFrame([(t, c, c, c, c, c, None, d, r) for t, r, d, c in rows], QUOTES_SCHEMA)
    jobs.data_profile_job(quotes, read_listings(spark, sf001), scratch)
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or early, r[3] is not None))[:5]
    got = files.read_csv(spark, f"{scratch}/quotes_head_5", QUOTES_SCHEMA).collect()
    assert [(r.ticker, r.received_at, r.date, r.close) for r in got] == expected
