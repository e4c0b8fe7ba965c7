"""Exact-size resampling and arrival-order subsets: sizes, membership, repeatability."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bourse.operators import sampling
from bourse.operators.sampling import resample, round_half_even
from bourse.plans import jobs, profile


def _norm_row(r):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)


def _rows(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


@pytest.mark.parametrize("factor", [0.125, 0.5, 2.0])
def test_resample_has_exact_size_and_only_source_rows(spark, odd, factor):
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    n = quotes.count()
    out = resample(quotes, factor, seed=42)
    got = _rows(out)
    assert sum(got.values()) == round_half_even(n * factor)
    assert set(got) <= set(_rows(quotes))


def test_resample_ignores_partitioning(spark, sf0001):
    quotes = spark.read.parquet(f"{sf0001}/quotes.parquet")
    a = _rows(resample(quotes, 0.5, seed=7))
    b = _rows(resample(quotes.repartition(5), 0.5, seed=7))
    c = _rows(resample(quotes.repartition(3, "date"), 0.5, seed=8))
    assert a == b
    assert a != c


def test_small_resamples_round_half_to_even(spark):
    # Five made-up rows, resampled at 0.5 and at 2.
    df = spark.createDataFrame([(i,) for i in range(5)], "x int")
    assert resample(df, 0.5).count() == 2
    assert resample(df, 2.0).count() == 10
    assert resample(df, 0.1).count() == 0


def test_hot_copies_are_drawn_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(sampling, "PART_ROWS", 128)
    monkeypatch.setattr(sampling, "BUCKET_ROWS", 1000)
    # One made-up row repeated 3000 times beside rows that only differ in where they hold NULL.
    rows = [(1, "hot")] * 3000 + [(i, None) for i in range(500)] + [(None, str(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v string")
    got = _rows(resample(df, 1.5))
    assert sum(got.values()) == 6000 and set(got) <= set(rows)
    assert 4300 < got[1, "hot"] < 4700
    assert 650 < sum(n for (k, _), n in got.items() if k is None) < 850


def test_several_resamples_scan_the_rows_twice(spark, sf0001):
    quotes = spark.read.parquet(f"{sf0001}/quotes.parquet")
    sizes = profile.resample_sizes(quotes)
    plan = sizes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("quotes.parquet]") == 1  # the other scan has counted them already
    n = quotes.count()
    assert {r.size_label: r["count"] for r in sizes.groupBy("size_label").count().collect()} == {
        int(f * 2048): round_half_even(n * f) for f in profile.RESAMPLE_FACTORS}
    assert _rows(sizes.where("size_label = 1024").drop("size_label")) == _rows(resample(quotes, 0.5))


def test_resample_files_are_much_smaller_than_their_text(spark, sf0001, scratch):
    quotes = spark.read.parquet(f"{sf0001}/quotes.parquet")
    path = jobs.resample_sizes_job(quotes, f"{scratch}/resamples")
    files = [f for f in Path(path).glob("size_label=*/*") if ".csv" in f.name and not f.name.startswith(".")]
    text = spark.read.text(path).agg(F.sum(F.length("value") + 1)).first()[0]
    assert sum(f.stat().st_size for f in files) < text / 3
    assert _rows(jobs.read_resamples(spark, path)) == _rows(profile.resample_sizes(quotes))


def test_draws_of_all_factors_take_one_row_for_each_distinct_row(spark):
    # Made-up rows, one of them ten times.
    df = spark.createDataFrame([(i,) for i in range(90)] + [(0,)] * 9, "x int")
    counted = sampling._keyed(df).groupBy("_key_1", "_key_2").agg(F.count(F.lit(1)).alias("_rows"))
    draws = sampling._draws(counted, [0.5, 2, 4], 42).toPandas()
    assert len(draws) <= 90 and not draws.duplicated(["_key_1", "_key_2"]).any()
    assert draws[["_times_0", "_times_1", "_times_2"]].sum().tolist() == [50, 198, 396]


def test_resample_draws_are_roughly_uniform(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "x int")
    counts = Counter(r.x for r in resample(df, 2000.0, seed=1).collect())
    assert sum(counts.values()) == 20000
    assert all(1700 < c < 2300 for c in counts.values())


def test_head_rows_is_a_prefix_of_arrival_order(spark, odd):
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    first = profile.head_rows(quotes, n=5).collect()
    assert len(first) == 5
    stamps = [r.received_at for r in first]
    assert stamps == sorted(stamps)
    assert profile.head_rows(quotes, n=10 ** 9).count() == quotes.count()


def test_head_rows_cutoff_matches_plain_top_n(spark, odd):
    quotes = spark.read.parquet(f"{odd}/quotes.parquet")
    order = profile.ARRIVAL_ORDER
    plain = quotes.orderBy(*[F.asc_nulls_first(c) for c in order])
    for n in (1, 5, 777, 20000):
        got = [_norm_row(r) for r in sampling.head_rows(quotes, n, order, candidate_cap=2 * n).collect()]
        want = [_norm_row(r) for r in plain.limit(n).collect()]
        assert got == want


def test_head_rows_refines_a_crowded_key(spark):
    # Made-up rows: 3000 share one day, 50 others spread out; refinement must still be exact.
    rows = [(i % 7, dt.date(2005, 1, 3)) for i in range(3000)] + [(i, dt.date(2004, 1, 1) + dt.timedelta(days=i)) for i in range(50)]
    df = spark.createDataFrame(rows, "v int, d date")
    got = sampling.head_rows(df, 60, ["d", "v"], candidate_cap=20).collect()
    assert [tuple(r) for r in got] == sorted(rows, key=lambda r: (r[1], r[0]))[:60]
