"""Approximate queries within their error bounds; components, clusters and imputation on planted data."""

from __future__ import annotations

import math
import random

import pytest

from bourse import queries as Q
from bourse.operators.components import connected_components
from bourse.plans import analytics, pairs
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ticker_estimate_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, exact = duckdb_rows(root, """
        SELECT CAST(year(date) AS INTEGER), count(DISTINCT ticker), count(*) FROM quotes
        WHERE ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND date IS NOT NULL GROUP BY 1""")
    want = {y: (d, n) for y, d, n in exact}
    got = {r.year: (r.ticker_estimate, r.rows_exact) for r in Q.approx_tickers_per_year(spark, root).collect()}
    assert set(got) == set(want)
    for y, (est, rows) in got.items():
        assert rows == want[y][1]
        assert abs(est - want[y][0]) <= 0.05 * want[y][0]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_change_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, rows = duckdb_rows(root, f"""
        WITH m AS ({pairs.MONTHLY_CHANGE_SQL})
        SELECT l.sector, m.pct_change FROM m JOIN listings l USING (ticker)
        WHERE m.pct_change IS NOT NULL AND l.sector IS NOT NULL AND l.sector <> '' AND l.sector <> 'N/A'""")
    values = {}
    for sector, v in rows:
        values.setdefault(sector, []).append(v)
    got = {r.sector: r for r in Q.approx_change_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for sector, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[sector].n == n
        for q, v in ((0.5, got[sector].p50), (0.9, got[sector].p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_fast_pairs_are_true_pairs_with_recall(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    truth = {(r.ticker_1, r.ticker_2): r for r in Q.similar_pairs(spark, root).collect()}
    got = {(r.ticker_1, r.ticker_2): r.max_gap for r in Q.approx_similar_pairs(spark, root).collect()}
    assert set(got) <= set(truth)
    assert len(got) >= 0.95 * len(truth)
    for k, gap in got.items():
        diffs = [abs(m.pct_1 - m.pct_2) for m in truth[k].months]
        assert gap == max(diffs) and gap <= 1.0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_pair_components_match_recursive_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(Q.pair_components(spark, root), root, analytics.PAIR_COMPONENTS_SQL)


def test_components_follow_chains(spark):
    # A made-up chain a-b-c-d (not transitive pairs), a triangle and a lone edge.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "z"), ("x", "z"), ("p", "q")]
    for i in range(40):
        edges.append((f"n{i:02d}", f"n{i + 1:02d}"))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert {got[v] for v in "abcd"} == {"a"}
    assert {got[v] for v in "xyz"} == {"x"}
    assert got["q"] == "p"
    assert {got[f"n{i:02d}"] for i in range(41)} == {"n00"}


def test_profile_clusters_recover_planted_groups(spark):
    # Made-up monthly changes: three groups of tickers around three distinct profiles.
    rnd = random.Random(3)
    centres = [[0.0] * 12, [10.0] * 12, [(-1) ** m * 8.0 for m in range(12)]]
    rows = []
    for g, c in enumerate(centres):
        for t in range(15):
            for m in range(12):
                rows.append((f"G{g}T{t}", m + 1, c[m] + rnd.uniform(-0.5, 0.5)))
    monthly = spark.createDataFrame(rows, "ticker string, month int, pct_change double")
    got = {r.ticker: r.cluster for r in analytics.profile_clusters(monthly, k=3).collect()}
    for g in range(3):
        assert len({got[f"G{g}T{t}"] for t in range(15)}) == 1
    assert len(set(got.values())) == 3


def test_sector_model_beats_chance_on_held_out_tickers(spark):
    # Made-up per-ticker features where the sector drives volatility and price level.
    rnd = random.Random(5)
    sectors = ["Energy", "Finance", "Tech"]
    rows = []
    for i in range(300):
        s = i % 3
        rows.append((f"T{i}", sectors[s], s + rnd.gauss(0, 0.3), 1.0, 10.0, 0.0, 0.02 * (s + 1), 5.0,
                     0.0, 2.0 * (s + 1) + rnd.gauss(0, 0.3), 1.0))
    cols = "ticker string, sector string, " + ", ".join(f"{c} double" for c in analytics.FEATURES)
    df = spark.createDataFrame(rows, cols)
    train, test = df.randomSplit([0.75, 0.25], seed=11)
    model = analytics.fit_sector_model(train)
    scored = model.transform(test).collect()
    accuracy = sum(r.predicted_sector == r.sector for r in scored) / len(scored)
    assert accuracy > 0.9


def test_sector_model_evaluation_reports_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    quotes = spark.read.parquet(f"{root}/quotes.parquet")
    listings = spark.read.parquet(f"{root}/listings.parquet")
    result = analytics.evaluate_sector_model(quotes, listings)
    assert result["test_rows"] > 0
    assert 0.0 <= result["accuracy"] <= 1.0 and 0.0 <= result["majority_accuracy"] <= 1.0
