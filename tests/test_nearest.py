"""The k nearest profiles against a search over all pairs of made-up profiles."""

from __future__ import annotations

import random

import pytest

from bourse import queries as Q
from bourse.operators import nearest


def plain_nearest(rows, k):
    out = []
    for name, values in rows:
        gaps = sorted((max(abs(a - b) for a, b in zip(values, other)), n) for n, other in rows if n != name)
        out += [(name, i + 1, n, gap) for i, (gap, n) in enumerate(gaps[:k])]
    return sorted(out)


def profiles(kind, rng):
    if kind == "spread":
        values = [[rng.gauss(0, 5) for _ in range(4)] for _ in range(150)]
    elif kind == "ties":
        values = [[float(rng.randint(0, 3)) for _ in range(4)] for _ in range(150)]
    elif kind == "outliers":
        values = [[rng.gauss(0, 0.01) for _ in range(4)] for _ in range(140)] + [[1000.0 * i] * 4 for i in range(6)]
    elif kind == "copies":
        values = [[1.0, 2.0, 3.0, 4.0]] * 60 + [[rng.gauss(0, 5) for _ in range(4)] for _ in range(60)]
    else:
        values = [[float(i)] * 4 for i in range(int(kind))]
    return [(f"T{rng.random():.6f}", v) for v in values]


@pytest.mark.parametrize("kind", ["spread", "ties", "outliers", "copies", "1", "2", "4"])
def test_neighbours_match_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(nearest, "CELL_MATES", 8)
    rows = profiles(kind, random.Random(kind))
    df = spark.createDataFrame([*rows, ("bad", [float("inf")] * 4)], "name string, profile array<double>")
    got = nearest.nearest_neighbours(df, "name", "profile", 5)
    assert sorted(map(tuple, got.collect())) == plain_nearest(rows, 5)


def test_no_profile_gives_no_neighbour(spark):
    df = spark.createDataFrame([], "name string, profile array<double>")
    assert nearest.nearest_neighbours(df, "name", "profile", 5).count() == 0


def test_pairs_within_the_threshold_are_the_similar_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    similar = {frozenset((r.ticker_1, r.ticker_2)) for r in Q.similar_pairs(spark, root).collect()}
    near = {frozenset((r.ticker, r.neighbour)) for r in Q.nearest_tickers(spark, root).where("gap <= 1.0").collect()}
    assert similar == near
