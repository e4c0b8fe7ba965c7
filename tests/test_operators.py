"""Operators on small made-up frames, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

from bourse.operators.cleaning import drop_malformed, in_years
from bourse.operators.reshape import melt, pivot_months
from bourse.operators.similarity import band_self_join, similarity_self_join


def test_band_self_join_equals_brute_force(spark):
    rnd = random.Random(1)
    rows = [(f"T{i:03d}", m, round(rnd.uniform(-5, 5), rnd.choice([0, 1, 2, 6]))) for i in range(60) for m in (1, 2)]
    rows += [("Z1", 1, 1.0), ("Z2", 1, 2.0), ("Z3", 1, None)]
    df = spark.createDataFrame(rows, "id string, g int, v double")
    for tol in (0.0, 0.25, 1.0):
        got = {(r.g, r.id_1, r.id_2) for r in band_self_join(df, "id", ["g"], "v", tol).collect()}
        want = {(g1, a, b) for a, g1, x in rows for b, g2, y in rows
                if g1 == g2 and a < b and x is not None and y is not None and abs(x - y) <= tol}
        assert got == want


def test_similarity_join_equals_brute_force_in_many_dimensions(spark):
    rnd = random.Random(2)
    profiles = [(f"P{i:03d}", [round(rnd.gauss(0, 1.5), 3) for _ in range(5)]) for i in range(120)]
    df = spark.createDataFrame(profiles, "id string, vals array<double>")
    for dims in (1, 3, 5):
        got = {(r.id_1, r.id_2) for r in similarity_self_join(df, "id", "vals", 1.0, grid_dims=dims).collect()}
        want = {(a, b) for a, x in profiles for b, y in profiles
                if a < b and all(abs(p - q) <= 1.0 for p, q in zip(x, y))}
        assert got == want


def test_pivot_months_fills_blanks(spark):
    df = spark.createDataFrame([("A", 1, "GEN: x"), ("A", 3, "MAR: y"), ("B", 12, "DIC: z")],
                               "k string, month int, cell string")
    out = {r.k: r for r in pivot_months(df, ["k"], "cell").collect()}
    assert out["A"]["1"] == "GEN: x" and out["A"]["2"] == "" and out["B"]["12"] == "DIC: z"
    assert len(out["A"]) == 13


def test_melt_keeps_blank_cells(spark):
    df = spark.createDataFrame([("spark", 1, 0.5, None)], "tech string, job int, a double, b double")
    rows = sorted(map(tuple, melt(df, ["tech", "job"], {"a": 1.5, "b": 2.5}, "size", "minutes").collect()))
    assert rows == [("spark", 1, 1.5, 0.5), ("spark", 1, 2.5, None)]


def test_drop_malformed_and_year_range(spark):
    df = spark.createDataFrame([("A", 1.0, dt.date(2008, 12, 31)), ("B", float("nan"), dt.date(2009, 1, 1)),
                                ("C", None, dt.date(2018, 12, 31)), ("D", 2.0, dt.date(2019, 1, 1)),
                                ("E", 3.0, dt.date(2009, 6, 1))], "t string, close double, date date")
    assert [r.t for r in drop_malformed(df, ["t", "close"]).collect()] == ["A", "D", "E"]
    assert sorted(r.t for r in in_years(df, 2009, 2018).collect()) == ["B", "C", "E"]


def test_broadcast_only_below_the_bound(spark):
    from bourse.operators import joins

    small = spark.range(10).withColumnRenamed("id", "k")
    fact = spark.range(100).withColumnRenamed("id", "k")

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(joins.lookup_join(fact, small, "k"))
    old = joins.BROADCAST_MAX_ROWS
    joins.BROADCAST_MAX_ROWS = 5
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert "BroadcastHashJoin" not in plan(joins.lookup_join(fact, small, "k"))
    finally:
        joins.BROADCAST_MAX_ROWS = old
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
