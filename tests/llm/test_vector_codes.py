"""Vector codes against a plain search over all entries, with made-up vectors."""

import math

import numpy as np
import pytest

from bourse.llm import vector_codes as V


def plain_codes(rows, rounds=4, entries=256):
    kept = sorted((k, [math.floor(1024 * x) for x in v]) for k, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    ids, whole = [k for k, _ in kept], np.array([v for _, v in kept], np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [p[:entries].copy() for p in parts]

    def nearest(part, book):
        squares = ((part[:, None] - book[None]) ** 2).sum(2)
        return squares.argmin(1), squares.min(1)

    for _ in range(rounds):
        for part, book in zip(parts, books, strict=True):
            of = nearest(part, book)[0]
            for entry in np.unique(of):
                book[entry] = part[of == entry].sum(0) // (of == entry).sum()
    found = [nearest(part, book) for part, book in zip(parts, books, strict=True)]
    return {k: ("".join(f"{f[0][i]:02x}" for f in found), int(sum(f[1][i] for f in found))) for i, k in enumerate(ids)}, books


@pytest.mark.parametrize("shape", ["spread", "clustered", "grid", "equal"])
def test_tree_finds_the_nearest_entry_with_ties_to_the_least_number(shape):
    rng = np.random.default_rng(1)
    entries = {"spread": rng.integers(-900, 900, (256, 8)), "grid": rng.integers(0, 3, (256, 8)), "equal": np.ones((40, 8)),
               "clustered": (rng.integers(-5, 5, (16, 8)) * 400)[rng.integers(0, 16, 256)] + rng.integers(-9, 9, (256, 8))}[shape].astype(float)
    queries = np.concatenate([entries[::3], entries[::5] + rng.integers(-3, 4, entries[::5].shape), rng.integers(-2, 1200, (300, 8))]).astype(float)
    squares = ((queries[:, None] - entries[None]) ** 2).sum(2)
    number, square = V.SplitTree(entries).nearest(queries)
    assert number.tolist() == squares.argmin(1).tolist() and square.tolist() == squares.min(1).tolist()


def test_distances_rule_out_subtrees():
    rng = np.random.default_rng(2)
    centres = rng.integers(-5, 5, (16, 8)) * 400.0
    tree = V.SplitTree(np.repeat(centres, 16, 0) + rng.integers(-9, 9, (256, 8)))
    visited = []
    for _, _, _, subtree in tree.subtrees:
        search = subtree._search
        subtree._search = lambda queries, which, *rest, search=search: (visited.append(len(which)), search(queries, which, *rest))
    tree.nearest(centres)
    assert sum(visited) < 3 * len(centres)


def test_codes_match_a_search_over_all_entries(spark):
    rng = np.random.default_rng(3)
    rows = [(k * 3, v.tolist(), k % 3 or None) for k, v in enumerate(rng.standard_normal((600, 16)) / 4)]
    rows += [(1, None, 1), (2, [0.5] * 15 + [None], 1), (4, [float("nan")] + [0.1] * 15, 1), (5, [float("-inf")] + [0.1] * 15, 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumnRenamed("label", "error").repartition(5)
    books = V.learn_codebooks(vectors)
    expected, plain_books = plain_codes(rows)
    assert all((a == b).all() for a, b in zip(books, plain_books, strict=True))
    got = {r.vec_id: (r.code, r.error) for r in V.encode(vectors, books).collect()}
    assert got == expected
    embedding = dict((k, v) for k, v, _ in rows)
    code, error = got[30]
    assert ((np.floor(1024 * np.array(embedding[30])) - 1024 * V.decoded(code, books)) ** 2).sum() == error


def test_short_long_and_huge_vectors(spark):
    rows = [(1, [0.5, 0.25, 1.0]), (2, [0.5, 0.25, 1.0, 0.0, 0.0, 0.0]), (3, []), (4, [1e300, -1e300]), (4, [1e300, -1e300])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded = V.encode(vectors, V.learn_codebooks(vectors)).collect()
    assert sorted(r.vec_id for r in coded) == [1, 2, 3, 4, 4]
    assert {r.error for r in coded} == {0}
    assert coded[0].code == coded[1].code


def test_no_usable_vector(spark):
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    books = V.learn_codebooks(vectors)
    assert V.encode(vectors, books).count() == 0
