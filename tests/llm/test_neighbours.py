"""Near-duplicate vectors against all pairs, on made-up vectors."""

import numpy as np

from bourse.llm import neighbours as N


def plain(rows, threshold=N.THRESHOLD):
    links = {k: set() for k, _, _ in rows}
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    labels = {k: label for k, _, label in rows}
    for a in unit:
        for b in unit:
            if a < b and labels[a] == labels[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= threshold:
                links[a].add(b)
                links[b].add(a)
    least = {}
    for k in sorted(links):
        todo = [k]
        while todo:
            x = todo.pop()
            if x not in least:
                least[x] = k
                todo += links[x]
    return {k: (len(links[k]), least[k], least[k] == k) for k in links}


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = []
    for family in range(60):
        centre = rng.standard_normal(24)
        for _ in range(60 if family == 0 else rng.integers(1, 6)):
            rows.append((centre + 0.09 * rng.standard_normal(24)).tolist())
    rows += [rows[0], rows[0], [2 * x for x in rows[100]]]
    rows = [(int(k), v, int(k) % 50 // 25) for k, v in zip(rng.permutation(len(rows)) * 3, rows, strict=True)]
    rows += [(1, None, 0), (4, [], 0), (7, [0.0] * 24, 0), (10, [None, 1.0], 0), (13, [float("nan"), 1.0], 0), (16, rows[0][1], None),
             (19, [1.0, 0.0], 1), (22, [1e-300, 0.0], 1), (25, [1e300, 1e290], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in N.near_duplicate_vectors(vectors).collect()}
    wanted = plain(rows)
    wanted |= {19: (2, 19, True), 22: (2, 19, False), 25: (2, 19, False)}
    assert got == wanted
    assert N.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_a_dense_group_larger_than_any_list_stays_whole(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(32)
    dense = [(k, (centre + 0.05 * rng.standard_normal(32)).tolist(), 0) for k in range(900)]
    others = [(k, rng.standard_normal(32).tolist(), 0) for k in range(900, 1500)]
    vectors = spark.createDataFrame(dense + others, "vec_id long, embedding array<double>, label int")
    found = N.near_duplicate_vectors(vectors).toPandas().set_index("vec_id")
    assert (found.component_id.sort_index()[:900] == 0).all()
    assert found.n_links.sort_index().tolist() == [899] * 900 + [0] * 600


def test_no_isolated_pair_is_lost_among_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(N, "START_GROUP", 16)
    rng = np.random.default_rng(3)
    units = rng.standard_normal((6000, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    aside = rng.standard_normal((600, 64))
    aside -= (aside * units[:600]).sum(1)[:, None] * units[:600]
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = rng.uniform(0.981, 0.99, 600)[:, None]
    units = np.concatenate([units, cosine * units[:600] + np.sqrt(1 - cosine ** 2) * aside])
    vectors = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    found = N.near_duplicate_vectors(vectors).toPandas().set_index("vec_id").sort_index()
    assert found.component_id.tolist() == [*range(6000), *range(600)]
    assert found.n_links.tolist() == [1] * 600 + [0] * 5400 + [1] * 600


def test_dense_groups_joined_by_a_single_link_are_one(spark):
    rng = np.random.default_rng(4)
    rows = []
    for label in range(12):
        # Two made-up groups around a and b, each within a cone, and one vector of each on the way to the other.
        a, aside = np.linalg.qr(rng.standard_normal((48, 2)))[0].T

        def at(angle, a=a, aside=aside):
            return np.cos(angle) * a + np.sin(angle) * aside

        for centre in (at(0), at(0.55)):
            near = rng.standard_normal((300, 48))
            near /= np.linalg.norm(near, axis=1)[:, None]
            rows += [(v, label) for v in centre + 0.07 * near]
        rows += [(at(0.18), label), (at(0.37), label)]
    vectors = spark.createDataFrame([(k, v.tolist(), label) for k, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    units = np.array([v / np.linalg.norm(v) for v, _ in rows[:602]])
    between = (units[:300] @ units[300:600].T >= N.THRESHOLD).sum()
    assert between == 0 and units[600] @ units[601] >= N.THRESHOLD
    found = N.near_duplicate_vectors(vectors).toPandas().set_index("vec_id").sort_index()
    assert found.component_id.tolist() == [602 * (k // 602) for k in range(len(rows))]
