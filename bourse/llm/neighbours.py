"""Near-duplicate embeddings by descent in a graph of nearest neighbours.

Every distinct vector keeps a short list of its most similar vectors.  The first
lists come from vectors that random projections put close together.  Then, round
after round, the neighbours of a vector are compared with each other, since
neighbours of neighbours tend to be neighbours, and every list keeps the best.

A list whose vectors all link with its owner is saturated: in a dense place the
best few are a small circle that knows nobody else.  Such a list gets longer, by
links drawn evenly from all those found, which tie the circles together.

Links at or above the threshold join vectors into components.  A vector in a
dense place may have more links than its list has room for; so the lists grow to
the whole component at the end: its members are compared with each other in
blocks, which spread over tasks, and only counts leave a block.

Descent cannot reach a pair of vectors that no list leads to.  So once the lists
hold hardly any new link, all vectors are put in fresh orders by new projections,
and every link between two components found there joins them.  Recall is audited
on the way: some vectors get a made-up partner just within the threshold, and the
share of these pairs that an order shows tells how many orders are enough.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.components import connected_components
from bourse.session import checkpoint_root

THRESHOLD = 0.98
LIST_LENGTH, DRAWN_LINKS = 8, 8
# So many orders by projection are searched at a time.
PROJECTION_BITS, ORDERS = 48, 3
START_GROUP, HUB_GROUP, BLOCK = 512, 64, 1024
# Vectors of either kind, in dense places and elsewhere, on which the search for links between components is measured.
CONTROLS = 500
# The search ends once no more links than this are expected to be unseen.
MOST_UNSEEN = 0.01
# Lists count as settled once a round adds less than this share to their links.
SETTLED = 0.01


def _runs(batches, *keys: str):
    """The rows of sorted batches as one table for each run of equal keys."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        if not len(table):
            continue
        new = np.zeros(len(table), bool)
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(new).tolist()]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-1])
    if held is not None and len(held):
        yield held


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, space, unit`` of all rows.

    ``unit`` is the vector at length 1, as bytes; it is NULL for vectors that link
    with nothing: NULL or zero ones, such with NULL or non-finite parts, and those
    without a label.  ``space`` has the label and the number of dimensions.
    """
    def run(batches):
        for batch in batches:
            units, spaces = [], []
            for label, parts in zip(batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
                v = np.array(parts.values.to_numpy(zero_copy_only=False), np.float64) if parts.is_valid else np.zeros(0)
                largest = np.abs(v).max(initial=0)
                if label is None or not (np.isfinite(v).all() and largest > 0):
                    units.append(None)
                    spaces.append(None)
                    continue
                v = v / largest
                v /= np.sqrt(v @ v)
                units.append(v.tobytes())
                spaces.append(f"{label}/{len(v)}")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(spaces, pa.string()), pa.array(units, pa.binary())],
                                             ["vec_id", "space", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding", "label").mapInArrow(
        run, "vec_id long, space string, unit binary")


EDGE = "a long, b long, similarity double, draw long"
# Odd constants that mix two node numbers into one draw.
MIX_A, MIX_B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


def _draws(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each pair that looks random and is the same in every run."""
    mixed = (a.astype(np.uint64) * MIX_A) ^ (b.astype(np.uint64) * MIX_B)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX_B
    return (mixed >> np.uint64(1)).astype(np.int64)


def _best_pairs(nodes: np.ndarray, units: np.ndarray, floor: np.ndarray, threshold: float) -> list[np.ndarray]:
    """For each vector its most similar others, as far as they beat its ``floor``, and some drawn links."""
    similarity = units @ units.T
    np.fill_diagonal(similarity, -2)
    most = min(LIST_LENGTH, len(nodes) - 1)
    if most < 1:
        return [nodes[:0], nodes[:0], floor[:0], nodes[:0]]
    best = np.argpartition(-similarity, most - 1, 1)[:, :most]
    found = np.take_along_axis(similarity, best, 1)
    row, column = np.nonzero(found > floor[:, None])
    column = best[row, column]
    links = similarity >= threshold
    full = np.flatnonzero(links.sum(1) > most)
    if len(full):
        draws = np.where(links[full], _draws(nodes[full, None], nodes[None, :]), np.iinfo(np.int64).max)
        drawn = np.argpartition(draws, most - 1, 1)[:, :DRAWN_LINKS]
        row, column = np.concatenate([row, np.repeat(full, drawn.shape[1])]), np.concatenate([column, drawn.ravel()])
    return [nodes[row], nodes[column], similarity[row, column], _draws(nodes[row], nodes[column])]


def _edges(found: list) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "similarity", "draw"])


def _compared(rows: DataFrame, keys: list[str], group: int, threshold: float) -> DataFrame:
    """Pairs among the rows of each key, which lie together and in order; long runs are cut into groups."""
    def run(batches):
        found, size = [], 0
        for table in _runs(batches, *keys):
            node, units, floor = table["node"].to_numpy(), _matrix(table["unit"]), table["floor"].to_numpy()
            for start in range(0, len(node), group):
                part = slice(start, start + group)
                found.append(_best_pairs(node[part], units[part], floor[part], threshold))
                size += len(found[-1][0])
            if size > 50_000:
                yield _edges(found)
                found, size = [], 0
        if found:
            yield _edges(found)

    return rows.mapInArrow(run, EDGE)


def _in_orders(nodes: DataFrame, turns: range) -> DataFrame:
    """The rows once for each ``turn``, sorted so that similar vectors lie close together; each turn has another order."""
    def run(batches):
        planes = {}
        for batch in batches:
            units = batch.column("unit")
            sizes = pc.binary_length(units).to_numpy(zero_copy_only=False) // 8
            places = np.zeros((len(turns), len(batch)), np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                matrix = _matrix(units.take(pa.array(rows)))
                for k, turn in enumerate(turns):
                    if (turn, size) not in planes:
                        planes[turn, size] = np.random.default_rng([turn, size]).standard_normal((size, PROJECTION_BITS))
                    places[k, rows] = (matrix @ planes[turn, size] > 0) @ (1 << np.arange(PROJECTION_BITS))
            for turn, place in zip(turns, places, strict=True):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place), pa.array(np.full(len(batch), turn))],
                                                 [*batch.schema.names, "place", "turn"])

    columns = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    order = ["turn", "space", "place", "node"]
    return nodes.mapInArrow(run, f"{columns}, place long, turn long").repartitionByRange(*order).sortWithinPartitions(*order)


def _first_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of vectors that lie close together in one of several orders by projection."""
    rows = nodes.select("space", "node", "unit", F.lit(-1.0).alias("floor"))
    return _compared(_in_orders(rows, range(ORDERS)), ["turn", "space"], START_GROUP, threshold)


def _ties(rows: DataFrame, keys: list[str], group: int, threshold: float) -> DataFrame:
    """``a, b``: components with a link between them, among the rows of each key, which lie together; long runs are cut into groups."""
    def run(batches):
        for table in _runs(batches, *keys):
            for start in range(0, len(table), group):
                part = table.slice(start, group)
                names, component = np.unique(part["component"].to_numpy(), return_inverse=True)
                if len(names) > 1:
                    units = _matrix(part["unit"])
                    first, second = np.nonzero((units @ units.T >= threshold) & (component[:, None] < component))
                    if len(first):
                        pairs = np.unique(component[first] * len(names) + component[second])
                        yield pa.RecordBatch.from_arrays([pa.array(names[pairs // len(names)]), pa.array(names[pairs % len(names)])], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long").distinct()


def _joined(components: DataFrame, ties: DataFrame) -> DataFrame:
    """``node, component`` after ``ties`` between components."""
    joined = connected_components(ties, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return components.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component")).checkpoint()


def _controls(rows: DataFrame, threshold: float) -> DataFrame:
    """Made-up partners for some vectors, each linked with its vector by just the threshold and a component of its own.

    ``dense`` marks those whose vector is in a large component.
    """
    def run(batches):
        for batch in batches:
            units = []
            for node, unit in zip(batch.column("node").to_pylist(), batch.column("unit").to_pylist(), strict=True):
                own = np.frombuffer(unit)
                aside = np.random.default_rng(abs(node)).standard_normal(len(own))
                aside -= (aside @ own) * own
                length = np.sqrt(aside @ aside)
                least = min(threshold + 1e-9, 1.0)
                units.append((least * own + np.sqrt(1 - least**2) / length * aside if len(own) > 1 else own).tobytes())
            yield batch.set_column(batch.schema.get_field_index("unit"), "unit", pa.array(units, pa.binary()))

    sizes = rows.groupBy("component").agg((F.count(F.lit(1)) > LIST_LENGTH + DRAWN_LINKS).alias("dense"))
    drawn = [rows.join(sizes.where(F.col("dense") == dense), "component").orderBy(F.hash("node"), "node").limit(CONTROLS) for dense in (True, False)]
    names = F.xxhash64("node", F.lit("control"))
    return reduce(DataFrame.unionByName, drawn).select("space", "node", "unit", "dense").mapInArrow(
        run, "space string, node long, unit binary, dense boolean").select("space", names.alias("node"), "unit", names.alias("component"), "dense").checkpoint()


def _join_by_fresh_orders(nodes: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``node, component`` once fresh orders by projection have most likely shown every link between two components.

    How likely an order shows a link is measured on the controls, which take part
    in it.  From that, and from the number of components with links, follows how
    many links can be expected to be still unseen after so many orders.
    """
    rows = nodes.select("space", "node", "unit").join(components, "node")
    controls = _controls(rows, threshold)
    planted = {r.dense: r["count"] for r in controls.groupBy("dense").count().collect()}
    if not planted:
        return components
    placed = rows.unionByName(controls.drop("dense")).checkpoint()
    control = F.broadcast(controls.select("component", "dense"))  # at most CONTROLS of either kind
    linked = components.groupBy("component").count().where("count > 1").count()
    seen, found = dict.fromkeys(planted, 0), []
    while True:
        first = (len(found) + 1) * ORDERS
        ties = _ties(_in_orders(placed, range(first, first + ORDERS)), ["turn", "space"], START_GROUP, threshold).checkpoint()
        ends = ties.select(F.explode(F.array("a", "b")).alias("component")).distinct()
        for r in ends.join(control, "component").groupBy("dense").count().collect():
            seen[r.dense] += r["count"]
        found.append(ties.join(control, ties.a == control.component, "left_anti").join(control, ties.b == control.component, "left_anti"))
        linked += found[-1].count()
        missed = max(1 - seen[dense] / (n * len(found)) for dense, n in planted.items())
        if (linked + 1) * missed**len(found) <= MOST_UNSEEN:
            break
    ties = reduce(DataFrame.unionByName, found)
    return components if ties.isEmpty() else _joined(components, ties)


def _shortened(edges: DataFrame, threshold: float) -> DataFrame:
    """The ``LIST_LENGTH`` most similar neighbours of every vector, and ``DRAWN_LINKS`` drawn from its links."""
    # The same pair may differ in its last bits between two products of matrices.
    single = edges.repartition("a").groupBy("a", "b").agg(F.max("similarity").alias("similarity"), F.first("draw").alias("draw"))
    found = single.groupBy("a").agg(
        F.sort_array(F.collect_list(F.struct("similarity", "b", "draw")), asc=False).alias("best"),
        F.sort_array(F.collect_list(F.when(F.col("similarity") >= threshold, F.struct("draw", "similarity", "b")))).alias("links"))
    drawn = F.transform(F.slice("links", 1, DRAWN_LINKS), lambda x: F.struct(x["similarity"], x["b"], x["draw"]))
    return found.select("a", F.inline(F.array_union(F.slice("best", 1, LIST_LENGTH), drawn)).alias("similarity", "b", "draw")).select(
        "a", "b", "similarity", "draw")


def _descend(edges: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare the neighbours of every vector with each other and keep the best."""
    both = edges.select(F.col("a").alias("hub"), F.col("b").alias("node")).unionByName(
        edges.select(F.col("b").alias("hub"), F.col("a").alias("node"))).distinct()
    floor = edges.groupBy(F.col("a").alias("node")).agg(F.min("similarity").alias("floor"))
    state = nodes.select("node", "unit").join(floor, "node")
    around = both.join(state, "node").repartition("hub").sortWithinPartitions("hub")
    return _shortened(edges.unionByName(_compared(around, ["hub"], HUB_GROUP, threshold)), threshold)


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: how many vectors of its component each vector links with, copies of others included."""
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.select("component", "node", "unit", "copies", "block", other.alias("other")).select(
        "component", "node", "unit", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    keys = ["component", "low", "high"]

    def run(batches):
        for table in _runs(batches, *keys):
            node, copies, first = table["node"].to_numpy(), table["copies"].to_numpy(), table["block"].to_numpy() == table["low"][0].as_py()
            units = _matrix(table["unit"])
            if table["low"][0] == table["high"][0]:
                near = units @ units.T >= threshold
                np.fill_diagonal(near, False)
                links = near @ copies
            else:
                near = units[first] @ units[~first].T >= threshold
                links = np.empty(len(node), np.int64)
                links[first], links[~first] = near @ copies[~first], copies[first] @ near
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links)], ["node", "links"])

    return (placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors link if their labels are equal and their cosine is at least
    ``threshold``.  ``n_links`` counts the rows linked directly, ``component_id`` is
    the smallest id reachable by links, and ``kept`` marks the vector that has it.
    Vectors that link with nothing are components of their own.  A row with a NULL
    id takes part in links but gives no component its name.
    """
    checkpoint_root(vectors.sparkSession)
    rows = unit_vectors(vectors).withColumn("node", F.xxhash64("space", "unit")).checkpoint()
    nodes = (rows.where("unit IS NOT NULL").groupBy("node").agg(
        F.first("space").alias("space"), F.first("unit").alias("unit"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")).checkpoint())
    edges = _shortened(_first_pairs(nodes, threshold), threshold).checkpoint()
    linked = F.col("similarity") >= threshold
    before, links = -1, edges.where(linked).count()
    while links - before > SETTLED * links:
        before = links
        edges = _descend(edges, nodes, threshold).checkpoint()
        links = edges.where(linked).count()
    components = nodes.select("node").join(connected_components(edges.where(linked), "a", "b"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")).checkpoint()
    components = _join_by_fresh_orders(nodes, components, threshold)
    several = components.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("component")
    members = nodes.join(components.join(several, "component"), "node").select("node", "unit", "copies", "component", "least_id").checkpoint()
    named = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    grouped = members.select("node", "component").join(named, "component").join(_link_counts(members, threshold), "node").select(
        "node", "component_id", "links")
    found = nodes.select("node", "copies", "least_id").join(grouped, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "least_id").alias("component_id"))
    alone = rows.where("unit IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where("unit IS NOT NULL").select("vec_id", "node").join(found, "node").select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
