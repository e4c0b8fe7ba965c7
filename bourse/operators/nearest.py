"""The k nearest others of every profile, without comparing all pairs.

Two profiles are as far apart as their largest element-wise difference.  The
search starts with a small radius and finds all partners within it by a grid
join.  A profile that has ``k`` of them is done, since nobody nearer can be
missing.  The others search again with twice the radius.

Equal profiles are searched once, as one point that names its least ids.  So a
group of copies of any size costs no more than one profile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.similarity import cell_width, chebyshev, own_cell, probe_cells
from bourse.session import checkpoint_root

# The first radius is the largest at which a point shares its grid cell with so many others on average.
CELL_MATES = 32
# Tasks that share the points of one cell.
SALTS = 16


def _cells(radius: float, dims: int) -> list:
    return [own_cell(F.get("values", F.lit(i)), cell_width(radius)).alias(f"c{i}") for i in range(dims)]


def _first_radius(points: DataFrame, span: float, dims: int) -> float:
    """The largest of ``span``, a quarter of it and so on that leaves few points to a cell."""
    radii = [span / 4**i for i in range(12)]
    cells = points.select(F.inline(F.array(*(F.struct(F.lit(r).alias("radius"), *_cells(r, dims)) for r in radii))))
    crowded = cells.groupBy("radius", *(f"c{i}" for i in range(dims))).count().groupBy("radius").agg(
        (F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("mates"))
    return max((r.radius for r in crowded.where(F.col("mates") <= CELL_MATES).collect()), default=radii[-1])


def _within(left: DataFrame, points: DataFrame, radius: float, dims: int) -> DataFrame:
    """``point, gap, ids``: all points within the radius of each point of ``left``, itself included."""
    others = points.select("ids", F.col("values").alias("others"), *_cells(radius, dims),
                           F.pmod(F.hash("point"), F.lit(SALTS)).alias("salt"))
    for i in range(dims):
        left = left.withColumn(f"c{i}", F.explode(probe_cells(F.get("values", F.lit(i)), radius, cell_width(radius))))
    left = left.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    near = left.join(others, [*(f"c{i}" for i in range(dims)), "salt"])
    return near.select("point", chebyshev(F.col("values"), F.col("others")).alias("gap"), "ids").where(F.col("gap") <= radius)


def nearest_neighbours(profiles: DataFrame, id_col: str, values: str, k: int, grid_dims: int = 3) -> DataFrame:
    """``id, position, neighbour, gap``: for each profile the ``k`` others with the smallest gaps, nearest first.

    ``values`` is an array of doubles, equally long in all rows; profiles with an
    infinite or NaN element take no part.  Of equal gaps the lesser neighbour comes
    first.  With fewer than ``k`` others, all are listed.
    """
    checkpoint_root(profiles.sparkSession)
    base = profiles.where(F.forall(values, lambda x: F.abs(x) < float("inf"))).select(
        F.col(id_col).alias("id"), F.col(values).alias("values")).checkpoint()
    copies = Window.partitionBy("values").orderBy("id")
    points = (base.withColumn("rank", F.row_number().over(copies)).where(F.col("rank") <= k + 1)
              .groupBy("values").agg(F.array_sort(F.collect_list("id")).alias("ids"))
              .withColumn("point", F.get("ids", F.lit(0))).checkpoint())
    low, high = points.agg(F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    span = (high - low if points.count() > 1 else 0.0) or 1.0
    radius = _first_radius(points, span, grid_dims)
    by_gap = Window.partitionBy("point").orderBy("gap", "neighbour")
    left, found = points.select("point", "values"), []
    while True:
        # One more than k, as each profile also finds itself.
        near = (_within(left, points, radius, grid_dims).select("point", "gap", F.explode("ids").alias("neighbour"))
                .withColumn("rank", F.row_number().over(by_gap)).where(F.col("rank") <= k + 1).checkpoint())
        full = near.where(F.col("rank") == k + 1).select("point")
        found.append(near if radius >= span else near.join(full, "point", "left_semi"))
        left = left.join(full, "point", "left_anti").checkpoint()
        if radius >= span or left.isEmpty():
            break
        radius = min(2 * radius, span)
    lists = reduce(DataFrame.unionByName, found).groupBy("point").agg(
        F.array_sort(F.collect_list(F.struct("gap", "neighbour"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("id")), 1, k)
    return (base.join(points.select("values", "point"), "values").join(lists, "point")
            .select("id", F.posexplode(others).alias("position", "near"))
            .select("id", (F.col("position") + 1).alias("position"), "near.neighbour", "near.gap"))
