"""Band and similarity self-joins without enumerating all pairs.

Both joins put every value in a grid cell of width ``w = 2 * tolerance`` and
send each probe row only to the (one or two) cells per dimension that a value
within the tolerance can fall in.  The pair test then runs on the equi-joined
candidates.  This is exact: a pair within the tolerance in every grid
dimension always shares a probed cell, and a pair meets in at most one cell, so
no de-duplication is needed.  The join is an ordinary shuffle equi-join.  Many
values may share a cell, so its probe rows are dealt over several tasks, each
of which gets all build rows of the cell.

Infinite values are within no tolerance of anything and take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_CELLS = 10**9
# Tasks that share the pairs of one cell.
SALTS = 16


def cell_width(tolerance: float) -> float:
    return 2.0 * float(tolerance) if tolerance > 0 else 1.0


def own_cell(value: Column, width: float) -> Column:
    """The number of the value's cell; it never falls as the value grows.

    Cells are ``width`` wide up to ``PLAIN_CELLS`` widths from zero.  Beyond, where
    a double holds no finer steps for long, each doubling of the value is one cell.
    """
    widths = F.coalesce(value, F.lit(0.0)) / F.lit(width)
    size = F.abs(widths)
    far = F.lit(PLAIN_CELLS) + F.floor(F.log2(F.least(F.greatest(size, F.lit(1.0)), F.lit(1e308))))
    return F.when(size < PLAIN_CELLS, F.floor(widths)).when(widths > 0, far).otherwise(-far - 1)


def probe_cells(value: Column, tolerance: float, width: float) -> Column:
    """The cells, three at most, that a value within ``tolerance`` of ``value`` can fall in.

    The range is widened by a relative margin far above rounding error, so a
    pair on the exact boundary of the tolerance is never lost.
    """
    v = F.coalesce(value, F.lit(0.0))
    reach = F.lit(float(tolerance) * (1 + 1e-9) + 1e-300) + F.abs(v) * F.lit(1e-12)
    return F.array_distinct(F.array(*[own_cell(x, width) for x in (v - reach, v, v + reach)]))


def _finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))


def _salted(probe: DataFrame, build: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_salt``: probe rows take one, build rows come once for each."""
    return (probe.withColumn("_salt", F.pmod(F.hash(id_col), F.lit(SALTS))),
            build.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))


def band_self_join(df: DataFrame, id_col: str, by: list, value: str, tolerance: float) -> DataFrame:
    """Pairs of rows with equal ``by`` keys, ``id_1 < id_2`` and ``|value_1 - value_2| <= tolerance``.

    Returns ``by``, ``id_1``, ``id_2``, ``value_1``, ``value_2``; rows with a
    NULL or infinite value take no part.
    """
    w = cell_width(tolerance)
    base = df.where(_finite(F.col(value))).select(*by, id_col, value)
    build = base.select(*by, F.col(id_col).alias("id_2"), F.col(value).alias("value_2"),
                        own_cell(F.col(value), w).alias("_cell"))
    probe = base.select(*by, F.col(id_col).alias("id_1"), F.col(value).alias("value_1"),
                        F.explode(probe_cells(F.col(value), tolerance, w)).alias("_cell"))
    probe, build = _salted(probe, build, "id_1")
    joined = probe.join(build, [*by, "_cell", "_salt"])
    return (joined.where((F.col("id_1") < F.col("id_2"))
                         & (F.abs(F.col("value_1") - F.col("value_2")) <= F.lit(float(tolerance))))
            .select(*by, "id_1", "id_2", "value_1", "value_2"))


def all_within(xs: Column, ys: Column, tolerance: float) -> Column:
    """Every aligned pair of elements differs by at most ``tolerance`` (Chebyshev distance)."""
    return F.forall(F.zip_with(xs, ys, lambda a, b: F.abs(a - b) <= F.lit(float(tolerance))), lambda ok: ok)


def chebyshev(xs: Column, ys: Column) -> Column:
    """Largest absolute element-wise difference of two aligned arrays."""
    return F.array_max(F.zip_with(xs, ys, lambda a, b: F.abs(a - b)))


def similarity_self_join(profiles: DataFrame, id_col: str, values: str, tolerance: float,
                         keys: list | None = None, grid_dims: int = 3) -> DataFrame:
    """Pairs of profiles with equal ``keys`` whose aligned values all lie within ``tolerance``.

    ``values`` is an array of doubles without NULLs; profiles with equal keys
    must have arrays of equal length.  The first ``grid_dims`` elements index
    the grid (``2 ** grid_dims`` probe rows per profile at most in the common
    case).  Returns ``keys``, ``id_1 < id_2``, ``values_1``, ``values_2``.
    """
    keys = list(keys or [])
    w = cell_width(tolerance)
    base = profiles.where(F.forall(values, _finite)).select(*keys, id_col, values)
    build = base.select(*keys, F.col(id_col).alias("id_2"), F.col(values).alias("values_2"),
                        *[own_cell(F.get(F.col(values), i), w).alias(f"_c{i}") for i in range(grid_dims)])
    probe = base.select(*keys, F.col(id_col).alias("id_1"), F.col(values).alias("values_1"))
    for i in range(grid_dims):
        # A profile shorter than the grid sits in cell 0 of the missing dimensions, and so do its partners.
        element = F.get(F.col("values_1"), i)
        cells = F.when(element.isNull(), F.array(F.lit(0).cast("long"))).otherwise(probe_cells(element, tolerance, w))
        probe = probe.withColumn(f"_c{i}", F.explode(cells))
    probe, build = _salted(probe, build, "id_1")
    joined = probe.join(build, [*keys, *[f"_c{i}" for i in range(grid_dims)], "_salt"])
    return (joined.where((F.col("id_1") < F.col("id_2"))
                         & all_within(F.col("values_1"), F.col("values_2"), tolerance))
            .select(*keys, "id_1", "id_2", "values_1", "values_2"))
