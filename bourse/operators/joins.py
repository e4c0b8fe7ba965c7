"""Join helpers: broadcast only behind a size check, with a shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import checkpoint_root

# Largest number of rows a lookup side may have to be broadcast.  The sides this
# package broadcasts are narrow projections (a ticker and a sector, a file name
# and a line id), so this bounds the broadcast to a few tens of MB.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None,
                      materialize: bool = False) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``max_rows`` defaults to :data:`BROADCAST_MAX_ROWS`, read at call time.

    The count is an exact check of the side's size at run time; beyond the bound
    the join falls back to a shuffle join that adaptive execution can still
    re-plan.  ``materialize`` first writes the side to the shared checkpoint
    folder, so an aggregated side is computed once for both the check and the
    join instead of twice.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    return F.broadcast(df) if df.count() <= limit else df


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                max_rows: int | None = None) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension if it is small."""
    return fact.join(bounded_broadcast(dim, max_rows), on, how)
