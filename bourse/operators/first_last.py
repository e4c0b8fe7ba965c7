"""First and last value of a group by date: the aggregate at the core of all three jobs.

``first`` is the smallest value on the group's earliest date and ``last`` the
largest value on its latest date, which settles repeated dates (re-deliveries,
copies) deterministically.  Both are one ``min``/``max`` over a (date, value)
struct, so a single aggregation pass with map-side partial aggregation computes
them together with any other per-group aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.joins import bounded_broadcast


def first_last_aggs(date: str = "date", value: str = "close") -> list:
    """Aggregate columns ``_first`` and ``_last``: structs of (d, v)."""
    pair = F.struct(F.col(date).alias("d"), F.col(value).alias("v"))
    return [F.min(pair).alias("_first"), F.max(pair).alias("_last")]


def first_last_columns(first_date="first_date", last_date="last_date",
                       first_value="first_value", last_value="last_value") -> list:
    """Unpack the structs made by :func:`first_last_aggs`."""
    return [
        F.col("_first.d").alias(first_date), F.col("_last.d").alias(last_date),
        F.col("_first.v").alias(first_value), F.col("_last.v").alias(last_value),
    ]


def first_last(df: DataFrame, keys: list, date: str = "date", value: str = "close",
               extra_aggs: list | None = None) -> DataFrame:
    """Per group of ``keys``: first_date, last_date, first_value, last_value and ``extra_aggs``."""
    agg = df.groupBy(*keys).agg(*first_last_aggs(date, value), *(extra_aggs or []))
    extras = [c for c in agg.columns if c not in keys and c not in ("_first", "_last")]
    return agg.select(*keys, *first_last_columns(), *extras)


def boundary_rows(df: DataFrame, keys: list, order: str, sides=("first", "last")) -> DataFrame:
    """Every row lying on its group's least (``first``) or greatest (``last``) ``order`` value.

    All rows tied on a boundary are kept, tagged with ``side``; a group with a
    single ``order`` value gives its rows once per side.  The per-group bounds
    are a partial aggregate joined back to the rows, so no group is sorted in
    one task.
    """
    bounds = df.groupBy(*keys).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    pick = {"first": "_lo", "last": "_hi"}
    tagged = F.array(*[F.struct(F.lit(s).alias("side"), F.col(pick[s]).alias("_b")) for s in sides])
    marks = bounds.select(*keys, F.explode(tagged).alias("_s")) \
                  .select(*keys, F.col("_s._b").alias(order), F.col("_s.side").alias("side"))
    return df.join(bounded_broadcast(marks, materialize=True), [*keys, order]).select(*df.columns, "side")
