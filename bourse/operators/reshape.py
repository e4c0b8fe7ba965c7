"""Reshaping: wide to long (melt) and tagged unions of same-shaped tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: list, values: dict, variable: str = "variable", value: str = "value",
         variable_type: str = "double") -> DataFrame:
    """One row per input row and value column, NULL cells kept.

    ``values`` maps each value column to the ``variable`` it stands for (for
    example a size column ``mb_239_75`` to ``239.75``).
    """
    long = df.unpivot(ids, list(values), "_column", value)
    mapping = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])
    return long.select(*ids, mapping[F.col("_column")].cast(variable_type).alias(variable), value)


def union_tagged(frames: dict, tag_col: str) -> DataFrame:
    """UNION ALL of same-shaped tables, each row tagged with its table's name."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def pivot_months(df: DataFrame, keys: list, cell: str, month: str = "month", blank: str | None = "") -> DataFrame:
    """Month rows to 12 columns ``1``..``12`` holding ``cell``; an absent month is ``blank`` (None: NULL).

    The month values are given up front, so Spark needs no extra pass to find them.
    """
    wide = df.groupBy(*keys).pivot(month, list(range(1, 13))).agg(F.max(cell))
    return wide if blank is None else wide.fillna(blank, subset=[str(m) for m in range(1, 13)])
