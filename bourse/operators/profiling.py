"""Column profiles: missing values, exact distinct counts, repeated keys and table shape.

Most profiles are one aggregation pass over the table, turned into one row per
column with ``unpivot``, so the work is distributed however wide the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.DoubleType, T.FloatType)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATS)


def missing(df: DataFrame, name: str) -> F.Column:
    """NULL, and NaN in floating-point columns; text is never missing by content."""
    c = F.col(name)
    return c.isNull() | F.isnan(c) if _is_float(df, name) else c.isNull()


def _long_form(wide: DataFrame, table_name: str, value_name: str) -> DataFrame:
    long = wide.unpivot([], wide.columns, "column_name", value_name)
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col(value_name).cast("bigint").alias(value_name))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: how many values are missing."""
    wide = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in df.columns])
    return _long_form(wide, table_name, "missing_count")


def distinct_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: exact number of distinct non-missing values.

    Text compares exactly as stored; 0.0 and -0.0 are one value; NaN is missing.
    Each column is counted by itself and reads nothing but that column.
    """
    return union_all([df.where(~missing(df, c)).agg(F.count_distinct(c).alias("distinct_count")).select(
        F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "distinct_count") for c in df.columns])


def duplicate_rows(df: DataFrame, keys: list) -> DataFrame:
    """One row, one column: rows beyond the first per key value (NULL equals NULL, NaN equals NaN)."""
    per_key = df.groupBy(*keys).count()
    return per_key.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def duplicate_count(df: DataFrame, table_name: str, keys: list | None) -> DataFrame:
    """``duplicate_rows`` for one key of a table; ``keys=None`` means all columns ('*')."""
    label = "*" if keys is None else ",".join(keys)
    return duplicate_rows(df, keys or df.columns).select(
        F.lit(table_name).alias("table_name"), F.lit(label).alias("key_columns"), "duplicate_rows")


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count (copies included) and column count of a table."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))


def union_all(frames: list) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
