"""Row filters shared by the reports: required fields and year ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bourse.functions.columns import usable, year_range


def drop_malformed(df: DataFrame, required: list) -> DataFrame:
    """Rows whose ``required`` fields are all usable: non-NULL, and not NaN for floating types."""
    floats = [c for c in required if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    return df.where(usable(*required, doubles=tuple(floats)))


def in_years(df: DataFrame, start: int, end: int, date_col: str = "date") -> DataFrame:
    """Rows dated in the inclusive year range, as a date range that reaches the Parquet scan."""
    return df.where(year_range(date_col, start, end))
