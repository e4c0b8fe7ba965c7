"""Profiles of the price and listing tables, test subsets, resamples and the timing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators import profiling
from bourse.operators.reshape import melt
from bourse.operators.sampling import head_rows as _head, resample, resamples
from bourse.sources.tables import QUOTE_COLUMNS, TIMING_SIZE_COLUMNS

# Total order for the arrival-order subset: arrival time, then every other column.
ARRIVAL_ORDER = ["received_at", "ticker", "date", "open", "close", "adj_close", "low", "high", "volume"]

# Keys the reports rely on, per table; None means all columns.
CHECKED_KEYS = [("quotes", ["ticker", "date"]), ("quotes", None), ("listings", ["ticker"]), ("listings", ["name"])]

RESAMPLE_FACTORS = (0.125, 0.25, 0.5, 2.0)


def null_counts(tables: dict) -> DataFrame:
    return profiling.union_all([profiling.null_counts(df, name) for name, df in tables.items()])


def distinct_counts(tables: dict) -> DataFrame:
    return profiling.union_all([profiling.distinct_counts(df, name) for name, df in tables.items()])


def duplicate_count(tables: dict, checked=CHECKED_KEYS) -> DataFrame:
    return profiling.union_all([profiling.duplicate_count(tables[t], t, keys) for t, keys in checked])


def table_shape(tables: dict) -> DataFrame:
    return profiling.union_all([profiling.shape(df, name) for name, df in tables.items()])


def head_rows(quotes: DataFrame, n: int = 500_000) -> DataFrame:
    """The first ``n`` price rows in arrival order (ties broken by every other column)."""
    return _head(quotes, n, ARRIVAL_ORDER).select(*QUOTE_COLUMNS)


def resample_rows(quotes: DataFrame, factor: float = 0.5, seed: int = 42) -> DataFrame:
    return resample(quotes, factor, seed)


def resample_sizes(quotes: DataFrame, factors=RESAMPLE_FACTORS, seed: int = 42) -> DataFrame:
    """One exact-size resample per factor, labelled ``size_label = factor * 2048``."""
    labels = F.array(*(F.lit(int(f * 2048)) for f in factors))
    return resamples(quotes, factors, seed).select(*quotes.columns, F.get(labels, "_which").alias("size_label"))


def timings_long(timings: DataFrame) -> DataFrame:
    """Wide timing table to one row per run and input size, blank cells kept."""
    return melt(timings, ["tech", "mode", "job"], TIMING_SIZE_COLUMNS, variable="size_mb", value="minutes") \
        .select("tech", "mode", F.col("job").cast("int").alias("job"), "size_mb",
                F.col("minutes").cast("double").alias("minutes"))


def data_profile(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per column of both tables: row, missing, distinct and (for key columns) duplicate counts."""
    tables = {"quotes": quotes, "listings": listings}
    miss = null_counts(tables)
    dist = distinct_counts(tables)
    rows = table_shape(tables).select("table_name", "row_count")
    dup = duplicate_count(tables, [("quotes", ["ticker", "date"]), ("listings", ["ticker"]),
                                   ("listings", ["name"])])
    dup_cols = dup.select("table_name", F.explode(F.when(F.col("key_columns") == "ticker,date",
                                                         F.array(F.lit("ticker"), F.lit("date")))
                                                  .otherwise(F.array("key_columns"))).alias("column_name"),
                          F.col("duplicate_rows").alias("duplicate_count"))
    return (miss.join(dist, ["table_name", "column_name"]).join(rows, "table_name")
            .join(dup_cols, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "row_count", "missing_count", "distinct_count",
                    "duplicate_count"))


# Reference SQL (DuckDB dialect): one subquery per column or key, unioned.
_PROFILED = {
    "quotes": [("ticker", False), ("open", True), ("close", True), ("adj_close", True), ("low", True),
               ("high", True), ("volume", False), ("date", False), ("received_at", False)],
    "listings": [("ticker", False), ("exchange", False), ("name", False), ("sector", False), ("industry", False)],
}


def _missing_sql(col: str, is_double: bool) -> str:
    return f"({col} IS NULL OR isnan({col}))" if is_double else f"{col} IS NULL"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_missing_sql(c, d)}) AS BIGINT) AS missing_count FROM {t}"
    for t, cols in _PROFILED.items() for c, d in cols)

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(DISTINCT {c}) FILTER (WHERE NOT {_missing_sql(c, d)}) AS BIGINT) AS distinct_count FROM {t}"
    for t, cols in _PROFILED.items() for c, d in cols)

DUPLICATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{label}' AS key_columns, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM {t} GROUP BY {keys})"
    for t, label, keys in [("quotes", "ticker,date", "ticker, date"),
                           ("quotes", "*", "ticker, open, close, adj_close, low, high, volume, date, received_at"),
                           ("listings", "ticker", "ticker"), ("listings", "name", "name")])

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS column_count"
    for t in ["quotes", "listings", "price_lines", "listing_lines", "timings"])

HEAD_ROWS_SQL = """
SELECT * FROM quotes
ORDER BY received_at NULLS FIRST, ticker NULLS FIRST, date NULLS FIRST, open NULLS FIRST, close NULLS FIRST,
         adj_close NULLS FIRST, low NULLS FIRST, high NULLS FIRST, volume NULLS FIRST
LIMIT 500000
"""

TIMINGS_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT tech, mode, CAST(job AS INTEGER) AS job, CAST({size} AS DOUBLE) AS size_mb, "
    f"CAST({col} AS DOUBLE) AS minutes FROM timings"
    for col, size in TIMING_SIZE_COLUMNS.items())

DATA_PROFILE_SQL = f"""
WITH m AS ({NULL_COUNTS_SQL}),
d AS ({DISTINCT_COUNTS_SQL}),
r AS (SELECT 'quotes' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM quotes
      UNION ALL SELECT 'listings', CAST(count(*) AS BIGINT) FROM listings),
q AS (SELECT coalesce(sum(n - 1), 0) AS v FROM (SELECT count(*) AS n FROM quotes GROUP BY ticker, date)),
k AS (SELECT 'quotes' AS t, 'ticker' AS c, v FROM q
      UNION ALL SELECT 'quotes', 'date', v FROM q
      UNION ALL SELECT 'listings', 'ticker', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM listings GROUP BY ticker)
      UNION ALL SELECT 'listings', 'name', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM listings GROUP BY name))
SELECT m.table_name, m.column_name, r.row_count, m.missing_count, d.distinct_count,
       CAST(k.v AS BIGINT) AS duplicate_count
FROM m JOIN d USING (table_name, column_name) JOIN r USING (table_name)
LEFT JOIN k ON k.t = m.table_name AND k.c = m.column_name
"""
