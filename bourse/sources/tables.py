"""Schemas of the input tables and readers over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Daily bars as delivered, with their arrival time.
QUOTES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

# Daily bars as the CSV export holds them (no arrival time), in file order.
PRICES_SCHEMA = T.StructType(QUOTES_SCHEMA.fields[:8])

PRICE_COLUMNS = [f.name for f in PRICES_SCHEMA.fields]
QUOTE_COLUMNS = [f.name for f in QUOTES_SCHEMA.fields]

# The listing dimension.
LISTINGS_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in ("ticker", "exchange", "name", "sector", "industry")
])
LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

# Raw text exports, one row per line.
LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Size columns of the wide timing table and the input size, in MB, each one spells.
TIMING_SIZE_COLUMNS = {
    "mb_239_75": 239.75,
    "mb_479_51": 479.51,
    "mb_959_03": 959.03,
    "mb_1909_97": 1909.97,
    "mb_3835_92": 3835.92,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes")


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def read_price_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_lines")


def read_listing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_lines")


def read_timings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timings")


def register_tables(spark: SparkSession, root: str, names) -> None:
    """Expose Parquet tables of ``root`` by name, for jobs that read tables by name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
