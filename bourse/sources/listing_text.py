"""The raw quoted CSV listing export: five text columns per line, and quarantine.

Fields are comma-separated and may be enclosed in double quotes, inside which
commas are literal and a doubled quote is one quote.  An empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.parsing import csv_fields, unquote
from bourse.sources.price_text import data_lines, read_file_lines
from bourse.sources.tables import LISTING_COLUMNS


def _listing_columns() -> list:
    return [unquote(F.get(csv_fields("text"), i)).alias(name) for i, name in enumerate(LISTING_COLUMNS)]


def listing_lines_to_rows(lines: DataFrame) -> DataFrame:
    """One row of five text columns per data line of a listing line table."""
    return data_lines(lines).select(*_listing_columns())


def delivered_listings(lines: DataFrame) -> DataFrame:
    """One row per ticker of a listing line table: its line with the greatest ``line_id``."""
    rows = data_lines(lines).select("line_id", *_listing_columns()).where(F.col("ticker").isNotNull())
    return last_listing_per_ticker(rows, "line_id")


def malformed_listing_lines(lines: DataFrame, expected_fields: int = 5) -> DataFrame:
    """Data lines that do not split into exactly ``expected_fields`` fields."""
    body = data_lines(lines).withColumn("field_count", F.size(csv_fields("text")).cast("int"))
    return (body.where(F.col("field_count") != expected_fields)
            .select("line_id", "file", "line", "field_count"))


def read_listing_files(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Read quoted CSV listing export files, skipping each file's header.

    ``with_position`` adds ``_pos``, which orders lines as they stand in the
    export (file, split offset, reading order within the split).
    """
    return read_file_lines(spark, path).select(*["_pos"] * with_position, *_listing_columns())


def last_listing_per_ticker(listings: DataFrame, position: str = "_pos") -> DataFrame:
    """One listing per ticker: the one standing last in the export."""
    best = F.max_by(F.struct(*[F.col(c) for c in LISTING_COLUMNS[1:]]), F.col(position))
    return listings.groupBy("ticker").agg(best.alias("_l")).select(
        "ticker", *[F.col(f"_l.{c}").alias(c) for c in LISTING_COLUMNS[1:]])


# Reference SQL (DuckDB dialect) for the listing export rules, over a view ``listing_lines``.
LISTING_FIELDS_SQL = r"""
SELECT line_id, file, line,
       list_transform(regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*(?:"|$)|[^,"]*)', 1),
         lambda x: nullif(CASE WHEN starts_with(x, '"')
                          THEN replace(regexp_replace(x, '^"|"$', '', 'g'), '""', '"') ELSE x END, '')) AS f
FROM (SELECT line_id, file, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM listing_lines
      WHERE line_id NOT IN (SELECT min(line_id) FROM listing_lines GROUP BY file))
WHERE t <> ''
"""

READ_LISTINGS_CSV_SQL = f"""
SELECT f[1] AS ticker, f[2] AS exchange, f[3] AS name, f[4] AS sector, f[5] AS industry FROM ({LISTING_FIELDS_SQL})
"""

MALFORMED_LISTING_LINES_SQL = f"""
SELECT line_id, file, line, CAST(len(f) AS INTEGER) AS field_count FROM ({LISTING_FIELDS_SQL}) WHERE len(f) <> 5
"""
