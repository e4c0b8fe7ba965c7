"""The raw CSV price export: typed rows from text lines or files, and quarantine.

The export holds unquoted lines ``ticker,open,close,adj_close,low,high,volume,date``
(close comes before low and high), one header per file.  Fields bind by
position; every unusable field becomes NULL (see :mod:`bourse.functions.parsing`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.parsing import (
    empty_to_null,
    parse_date,
    parse_decimal_price,
    parse_price,
    parse_volume,
    trim_line,
)
from bourse.operators.joins import bounded_broadcast
from bourse.sources.tables import PRICE_COLUMNS

PRICE_FIELDS = ("open", "close", "adj_close", "low", "high")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of a line table ``(file, line_id, line)``: headers and blank lines removed.

    The header of a file is its line with the least ``line_id``; later
    copies of the header are ordinary data lines.  Adds ``text``, the trimmed
    line.  The per-file headers are a small aggregate, broadcast after a size
    check.
    """
    headers = lines.groupBy("file").agg(F.min("line_id").alias("line_id"))
    return with_text(lines.join(bounded_broadcast(headers, materialize=True), ["file", "line_id"], "left_anti"))


def with_text(lines: DataFrame) -> DataFrame:
    """The lines that are not blank, with ``text``, the trimmed line."""
    return lines.withColumn("text", trim_line("line")).where(F.col("text") != "")


def _begins_file(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Whether a line is the first of its file, from each line's file and the offset of its split."""
    before = None
    for file, split in rows:
        previous = file.astype("float64").shift()
        previous.iloc[:1] = before
        before = file.iloc[-1] if len(file) else before
        yield (split == 0) & (file != previous)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of every file under ``path`` as ``(file, _pos, line, text)``.

    The first line of each file is its header, whatever it holds, and is left out
    in the same scan.  A file may be split over any number of tasks.  ``_pos``
    orders lines as they stand in the export: by file name, then the offset of the
    split that read the line, then the reading order within that split.
    """
    # Filters on the lines must not run first: the line after a blank first one would pass for the header.
    begins_file = F.pandas_udf(_begins_file, "boolean").asNondeterministic()
    split = F.col("_metadata.file_block_start")
    file = F.col("_metadata.file_path")
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        file.alias("file"), F.struct(file.alias("file"), split.alias("block"), F.monotonically_increasing_id().alias("row")).alias("_pos"),
        F.col("value").alias("line"), begins_file(F.xxhash64(file), split).alias("_header"))
    return with_text(text.where(~F.col("_header")).drop("_header"))


def _raw_fields(text_col: str = "text"):
    parts = F.split(F.col(text_col), ",", -1)
    return {name: F.get(parts, i) for i, name in enumerate(PRICE_COLUMNS)}


def type_price_fields(raw: dict, numeric: str = "double") -> list:
    """Typed price columns from raw text columns keyed by field name."""
    price = parse_price if numeric == "double" else parse_decimal_price
    cols = [empty_to_null(raw["ticker"]).alias("ticker")]
    cols += [price(raw[name]).alias(name) for name in PRICE_FIELDS]
    cols += [parse_volume(raw["volume"]).alias("volume"), parse_date(raw["date"]).alias("date")]
    return cols


def price_lines_to_rows(lines: DataFrame, numeric: str = "double") -> DataFrame:
    """One typed row per data line of a price line table; nothing dropped or merged."""
    return data_lines(lines).select(*type_price_fields(_raw_fields(), numeric))


def malformed_price_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a missing or unusable field, with the names of the bad fields."""
    body = data_lines(lines)
    raw = _raw_fields()
    typed = dict(zip(PRICE_COLUMNS, type_price_fields(raw)))
    flags = [F.when(typed[name].isNull(), F.lit(name)) for name in PRICE_COLUMNS]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (body.select("line_id", "file", "line", bad.alias("bad_fields"))
            .where(F.size("bad_fields") > 0))


def read_price_files(spark: SparkSession, path: str, numeric: str = "double") -> DataFrame:
    """Read CSV price export files by position, skipping each file's header.

    Lines go through exactly the same trim and field rules as a line table, so
    a bad field is NULL rather than a lost row.
    """
    return read_file_lines(spark, path).select(*type_price_fields(_raw_fields(), numeric))


# Reference SQL (DuckDB dialect) for the parsing rules, over a view ``price_lines``.
_PRICE_DATA_LINES_SQL = r"""
  SELECT line_id, file, line, string_split(t, ',') AS f FROM (
    SELECT line_id, file, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM price_lines
    WHERE line_id NOT IN (SELECT min(line_id) FROM price_lines GROUP BY file))
  WHERE t <> ''"""


def _price_sql(i: int, target: str = "DOUBLE") -> str:
    return (rf"CASE WHEN regexp_full_match(f[{i}], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            rf"AND isfinite(TRY_CAST(f[{i}] AS DOUBLE)) THEN TRY_CAST(f[{i}] AS {target}) END")


def _typed_sql(target: str = "DOUBLE") -> str:
    return ",\n  ".join(
        ["nullif(f[1], '') AS ticker"]
        + [f"{_price_sql(i, target)} AS {name}" for i, name in enumerate(PRICE_FIELDS, start=2)]
        + [r"CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+(\.0*)?') "
           r"THEN TRY_CAST(regexp_replace(f[7], '\.0*$', '') AS BIGINT) END AS volume",
           r"CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
           r"THEN CAST(try_strptime(f[8], '%Y-%m-%d') AS DATE) END AS date"])


_TYPED_SQL = _typed_sql()

READ_PRICES_CSV_SQL = f"SELECT\n  {_TYPED_SQL}\nFROM ({_PRICE_DATA_LINES_SQL})"

# The same rows with prices as decimal(38,13), rounded to 13 places.
READ_PRICES_DECIMAL_SQL = f"SELECT\n  {_typed_sql('DECIMAL(38, 13)')}\nFROM ({_PRICE_DATA_LINES_SQL})"

MALFORMED_PRICE_LINES_SQL = f"""
SELECT line_id, file, line, list_filter([
    CASE WHEN ticker IS NULL THEN 'ticker' END, CASE WHEN open IS NULL THEN 'open' END,
    CASE WHEN close IS NULL THEN 'close' END, CASE WHEN adj_close IS NULL THEN 'adj_close' END,
    CASE WHEN low IS NULL THEN 'low' END, CASE WHEN high IS NULL THEN 'high' END,
    CASE WHEN volume IS NULL THEN 'volume' END, CASE WHEN date IS NULL THEN 'date' END], lambda x: x IS NOT NULL)
    AS bad_fields
FROM (SELECT line_id, file, line, {_TYPED_SQL} FROM ({_PRICE_DATA_LINES_SQL}))
WHERE ticker IS NULL OR open IS NULL OR close IS NULL OR adj_close IS NULL OR low IS NULL OR high IS NULL
   OR volume IS NULL OR date IS NULL
"""
