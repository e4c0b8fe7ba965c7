"""File sinks and sources: tab-separated reports, keyed text lines, CSV with a header.

Writers take the output folder as an argument and replace an earlier output
there (Spark's overwrite save mode).  They never merge the output into one
file unless asked to, so writing stays parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that would end a field or a line, and what follows the backslash in their place.
_ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, name in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + name))
    return text


def _unescaped(text: Column) -> Column:
    def plain(part):
        for char, name in _ESCAPES.items():
            part = F.replace(part, F.lit("\\" + name), F.lit(char))
        return part

    # Between doubled backslashes every single one starts an escape.
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headerless tab-separated text: NULL as an empty field, dates as yyyy-mm-dd.

    Doubles are written as Java's shortest round-trip text, so they read back
    to the same value.  Nested columns are written as JSON.  A row is always one
    line: tabs, line breaks and backslashes in text are written as ``\\t``,
    ``\\n``, ``\\r`` and ``\\\\``.
    """
    def field(f):
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            return _escaped(F.to_json(F.col(f.name))).alias(f.name)
        return _escaped(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)

    out = df.select(*[field(f) for f in df.schema.fields])
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite")
        .option("sep", "\t").option("header", False)
        .option("nullValue", "").option("emptyValue", '""')
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path))


def read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read part files of :func:`write_tsv` with a fixed schema; rows come in no set order."""
    rows = (spark.read.schema(schema)
            .option("sep", "\t").option("header", False)
            .option("nullValue", "")
            .option("quote", '"').option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "PERMISSIVE")
            .csv(path))
    return rows.select(*[_unescaped(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name) for f in rows.schema.fields])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header; fields with commas, quotes or line breaks are quoted.

    NULL is an empty field and empty text is written ``""``, so the two stay
    apart; inner quotes are doubled and surrounding spaces are kept.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path))


# Stand-in the reader gives a quoted empty field, so empty text and NULL stay apart.
_EMPTY_MARK = "\u0001empty\u0001"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a fixed schema, quote-aware.

    An unquoted empty field is NULL and a quoted empty field ``""`` is empty text.
    """
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("quote", '"').option("escape", '"')
          .option("multiLine", True)
          .option("nullValue", "").option("emptyValue", _EMPTY_MARK)
          .option("dateFormat", "yyyy-MM-dd")
          .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
          .csv(path))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read an unknown CSV with a header, inferring column types from its contents.

    Meant for profiling files of unknown shape; production reads use a fixed
    schema, since inference costs an extra pass over the data.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("mode", "PERMISSIVE").option("recursiveFileLookup", True).csv(path))


def python_text(value: Column, dtype: T.DataType) -> Column:
    """Text of a value in Python literal style: quoted strings and dates, plain numbers, None."""
    if isinstance(dtype, T.StringType):
        text = F.when(value.contains("'") & ~value.contains('"'), F.concat(F.lit('"'), value, F.lit('"'))) \
                .otherwise(F.concat(F.lit("'"), value, F.lit("'")))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(value, "yyyy-MM-dd"), F.lit("'"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = plain_double_text(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("None"))


def plain_double_text(x: Column) -> Column:
    """Shortest decimal text of a double that reads back to it, never with an exponent.

    The fewest significant digits that round-trip are found by formatting with
    1 to 17 digits and parsing back (the JVM's own double-to-text is not always
    shortest); the exponent is then written out: 1e-05 gives 0.00001, 1e+23
    gives 100000000000000000000000.0, and 50.0 or -25.5 keep their text.
    """
    tries = [F.format_string(f"%.{k}e", x) for k in range(17)]
    sci = F.element_at(F.filter(F.array(*tries), lambda t: t.try_cast("double") == x), 1)
    sign = F.regexp_extract(sci, r"^(-?)", 1)
    digits = F.regexp_replace(F.regexp_extract(sci, r"^-?([0-9.]+)e", 1), r"\.", "")
    digits = F.regexp_replace(digits, r"(?<=.)0+$", "")          # keep at least one digit
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    point = exp + 1                                               # digits before the decimal point
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(sign, F.rpad(digits, point, F.lit("0")), F.lit(".0"))
    mixed = F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n))
    plain = F.when(point <= 0, small).when(point >= n, whole).otherwise(mixed)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(x.isNull(), F.lit(None)).when(finite, plain).otherwise(x.cast("string"))


def write_keyed_text(df: DataFrame, path: str, keys: list, order: list | None = None,
                     single_file: bool = False) -> DataFrame:
    """Write one ``(key, (values))`` line per row, Python tuple style, in ``order``.

    With one key the key is written bare: ``('AAA', ('2017-01-03', ..., 16.0))``.
    The part files, taken in name order, hold the lines in report order.
    Returns the line DataFrame that was written.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    values = [c for c in df.columns if c not in keys]

    def tup(cols):
        items = [python_text(F.col(c), fields[c]) for c in cols]
        return items[0] if len(items) == 1 else F.concat(F.lit("("), F.concat_ws(", ", *items), F.lit(")"))

    line = F.concat(F.lit("("), tup(keys), F.lit(", "), F.concat(F.lit("("), F.concat_ws(", ", *[python_text(F.col(c), fields[c]) for c in values]), F.lit(")")), F.lit(")"))
    out = df.select(*(order or []), line.alias("line")) if order else df.select(line.alias("line"))
    if order:
        out = out.orderBy(*order).select("line")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)
    return out


def read_ordered_text(spark: SparkSession, path: str) -> DataFrame:
    """The ``line`` column of text part files, in the order of the files' names and their lines."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"))
    return lines.orderBy("_file", "_block", "_row").select("line")
