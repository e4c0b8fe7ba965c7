"""Text-to-value parsing for the raw CSV exports, as column expressions.

Rules, shared by every reader of the price and listing exports:

* a price is usable only if it is a finite decimal number ('nan', 'abc' and
  empty text are not);
* a volume is an integer, optionally with a zero fraction ('100.0' is 100);
* a date is year-month-day with one- or two-digit month and day, and must exist;
* anything unusable becomes NULL, never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer with an optional zero fraction, e.g. '100' or '100.0'.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# Year-month-day with one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# One CSV field per match, in a line with a comma put before it: a double-quoted field
# (a doubled quote is one quote; an unclosed quote runs to the end of the line) or plain
# text, which may hold quotes.  Possessive repeats keep long fields off the regex stack.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|$)|[^,]*+)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_line(line) -> Column:
    """Strip surrounding white space, carriage returns included."""
    return F.regexp_replace(_col(line), r"^\s+|\s+$", "")


def parse_price(text) -> Column:
    """Finite decimal text to double; anything else to NULL."""
    t = _col(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_decimal_price(text, precision: int = 38, scale: int = 13) -> Column:
    """Finite decimal text to ``decimal(precision, scale)``, rounded half up; else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_volume(text) -> Column:
    """Integer text, optionally with a zero fraction, to bigint; else NULL."""
    t = _col(text)
    whole = F.regexp_replace(t, r"\.0*$", "")
    return F.when(t.rlike(INTEGER_PATTERN), whole.try_cast("bigint"))


def parse_date(text) -> Column:
    """Existing year-month-day date with 1- or 2-digit month and day; else NULL."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def empty_to_null(text) -> Column:
    t = _col(text)
    return F.when(t != "", t)


def csv_fields(line) -> Column:
    """Split one CSV line into raw field tokens (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), 1)


def unquote(token) -> Column:
    """Value of a CSV token: outer quotes removed, doubled quotes collapsed, empty to NULL."""
    t = _col(token)
    quoted = t.startswith('"')
    inner = F.regexp_replace(F.regexp_replace(t, r'^"|"$', ""), '""', '"')
    # A lone opening quote with nothing after it holds empty text.
    value = F.when(quoted, F.when(t == '"', F.lit("")).otherwise(inner)).otherwise(t)
    return empty_to_null(value)
