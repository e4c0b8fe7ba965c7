"""Scalar column expressions: usability tests, percent change, labels, display.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Italian three-letter month labels used in the pair reports, January to December.
MONTH_LABELS = ("GEN", "FEB", "MAR", "APR", "MAG", "GIU", "LUG", "AGO", "SET", "OTT", "NOV", "DIC")

# Column names of the wide pair layout, January to December (September's label is SET).
MONTH_COLUMNS = ("gen", "feb", "mar", "apr", "mag", "giu", "lug", "ago", "sep", "ott", "nov", "dic")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(*cols, doubles: tuple = ()) -> Column:
    """True when every column is non-NULL and every column in ``doubles`` is not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNotNull()
    for c in doubles:
        cond = cond & ~F.isnan(_col(c))
    return cond


def sector_present(c="sector") -> Column:
    """A sector is present unless it is NULL, empty or exactly 'N/A'."""
    c = _col(c)
    return c.isNotNull() & (c != "") & (c != "N/A")


def pct_change(first, last) -> Column:
    """``(last - first) / first * 100``, evaluated in that order; NULL when ``first`` is 0."""
    first, last = _col(first), _col(last)
    return F.try_divide(last - first, first) * F.lit(100.0)


def within(a, b, tolerance: float) -> Column:
    """Inclusive absolute-difference test ``|a - b| <= tolerance``."""
    return F.abs(_col(a) - _col(b)) <= F.lit(float(tolerance))


def year_range(date_col, start_year: int, end_year: int) -> Column:
    """Dates in the inclusive year range, written as a range so it reaches the scan."""
    c = _col(date_col)
    return (c >= F.lit(_dt.date(start_year, 1, 1))) & (c < F.lit(_dt.date(end_year + 1, 1, 1)))


def month_label(month, labels=MONTH_LABELS) -> Column:
    """Label of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), _col(month))


def to_display(x, scale: int = 2, precision: int = 10) -> Column:
    """Round half away from zero to ``scale`` decimals as a decimal; NULL on overflow."""
    return _col(x).try_cast(f"decimal({precision},{scale})")


def pct_text(x) -> Column:
    """Two-decimal text of a change: '-0.40', '0.25', '0.00' for values rounding to zero."""
    return to_display(x, 2, 38).cast("string")


def month_cell(label, a, b) -> Column:
    """Text cell 'LBL: (x%, y%)' of one month of a pair, x and y to two decimals."""
    lab = F.lit(label) if isinstance(label, str) else label
    return F.concat(lab, F.lit(": ("), pct_text(_col(a)), F.lit("%, "), pct_text(_col(b)), F.lit("%)"))
