"""Column expressions shared by the reports."""

from bourse.functions.columns import (
    MONTH_LABELS,
    month_cell,
    month_label,
    pct_change,
    pct_text,
    sector_present,
    to_display,
    usable,
    within,
    year_range,
)

__all__ = [
    "MONTH_LABELS",
    "month_cell",
    "month_label",
    "pct_change",
    "pct_text",
    "sector_present",
    "to_display",
    "usable",
    "within",
    "year_range",
]
