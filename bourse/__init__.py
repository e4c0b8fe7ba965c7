"""bourse: daily stock price analytics as composable Spark DataFrame functions.

The package computes three reports over daily exchange prices (a per-ticker
summary, a per-sector yearly report and a search for tickers whose monthly
changes move together), plus the data work around them: reading raw CSV
exports, cleaning, profiling, resampling, reshaping, stored tables and
streaming versions of the reports.

Layout:

* ``functions``  column expressions (percent change, usability tests, parsing)
* ``sources``    readers and writers for tables, raw text exports and files
* ``operators``  reusable DataFrame operators (first/last, top-1, grid joins, ...)
* ``plans``      the reports and jobs, composed from the operators
* ``streaming``  Structured Streaming versions of the reports
* ``queries``    one ``(spark, root)`` function per named query over a folder
                 of Parquet tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
