"""Job 3: monthly changes and the search for tickers whose months move together.

A ticker's monthly change is the percent change from the month's first close to
its last close, inside the month.  Two tickers are similar when their changes
differ by at most ``threshold`` percentage points in every month (inclusive,
unrounded).  The pair search is an exact grid self-join
(:func:`bourse.operators.similarity.similarity_self_join`), never a Cartesian
product of tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions.columns import (
    MONTH_COLUMNS,
    MONTH_LABELS,
    month_cell,
    month_label,
    pct_change,
    to_display,
    usable,
    year_range,
)
from bourse.operators.first_last import first_last_aggs
from bourse.operators.joins import lookup_join
from bourse.operators.nearest import nearest_neighbours
from bourse.operators.similarity import band_self_join, chebyshev, similarity_self_join

YEAR = 2017
THRESHOLD = 1.0
NEAREST = 5

PAIR_MONTH = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("pct_1", T.DoubleType()),
    T.StructField("pct_2", T.DoubleType()),
])


def _monthly(rows: DataFrame, keys: list) -> DataFrame:
    agg = rows.groupBy(*keys).agg(*first_last_aggs("date", "close"))
    return agg.select(*keys, pct_change(F.col("_first.v"), F.col("_last.v")).alias("pct_change"))


def monthly_change(prices: DataFrame, year: int = YEAR) -> DataFrame:
    """Per (ticker, month) of ``year``: change from the month's first to its last close."""
    rows = prices.where(year_range("date", year, year) & usable("ticker", "date", "close", doubles=("close",)))
    rows = rows.withColumn("month", F.month("date"))
    return _monthly(rows, ["ticker", "month"])


def monthly_change_all_years(prices: DataFrame) -> DataFrame:
    """Per (ticker, year, month) over the whole history."""
    rows = prices.where(usable("ticker", "date", "close", doubles=("close",)))
    rows = rows.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    return _monthly(rows, ["ticker", "year", "month"])


def company_monthly_change(prices: DataFrame, listings: DataFrame, year: int = YEAR) -> DataFrame:
    """Per (company, month) of ``year``: change from the sum of its tickers' first closes to that of their last.

    A company is a listed name exactly as stored; tickers count in the months in
    which they are quoted.  Repeated listings count once.
    """
    rows = prices.where(year_range("date", year, year) & usable("ticker", "date", "close", doubles=("close",)))
    per_ticker = rows.groupBy("ticker", F.month("date").alias("month")).agg(*first_last_aggs("date", "close"))
    names = listings.where("name IS NOT NULL").select("ticker", F.col("name").alias("company")).distinct()
    sums = lookup_join(per_ticker, names, "ticker").groupBy("company", "month").agg(
        F.sum("_first.v").alias("first"), F.sum("_last.v").alias("last"))
    return sums.select("company", "month", pct_change("first", "last").alias("pct_change"))


def similar_companies(monthly: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of companies within ``threshold`` in all twelve months, as :func:`similar_pairs` finds tickers."""
    pairs = similar_pairs(monthly.withColumnRenamed("company", "ticker"), threshold)
    return pairs.withColumnsRenamed({"ticker_1": "company_1", "ticker_2": "company_2"})


def monthly_profiles(monthly: DataFrame, keys: tuple = ("ticker",)) -> DataFrame:
    """Per ticker, its monthly changes in month order (at most 12 elements each).

    ``months`` keeps NULL changes; ``full_year`` is true for 12 non-NULL months.
    """
    keys = list(keys)
    prof = monthly.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("month").cast("int").alias("month"),
                                             F.col("pct_change").alias("pct_change")))).alias("months"))
    has_null = F.exists("months", lambda m: m["pct_change"].isNull())
    return prof.select(*keys, "months", F.size("months").cast("int").alias("month_count"),
                       ((F.size("months") == 12) & ~has_null).alias("full_year"))


def monthly_matches(monthly: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs and months where two tickers' changes differ by at most ``threshold``.

    Tested on unrounded values; the changes are shown rounded half away from
    zero to 2 decimals.  No month-coverage rule applies.
    """
    m = monthly.select("ticker", F.col("month").cast("int").alias("month"), "pct_change")
    pairs = band_self_join(m, "ticker", ["month"], "pct_change", threshold)
    return pairs.select(F.col("id_1").alias("ticker_1"), F.col("id_2").alias("ticker_2"), "month",
                        to_display(F.col("value_1")).alias("pct_1"), to_display(F.col("value_2")).alias("pct_2"))


def merge_profiles(months_col: str = "month_set", values_1="values_1", values_2="values_2", labels=MONTH_LABELS):
    """Labelled (month, label, pct_1, pct_2) array of a matched pair, in month order."""
    return F.transform(
        F.arrays_zip(F.col(months_col).alias("m"), F.col(values_1).alias("a"), F.col(values_2).alias("b")),
        lambda e: F.struct(e["m"].alias("month"), month_label(e["m"], labels).alias("label"),
                           e["a"].alias("pct_1"), e["b"].alias("pct_2")))


def _qualified_profiles(profiles: DataFrame, coverage: str, keys: list) -> DataFrame:
    no_null = ~F.exists("months", lambda m: m["pct_change"].isNull())
    p = profiles.where(no_null)
    if coverage == "full_year":
        p = p.where(F.col("month_count") == 12)
    elif coverage != "same_months":
        raise ValueError("coverage must be 'full_year' or 'same_months'")
    return p.select(*keys, "ticker",
                    F.transform("months", lambda m: m["month"]).alias("month_set"),
                    F.transform("months", lambda m: m["pct_change"]).alias("values"))


def similar_pairs(monthly: DataFrame, threshold: float = THRESHOLD, coverage: str = "full_year",
                  keys: tuple = (), grid_dims: int = 3) -> DataFrame:
    """Unordered pairs of tickers within ``threshold`` in every month.

    ``coverage="full_year"`` admits tickers with 12 non-NULL months;
    ``"same_months"`` also admits partial years, pairing only tickers with the
    same set of months.  ``keys`` (such as ``("year",)``) run independent
    searches per key value.  Returns ``*keys, ticker_1 < ticker_2, months``.
    """
    keys = list(keys)
    profiles = monthly_profiles(monthly, tuple(keys + ["ticker"]))
    q = _qualified_profiles(profiles, coverage, keys)
    pairs = similarity_self_join(q, "ticker", "values", threshold, keys=keys + ["month_set"],
                                 grid_dims=grid_dims)
    return pairs.select(*keys, F.col("id_1").alias("ticker_1"), F.col("id_2").alias("ticker_2"),
                        merge_profiles("month_set").cast(T.ArrayType(PAIR_MONTH)).alias("months"))


def similar_pairs_with_gap(monthly: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Full-year similar pairs with their largest monthly difference ``max_gap``."""
    profiles = monthly_profiles(monthly)
    q = _qualified_profiles(profiles, "full_year", [])
    pairs = similarity_self_join(q, "ticker", "values", threshold, keys=["month_set"])
    return pairs.select(F.col("id_1").alias("ticker_1"), F.col("id_2").alias("ticker_2"),
                        chebyshev(F.col("values_1"), F.col("values_2")).alias("max_gap"))


def nearest_tickers(monthly: DataFrame, k: int = NEAREST) -> DataFrame:
    """For every full-year ticker the ``k`` others whose changes come closest to its own in all months.

    ``gap`` is the largest difference of any month; equal gaps rank the lesser
    neighbour first.  Tickers without a similar pair get neighbours too.
    """
    q = _qualified_profiles(monthly_profiles(monthly), "full_year", [])
    return nearest_neighbours(q, "ticker", "values", k).withColumnRenamed("id", "ticker")


def similar_pairs_wide(pairs: DataFrame, labels=MONTH_LABELS, columns=MONTH_COLUMNS) -> DataFrame:
    """One row per full-year pair with 12 text cells 'LBL: (x%, y%)', x and y to 2 decimals.

    ``labels`` are the month labels written in the cells and ``columns`` the
    names of the twelve cell columns, January to December.
    """
    cells = [month_cell(label, F.col("months")[i]["pct_1"], F.col("months")[i]["pct_2"]).alias(name)
             for i, (name, label) in enumerate(zip(columns, labels))]
    return pairs.select("ticker_1", "ticker_2", *cells)


def similar_pairs_by_year(prices: DataFrame, start_year: int = 2009, end_year: int = 2018,
                          threshold: float = THRESHOLD) -> DataFrame:
    """The full-year pair search run for every year of the range, as one job keyed by year."""
    rows = prices.where(year_range("date", start_year, end_year)
                        & usable("ticker", "date", "close", doubles=("close",)))
    rows = rows.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    monthly = _monthly(rows, ["year", "ticker", "month"])
    return similar_pairs(monthly, threshold, "full_year", keys=("year",))


# Reference SQL (DuckDB dialect).  Monthly changes join the month's date bounds
# back to its rows; the pair queries are brute-force self-joins of all tickers.
_LABELS_SQL = "[" + ", ".join(f"'{x}'" for x in MONTH_LABELS) + "]"


def _monthly_sql(start_year: int, end_year: int, keys: str) -> str:
    year_filter = (f"AND date >= DATE '{start_year}-01-01' AND date < DATE '{end_year + 1}-01-01'"
                   if start_year is not None else "")
    on = " AND ".join(f"r.{k} = b.{k}" for k in keys.split(", "))
    return f"""
WITH r AS (SELECT ticker, date, close, CAST(year(date) AS INTEGER) AS year,
                  CAST(month(date) AS INTEGER) AS month FROM quotes
           WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
           {year_filter}),
b AS (SELECT {keys}, min(date) AS fd, max(date) AS ld FROM r GROUP BY {keys}),
f AS (SELECT {', '.join('r.' + k for k in keys.split(', '))}, min(close) AS fc FROM r JOIN b
      ON {on} AND r.date = b.fd GROUP BY {', '.join('r.' + k for k in keys.split(', '))}),
e AS (SELECT {', '.join('r.' + k for k in keys.split(', '))}, max(close) AS lc FROM r JOIN b
      ON {on} AND r.date = b.ld GROUP BY {', '.join('r.' + k for k in keys.split(', '))})
SELECT {keys}, (lc - fc) / NULLIF(fc, 0) * 100 AS pct_change
FROM b JOIN f USING ({keys}) JOIN e USING ({keys})"""


MONTHLY_CHANGE_SQL = _monthly_sql(YEAR, YEAR, "ticker, month")

MONTHLY_CHANGE_ALL_YEARS_SQL = _monthly_sql(None, None, "ticker, year, month")

MONTHLY_PROFILES_SQL = f"""
WITH m AS ({MONTHLY_CHANGE_SQL})
SELECT ticker, list({{'month': month, 'pct_change': pct_change}} ORDER BY month) AS months,
       CAST(count(*) AS INTEGER) AS month_count, count(*) = 12 AND count(pct_change) = 12 AS full_year
FROM m GROUP BY ticker
"""

MONTHLY_MATCHES_SQL = f"""
WITH m AS ({MONTHLY_CHANGE_SQL})
SELECT a.ticker AS ticker_1, b.ticker AS ticker_2, a.month,
       CAST(a.pct_change AS DECIMAL(10, 2)) AS pct_1, CAST(b.pct_change AS DECIMAL(10, 2)) AS pct_2
FROM m a JOIN m b ON a.month = b.month AND a.ticker < b.ticker
WHERE abs(a.pct_change - b.pct_change) <= {THRESHOLD}
"""


def _pairs_sql(monthly_sql: str, coverage: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    ka = "".join(f"a.{x.strip()} = b.{x.strip()} AND " for x in keys.split(",") if x.strip())
    kp = "".join(f"AND m1.{x.strip()} = p.{x.strip()} " for x in keys.split(",") if x.strip())
    kq = "".join(f"AND m2.{x.strip()} = p.{x.strip()} " for x in keys.split(",") if x.strip())
    full = "AND count(*) = 12" if coverage == "full_year" else ""
    return f"""
WITH m AS ({monthly_sql}),
q AS (SELECT {k}ticker, list(month ORDER BY month) AS ms, count(*) AS n FROM m GROUP BY {k}ticker
      HAVING count(*) = count(pct_change) {full}),
p AS (SELECT {', '.join('a.' + x.strip() for x in keys.split(',') if x.strip()) + ', ' if keys else ''}a.ticker AS t1, b.ticker AS t2, a.n
      FROM q a JOIN q b ON {ka}a.ms = b.ms AND a.ticker < b.ticker),
ok AS (SELECT p.* FROM p
       JOIN m m1 ON m1.ticker = p.t1 {kp}
       JOIN m m2 ON m2.ticker = p.t2 AND m2.month = m1.month {kq}
       WHERE abs(m1.pct_change - m2.pct_change) <= {THRESHOLD}
       GROUP BY ALL HAVING count(*) = max(p.n))
SELECT {', '.join('ok.' + x.strip() for x in keys.split(',') if x.strip()) + ', ' if keys else ''}ok.t1 AS ticker_1, ok.t2 AS ticker_2,
       list({{'month': m1.month, 'label': {_LABELS_SQL}[m1.month], 'pct_1': m1.pct_change,
              'pct_2': m2.pct_change}} ORDER BY m1.month) AS months
FROM ok JOIN m m1 ON m1.ticker = ok.t1 {kp.replace('p.', 'ok.')}
JOIN m m2 ON m2.ticker = ok.t2 AND m2.month = m1.month {kq.replace('p.', 'ok.')}
GROUP BY ALL
"""


SIMILAR_COMPANIES_SQL = "SELECT ticker_1 AS company_1, ticker_2 AS company_2, months FROM (" + _pairs_sql(f"""
SELECT name AS ticker, month, (sum(ends.close) - sum(starts.close)) / nullif(sum(starts.close), 0) * 100 AS pct_change
FROM (SELECT ticker, CAST(month(date) AS INTEGER) AS month, min({{'date': date, 'close': close}}) AS starts, max({{'date': date, 'close': close}}) AS ends
      FROM quotes WHERE year(date) = {YEAR} AND close IS NOT NULL AND NOT isnan(close) GROUP BY ALL)
JOIN (SELECT DISTINCT ticker, name FROM listings) USING (ticker) GROUP BY name, month""", "full_year") + ")"


NEAREST_TICKERS_SQL = f"""
WITH m AS ({MONTHLY_CHANGE_SQL}),
q AS (SELECT ticker FROM m GROUP BY ticker HAVING count(*) = 12 AND count(*) FILTER (WHERE isfinite(pct_change)) = 12),
p AS (SELECT a.ticker, b.ticker AS neighbour, max(abs(a.pct_change - b.pct_change)) AS gap
      FROM m a JOIN m b ON a.month = b.month AND a.ticker <> b.ticker
      WHERE a.ticker IN (FROM q) AND b.ticker IN (FROM q) GROUP BY ALL)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY gap, neighbour) AS INTEGER) AS position, neighbour, gap
FROM p QUALIFY position <= {NEAREST}
"""

SIMILAR_PAIRS_SQL = _pairs_sql(MONTHLY_CHANGE_SQL, "full_year")

SIMILAR_PAIRS_SAME_MONTHS_SQL = _pairs_sql(MONTHLY_CHANGE_SQL, "same_months")

SIMILAR_PAIRS_BY_YEAR_SQL = _pairs_sql(
    _monthly_sql(2009, 2018, "year, ticker, month"), "full_year", keys="year")


def _cell_sql(i: int, label: str) -> str:
    return (f"'{label}: (' || CAST(CAST(round(months[{i}].pct_1, 2) AS DECIMAL(38, 2)) AS VARCHAR) || '%, ' "
            f"|| CAST(CAST(round(months[{i}].pct_2, 2) AS DECIMAL(38, 2)) AS VARCHAR) || '%)'")


SIMILAR_PAIRS_WIDE_SQL = (
    "SELECT ticker_1, ticker_2, "
    + ", ".join(f"{_cell_sql(i + 1, lab)} AS {col}" for i, (col, lab) in enumerate(zip(MONTH_COLUMNS, MONTH_LABELS)))
    + f" FROM ({SIMILAR_PAIRS_SQL})"
)
