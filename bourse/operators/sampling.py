"""Repeatable subsets: the first rows in a total order, and exact-size resampling.

:func:`resample` draws exactly ``round(N * factor)`` rows with replacement.  It
never puts all rows through one task: rows are counted by a hash, the number of
times that each is drawn follows from those counts, and only the rows themselves
are joined to it.  A row repeated a million times is one row with a count.  The
draws depend only on the seed and the data, never on partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.session import checkpoint_root

# Rows whose draws are dealt out together.
BUCKET_ROWS = 1_000_000
# Copies of one drawn row that a task writes out at a time.
PART_ROWS = 65_536


def _integer_key(df: DataFrame, name: str):
    """The column as an exactly ordered integer (micros, days or the integer itself), if it is one."""
    t = df.schema[name].dataType
    if isinstance(t, T.TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(t, T.DateType):
        return F.unix_date(F.col(name)).cast("long")
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.col(name).cast("long")
    return None


def _cutoff(df: DataFrame, key, need: int, lo: int, hi: int, cap: int, fanout: int = 1000) -> int:
    """Least integer ``c`` with at least ``need`` keys <= c, found to within a bucket of <= ``cap`` rows.

    Each round counts the rows per bucket of the current range (one small
    partial aggregate, pruned to that range at the scan) and keeps the bucket
    where the running count reaches ``need``.
    """
    while True:
        width = max(1, -(-(hi - lo + 1) // fanout))
        bucket = F.floor((key - F.lit(lo)) / F.lit(width)).cast("long")
        hist = (df.where((key >= lo) & (key <= hi)).groupBy(bucket.alias("_b"))
                .agg(F.count(F.lit(1)).alias("_n")).orderBy("_b").collect())
        running = 0
        for row in hist:
            if running + row["_n"] >= need:
                b, count = row["_b"], row["_n"]
                break
            running += row["_n"]
        need -= running
        lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
        if count <= cap or width == 1:
            return hi


def head_rows(df: DataFrame, n: int, order: list, candidate_cap: int | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (ascending, NULL first, NaN after all numbers).

    When the leading order column is a timestamp, date or integer, a cut-off
    on it is found first so that only about ``n`` candidate rows reach the
    final top-n merge, instead of ``n`` rows from every partition.
    ``candidate_cap`` bounds the rows of the last cut-off bucket (default
    ``max(4 * n, 1_000_000)``).
    """
    ordered = [F.asc_nulls_first(c) for c in order]
    key = _integer_key(df, order[0])
    total, present, lo, hi = df.agg(
        F.count(F.lit(1)), F.count(key if key is not None else F.lit(None)),
        F.min(key if key is not None else F.lit(None)), F.max(key if key is not None else F.lit(None))).first()
    if n >= total:
        return df.orderBy(*ordered)
    nulls = total - present
    if key is None or n <= nulls:
        return df.orderBy(*ordered).limit(n)
    cut = _cutoff(df, key, n - nulls, lo, hi, cap=candidate_cap or max(4 * n, 1_000_000))
    candidates = df.where(key.isNull() | (key <= cut))
    return candidates.orderBy(*ordered).limit(n)


def round_half_even(x: float) -> int:
    """Python's rounding of the target size, halves to even."""
    return int(round(x))


def _keyed(df: DataFrame) -> DataFrame:
    """The rows with two hashes over all columns, 96 bits that tell different rows apart; copies have equal ones."""
    values = [x for c in df.columns for x in (F.isnull(c), F.col(c))]
    return df.select("*", F.xxhash64(*values).alias("_key_1"), F.hash(*values).alias("_key_2"))


def _draws(counted: DataFrame, factors: list, seed: int) -> DataFrame:
    """``_key_1, _key_2`` and ``_times_0``, ...: how often each distinct row is drawn at each factor, if at any.

    The draws of a factor are first split over buckets of rows and then, within
    each bucket, over its rows, both in proportion to the rows there.  That equals
    drawing every row by itself, and needs only counts.
    """
    total = counted.agg(F.sum("_rows")).first()[0] or 0
    buckets = -(-total // BUCKET_ROWS) or 1
    bucket = F.pmod("_key_1", F.lit(buckets)).alias("_bucket")
    sizes = np.zeros(buckets, np.int64)
    for row in counted.groupBy(bucket).agg(F.sum("_rows").alias("n")).collect():
        sizes[row["_bucket"]] = row["n"]
    seeds = [[seed, *f.as_integer_ratio()] for f in map(float, factors)]
    shares = [np.random.default_rng(s).multinomial(round_half_even(total * f), sizes / max(total, 1)) for s, f in zip(seeds, factors)]

    def drawn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_key_1", "_key_2"])
        number = int(rows["_bucket"].iloc[0])
        times = {f"_times_{k}": np.random.default_rng([*s, number]).multinomial(share[number], rows["_rows"] / sizes[number])
                 for k, (s, share) in enumerate(zip(seeds, shares))}
        return rows[["_key_1", "_key_2"]].assign(**times)[sum(times.values()) > 0]

    schema = ", ".join(["_key_1 long", "_key_2 int", *(f"_times_{k} long" for k in range(len(factors)))])
    return counted.select("*", bucket).groupBy("_bucket").applyInPandas(drawn, schema)


def resamples(df: DataFrame, factors: list, seed: int = 42) -> DataFrame:
    """For each factor exactly ``round(N * factor)`` rows, drawn independently with replacement.

    Returns the columns of ``df`` and ``_which``, the position of the factor.  Every
    input row is equally likely, and the same seed gives the same rows however they
    are partitioned.  The rows are scanned once to be counted by hashes, which are
    small, and once more for the rows themselves, whatever the number of factors.
    """
    checkpoint_root(df.sparkSession)
    counted = _keyed(df).groupBy("_key_1", "_key_2").agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    draws = _draws(counted, factors, seed).checkpoint()
    row = F.first(F.struct(*df.columns)).alias("_row")
    times = [F.struct(F.lit(k).alias("_which"), F.col(f"_times_{k}").alias("_times")) for k in range(len(factors))]
    picked = _keyed(df).groupBy("_key_1", "_key_2").agg(row).join(draws, ["_key_1", "_key_2"]) \
        .select("_key_1", "_row", F.inline(F.array(*times))).where("_times > 0")
    picked = picked.withColumn("_part", F.explode(F.sequence(F.lit(0), F.expr(f"(_times - 1) div {PART_ROWS}"))))
    if not draws.where(" OR ".join(f"_times_{k} > {PART_ROWS}" for k in range(len(factors)))).isEmpty():
        # A row that is drawn very often is written out by several tasks.
        picked = picked.repartition("_key_1", "_which", "_part")
    times = F.least(F.lit(PART_ROWS), F.col("_times") - F.col("_part") * PART_ROWS).cast("int")
    return picked.select("_row.*", "_which", F.explode(F.array_repeat(F.lit(0), times))).drop("col")


def resample(df: DataFrame, factor: float, seed: int = 42) -> DataFrame:
    """Exactly ``round(N * factor)`` rows drawn independently with replacement; see :func:`resamples`."""
    return resamples(df, [factor], seed).drop("_which")
