"""A keyed result table kept as a log of per-batch updates, with snapshots.

Each micro-batch writes the rows it updated into its own ``log/epoch=<id>``
folder, replacing that folder if the batch is replayed after a failure, so a
batch is applied at most once.  The current table is, per key, the row of the
latest epoch that touched it.  :func:`compact` writes the current table as a
snapshot ``snapshots/epoch=<id>`` covering every epoch up to ``id``; readers
then combine the newest snapshot with only the later log epochs (both picked
by partition pruning), so reading stays proportional to the table plus recent
changes rather than to the whole history.  Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def log_dir(path: str) -> str:
    return f"{path.rstrip('/')}/log"


def snapshot_dir(path: str) -> str:
    return f"{path.rstrip('/')}/snapshots"


def epoch_writer(path: str):
    """A ``foreachBatch`` sink that writes each batch's updated rows to ``log/epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir(path)}/epoch={epoch_id}")
    return write


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException:
        return None


def _latest_epoch(df: DataFrame | None) -> int | None:
    return None if df is None else df.agg(F.max("epoch")).first()[0]


def current_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest snapshot and of every log epoch after it, with their ``epoch``."""
    log = _read(spark, log_dir(path), schema)
    snaps = _read(spark, snapshot_dir(path), schema)
    base = _latest_epoch(snaps)
    if base is None:
        empty = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
        return spark.createDataFrame([], empty) if log is None else log
    recent = snaps.where(F.col("epoch") == base)
    return recent if log is None else recent.unionByName(log.where(F.col("epoch") > base))


def latest_by_key(spark: SparkSession, path: str, schema: T.StructType, keys: list) -> DataFrame:
    """Per key, the row written by the latest epoch."""
    rows = current_rows(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("epoch")).alias("_r")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list) -> int | None:
    """Write the current table as a snapshot covering every logged epoch; returns that epoch."""
    upto = _latest_epoch(_read(spark, log_dir(path), schema))
    if upto is None or upto == _latest_epoch(_read(spark, snapshot_dir(path), schema)):
        return upto
    current = latest_by_key(spark, path, schema, keys).select(*[f.name for f in schema.fields])
    current.write.mode("overwrite").parquet(f"{snapshot_dir(path)}/epoch={upto}")
    return upto
