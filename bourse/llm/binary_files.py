"""Binary files written and read by Spark itself, so that any file system it knows will do.

The text writer puts the bytes of a string out as they are, followed by a
separator.  So a table of byte strings becomes binary files, with the committed,
repeatable output of every Spark job, and tasks need no file system client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(rows: DataFrame, path: str, rows_per_file: int = 0, end: bytes = b"\n",
                 folder: str | None = None, compression: str = "none") -> None:
    """Write the byte strings in ``content`` in row order, each followed by ``end``.

    Every task writes its own files, of at most ``rows_per_file`` rows if that is
    not 0.  ``folder`` names a column whose values become folders for the rows.
    """
    writer = (rows.select(F.col("content").cast("string").alias("value"), *[folder] * bool(folder)).write
              .option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1"))
              .option("maxRecordsPerFile", rows_per_file).option("compression", compression))
    (writer.partitionBy(folder) if folder else writer).text(path)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """``path, content``: one row per file that holds anything."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
