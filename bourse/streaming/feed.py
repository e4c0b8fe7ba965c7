"""The price feed as a stream, and running a stream over everything that has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.sources.tables import QUOTES_SCHEMA


def stream_path(path: str) -> str:
    """A path a file stream source can watch: a folder or glob as given; one file as a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def quote_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only stream of price rows from Parquet files landing at ``path``, in arrival order."""
    reader = spark.readStream.schema(QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run_available(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything that has arrived, batch by batch, then stop.

    Progress and operator state live under ``checkpoint``; running again with
    the same checkpoint resumes after the last committed batch, so rows are
    neither lost nor counted twice.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def start_continuous(stream: DataFrame, sink, checkpoint: str, every: str = "1 minute",
                     output_mode: str = "update"):
    """Start the stream on a processing-time trigger and return the running query.

    Same progress and state handling as :func:`run_available`; stop it with
    ``query.stop()`` and start again with the same checkpoint to resume.
    """
    return (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())
