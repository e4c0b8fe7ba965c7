"""Named tables in the session catalog: declare, load, save, read and drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def declare_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "parquet",
                  partition_by: list | None = None) -> None:
    """Create the table with a fixed schema if it does not exist yet."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {fmt}{parts}")


def load_table(spark: SparkSession, name: str, df: DataFrame, schema: T.StructType,
               partition_by: list | None = None) -> DataFrame:
    """Declare ``name`` with ``schema`` and overwrite its contents with ``df``.

    Columns bind by position, as in the declared schema; afterwards the table
    holds exactly the rows of ``df``.
    """
    declare_table(spark, name, schema, partition_by=partition_by)
    df.select(*[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]) \
      .write.insertInto(name, overwrite=True)
    return spark.table(name)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the named table with ``df`` (overwrite save mode) and return it."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_rows(spark: SparkSession, name: str, df: DataFrame, folder: str) -> None:
    """Make the stored table ``name`` hold exactly the rows of ``df``, in one step.

    The rows are first written whole to ``folder``, a new one of the caller's, and
    then the table is pointed at it.  Until that moment readers see the old rows,
    and a run that fails leaves them as they were.  The old files stay in place, so
    ``df`` may be computed from the table itself, and readers that have begun can end.
    """
    columns = spark.table(name).schema.fields
    df.select(*[F.col(f.name).cast(f.dataType) for f in columns]).write.mode("error").parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
