"""Reading the record tables and turning them into the record shape the call operators take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD_COLUMNS = ["msg_id", "key", "cost_ms", "ts"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_source(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The record stream of an existing table: its record columns, values and nulls unchanged."""
    return df.select(*(columns or RECORD_COLUMNS))


def project_keyed(df: DataFrame, key: str = "key", columns: list[str] | None = None) -> DataFrame:
    """Pair each record with its key, so keyed operators can carry the key past a call."""
    cols = columns or RECORD_COLUMNS
    return df.select(F.col(key).alias("key"), F.struct(*[F.col(c) for c in cols]).alias("record"))


def events_as_records(events: DataFrame) -> DataFrame:
    """Events with ``ts`` as a UTC ``timestamp`` (it is stored without a time zone)."""
    return events.withColumn("ts", F.col("ts").cast("timestamp"))


def with_file_order(df: DataFrame, out: str = "_pos") -> DataFrame:
    """Add the row's position in file order, counted from 0: files by path, then rows within a file.

    Where a file starts comes from a small table of the files' row counts, joined back by path.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = meta.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    files = files.select("_file", (F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")).alias("_start"))
    joined = meta.join(files, "_file", "left")
    return joined.withColumn(out, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")
