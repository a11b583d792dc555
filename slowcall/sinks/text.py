"""Text and table sinks that replace earlier output, and the audit fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_text(df: DataFrame, path: str, column: str = "value", files: int | None = None) -> None:
    """Write one line per row, replacing earlier output at ``path``.

    ``files`` sets the number of part files with a shuffle, so the calls that
    produced the rows keep their own parallelism (``coalesce`` would pull the
    whole upstream stage down to ``files`` tasks).
    """
    out = df.select(column)
    if files is not None:
        out = out.repartition(files)
    out.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table."""
    df.write.mode(mode).parquet(path)


def audit_fanout(df: DataFrame, audit_path: str) -> DataFrame:
    """Write every row (call outcomes, failures included) to an audit table and return it read back.

    Later consumers, such as a join, read the written outcomes instead of the
    plan that made the calls, so each row is called once even with several
    consumers, and a lost executor does not call again.
    """
    write_table(df, audit_path)
    spark: SparkSession = df.sparkSession
    return spark.read.parquet(audit_path)
