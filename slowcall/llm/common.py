"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowcall.session import ship_package, work_dir

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of ``tables_dir``; also makes this package importable by Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder of the cluster and read it back.

    Later steps then start from files that outlive any executor, and a costly or
    order-dependent step runs once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
