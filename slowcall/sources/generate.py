"""Seeded, distributed generation of record workloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_TIME = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def seeded_int(seed: int, i: Column) -> Column:
    """A reproducible 32-bit integer per row: the first 8 hex digits of ``md5("<seed>:<i>")``.

    Unlike ``rand(seed)`` it does not depend on how rows are partitioned.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), i.cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("bigint")


def generate_records(
    spark: SparkSession,
    n: int,
    *,
    seed: int = 42,
    min_cost: int = 10,
    max_cost: int = 400,
    base: dt.datetime = BASE_TIME,
    step_ms: int = 2,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` records: key ``key_<i>`` (at least 3 digits), cost in ``[min_cost, max_cost)``, ts ``base + i * step_ms``.

    The rows come from ``spark.range`` and are computed per partition, so the
    workload is generated in parallel and is the same for any partitioning.
    """
    if max_cost <= min_cost:
        raise ValueError("max_cost must exceed min_cost")
    base_ms = int(base.timestamp() * 1000)
    i = F.col("id")
    rows = spark.range(0, n, 1, partitions or spark.sparkContext.defaultParallelism)
    return rows.select(
        F.format_string("key_%03d", i).alias("key"),
        (F.lit(min_cost) + seeded_int(seed, i) % F.lit(max_cost - min_cost)).alias("cost_ms"),
        F.timestamp_millis(F.lit(base_ms) + i * F.lit(step_ms)).alias("ts"),
    )
