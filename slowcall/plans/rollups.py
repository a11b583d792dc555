"""Small hourly summaries of call times, from which percentiles of any span follow.

A summary is a quantile sketch (KLL): its size is bounded however many calls it
covers, and merging sketches is as exact as sketching all calls at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowcall.session import use_utc, work_dir
from slowcall.sinks.text import write_table
from slowcall.sources.tables import read_table

#: Numbers a sketch keeps at its top level; ranks are then right to about a fifth of a percent.
SKETCH_SIZE = 1600
PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def hourly_latency(outcomes: DataFrame) -> DataFrame:
    """``(run_id, hour, n_calls, times)``: the successful calls of each run and hour, summarized."""
    ok = outcomes.where("status = 'success'").groupBy("run_id", F.date_trunc("hour", "started_at").alias("hour"))
    return ok.agg(F.count("*").alias("n_calls"), F.kll_sketch_agg_bigint("elapsed_ms", SKETCH_SIZE).alias("times"))


def merged_latency(summaries: DataFrame, *span: str) -> DataFrame:
    """Summaries merged per group of ``span``; they have the form of the ones they come from."""
    merged = F.kll_merge_agg_bigint("times", SKETCH_SIZE).alias("times")
    return summaries.groupBy(*span).agg(F.sum("n_calls").alias("n_calls"), merged)


def latency_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of call times per run, for each day and over all, from stored hourly summaries alone."""
    use_utc(spark)
    path = f"{work_dir(spark, 'latency')}/hourly"
    write_table(hourly_latency(read_table(spark, tables_dir, "call_outcomes")), path)
    hours = spark.read.parquet(path).withColumn("span", F.date_format("hour", "yyyy-MM-dd"))
    days = merged_latency(hours, "run_id", "span")
    spans = days.unionByName(merged_latency(days, "run_id").withColumn("span", F.lit("all")))
    found = F.kll_sketch_get_quantile_bigint("times", F.array(*map(F.lit, PERCENTILES.values())))
    return spans.withColumn("found", found).select(
        "run_id", "span", "n_calls", *[F.get("found", F.lit(i)).alias(name) for i, name in enumerate(PERCENTILES)]
    )
