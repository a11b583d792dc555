"""Jobs that call once for what many rows share: a customer's orders, the copies of a landed file, a key's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowcall.operators import calls as C
from slowcall.operators.cache import cached_map
from slowcall.plans.calls import DEFAULT_DEADLINE_MS, WIDE_CAPACITY, deadline_service
from slowcall.plans.service import CustomerService
from slowcall.session import use_utc, work_dir
from slowcall.sinks.text import audit_fanout, write_table
from slowcall.sources.lines import parse_lines
from slowcall.sources.tables import read_table


def orders_customer_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its customer's answer from a slow lookup that is called once per customer."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey")
    called = C.guarded_map(
        orders.select("o_custkey").where("o_custkey IS NOT NULL").distinct(), CustomerService(), inputs=["o_custkey"],
        timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY, ordered=False,
        partitions=spark.sparkContext.defaultParallelism,
    )
    answers = audit_fanout(C.flatten_outcome(called), f"{work_dir(spark, 'customer-lookup')}/answers")
    return orders.join(answers, "o_custkey", "left").select("o_orderkey", "o_custkey", "status", "value")


def landed_files_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file enriched once: copies under other names are found by content and never called.

    Files are equal if they hold the same numbered lines. Two sums of hashes
    over the lines tell that without gathering a file anywhere.
    """
    use_utc(spark)
    root = work_dir(spark, "files-once")
    lines = read_table(spark, tables_dir, "request_lines").select("file_name", "line_no", "value", "landed_at")
    hashes = [F.sum(F.xxhash64(*c).cast("decimal(38,0)")).alias(n) for n, c in {"h1": ("line_no", "value"), "h2": ("value", "line_no")}.items()]
    files = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"), F.min("landed_at").alias("landed_at"), *hashes)
    content = ["n_lines", "h1", "h2"]
    originals = files.groupBy(*content).agg(F.min(F.struct("landed_at", "file_name")).alias("first"))
    files = audit_fanout(
        files.join(originals, content).select("file_name", "n_lines", F.col("first.file_name").alias("original")), f"{root}/files"
    )
    parsed = parse_lines(lines.join(files.where("file_name = original"), "file_name", "left_semi"))
    write_table(parsed.where("NOT ok").select("file_name", "line_no", "value", "reason"), f"{root}/bad_lines")
    called = C.guarded_map(
        parsed.where("ok").select("file_name", "line_no", "key", "cost_ms"), deadline_service(DEFAULT_DEADLINE_MS),
        inputs=["key", "cost_ms"], timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY, ordered=False,
        partitions=spark.sparkContext.defaultParallelism,
    )
    outcomes = audit_fanout(C.flatten_outcome(called), f"{root}/outcomes")
    bad = spark.read.parquet(f"{root}/bad_lines").select("file_name", F.lit("bad").alias("status"))
    counts = outcomes.select("file_name", "status").unionByName(bad).groupBy("file_name").agg(
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("bad", "success", "timeout")]
    )
    return files.join(counts, "file_name", "left").select(
        "file_name", F.expr("nullif(original, file_name)").alias("copy_of"), "n_lines",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_bad", "n_success", "n_timeout")],
    )


def daily_cache_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with an answer for its key, which is asked for until it comes and then serves the rest of the day."""
    use_utc(spark)
    requests = read_table(spark, tables_dir, "call_requests").select("msg_id", "key", "cost_ms", "arrived_at").distinct()
    return cached_map(
        requests.withColumn("day", F.to_date("arrived_at")), deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"],
        group=["key", "day"], time="arrived_at", id_col="msg_id", root=work_dir(spark, "daily-cache"),
        timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY, partitions=spark.sparkContext.defaultParallelism,
    )


# Expected results as SQL (DuckDB, with the tables as views), checked by the tests.

ORDERS_CUSTOMER_LOOKUP_JOB_SQL = """
SELECT o_orderkey, o_custkey,
       CASE WHEN o_custkey::VARCHAR LIKE '%07' THEN 'timeout' WHEN o_custkey::VARCHAR LIKE '%13' THEN 'error'
            WHEN o_custkey IS NOT NULL THEN 'success' END AS status,
       CASE WHEN status = 'success' THEN 'customer ' || o_custkey END
FROM orders
"""

LANDED_FILES_ONCE_JOB_SQL = r"""
WITH f AS (
  SELECT file_name, list((line_no, value) ORDER BY line_no, value) AS content, min(landed_at) AS landed, count(*) AS n
  FROM request_lines GROUP BY file_name),
o AS (SELECT file_name, n, first_value(file_name) OVER (PARTITION BY content ORDER BY landed, file_name) AS original FROM f),
l AS (SELECT file_name, string_split(regexp_replace(value, '\r$', ''), ',')[2] AS cost FROM request_lines),
c AS (
  SELECT file_name, CASE WHEN regexp_full_match(cost, '[0-9]+') THEN TRY_CAST(cost AS BIGINT) END AS cost FROM l)
SELECT file_name, nullif(original, file_name), n,
       CASE WHEN original = file_name THEN count(*) FILTER (WHERE cost IS NULL) ELSE 0 END,
       CASE WHEN original = file_name THEN count(*) FILTER (WHERE cost < 1000) ELSE 0 END,
       CASE WHEN original = file_name THEN count(*) FILTER (WHERE cost >= 1000) ELSE 0 END
FROM o JOIN c USING (file_name) GROUP BY file_name, original, n
"""

DAILY_CACHE_ENRICH_JOB_SQL = """
WITH m AS (SELECT DISTINCT msg_id, key, cost_ms, arrived_at FROM call_requests),
f AS (
  SELECT *, {'at': arrived_at, 'id': msg_id, 'cost': cost_ms} AS own,
         min(CASE WHEN key IS NOT NULL AND cost_ms BETWEEN 0 AND 999 THEN own END)
           OVER (PARTITION BY key, CAST(arrived_at AS DATE)) AS good
  FROM m)
SELECT msg_id, good IS NULL OR own <= good AS called,
       CASE WHEN own >= good THEN 'success' WHEN key IS NULL OR cost_ms IS NULL OR cost_ms < 0 THEN 'error' ELSE 'timeout' END,
       CASE WHEN own >= good THEN good.id END,
       CASE WHEN own >= good THEN '[' || repeat(' ', greatest(0, 6 - length(key))) || key || ' | '
           || repeat(' ', greatest(0, 6 - length(CAST(good.cost AS VARCHAR)))) || good.cost || ']' END
FROM f
"""
