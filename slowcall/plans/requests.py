"""Jobs over the request log (``call_requests``), the input of every calling job.

They shape records for the call operators, dedupe redeliveries, plan the
calls (hot keys, deadlines, partitioning) and audit the log's keys and delays.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowcall.functions.records import format_result as format_result_col
from slowcall.functions.records import normalize_key, source_kind
from slowcall.operators.audit import magnitude_block, max_before, running_total
from slowcall.session import use_utc
from slowcall.sources import generate, tables

TARGET_SHARES = (0.5, 0.9, 0.99, 0.999)
LATE_AFTER = "10 minutes"
LATE_AFTER_US = 600_000_000
# Watermark delays compared by the lateness report.
WATERMARK_DELAYS = (("1 minute", 60_000_000), ("10 minutes", 600_000_000), ("1 hour", 3_600_000_000),
                    ("6 hours", 21_600_000_000), ("1 day", 86_400_000_000))
# Candidate deadlines of the wait budget.
BUDGET_DEADLINES_MS = (100, 500, 1000, 2000, 3000)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, tables_dir, "call_requests")


def table_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record stream of the request log: msg_id, key, cost_ms and ts, unchanged."""
    return tables.table_source(_requests(spark, tables_dir))


def project_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record paired with its key."""
    return tables.project_keyed(_requests(spark, tables_dir))


def format_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed-width ``[key | cost]`` result text of every record."""
    r = _requests(spark, tables_dir)
    return r.select("msg_id", format_result_col("key", "cost_ms").alias("text"))


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message: redelivered copies (equal msg_id, equal columns) are dropped."""
    return _requests(spark, tables_dir).dropDuplicates(["msg_id"])


def hot_key_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most requests and their share of all requests (null keys count in the total)."""
    r = _requests(spark, tables_dir).select("key")
    total = r.select(F.count(F.lit(1))).scalar()
    top = (
        r.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), "key")
        .limit(k)
    )
    # The window runs over at most k rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), "key")).cast("int")
    return top.select(rank.alias("rank"), "key", "n_rows", (F.col("n_rows") / total).alias("share"))


def hot_key_call_spread(spark: SparkSession, tables_dir: str, tasks: int = 4) -> DataFrame:
    """Per key, the tasks its calls occupy and the most on one task, when dealt by key and round robin."""
    r = tables.with_file_order(_requests(spark, tables_dir).select("key"))
    per_task = r.groupBy("key", (F.col("_pos") % tasks).alias("task")).agg(F.count("*").alias("n"))
    return per_task.groupBy("key").agg(
        F.sum("n").alias("n_calls"), F.lit(1).cast("long").alias("tasks_by_key"),
        F.count("*").alias("tasks_round_robin"), F.max("n").alias("max_calls_round_robin"),
    )


def key_normalization_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms (NFC, trimmed, lower case) shared by two or more distinct raw keys.

    Keys are counted first, so the Python normalization runs once per distinct
    key rather than once per row.
    """
    per_key = (
        _requests(spark, tables_dir)
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    normed = per_key.withColumn("norm_key", normalize_key("key"))
    return (
        normed.groupBy("norm_key")
        .agg(F.count(F.lit(1)).alias("n_raw_keys"), F.sum("n").cast("bigint").alias("n_rows"))
        .filter(F.col("n_raw_keys") >= 2)
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows, rows without event time, rows over 10 minutes late, worst delay."""
    r = _requests(spark, tables_dir)
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("ts")
    return r.groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ts").isNull()).alias("n_null_ts"),
        F.count_if(delay_us > LATE_AFTER_US).alias("n_late"),
        F.max(F.floor(delay_us / 1000)).cast("bigint").alias("max_delay_ms"),
    )


def deadline_for_target_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest whole deadline that lets each target share of distinct requests succeed.

    A call succeeds under deadline D when its cost is below D, so the answer
    for share t = num/den is one more than the k-th smallest cost, with
    k = ceil(t * n) = (num * n + den - 1) div den.  Costs are counted per
    distinct value, a running total over the costs gives each cost's rank,
    and one aggregation finds, for every target, the first cost whose rank
    reaches k.  n comes from a scalar subquery in the same plan.  All of it
    is integer arithmetic, exact for costs beyond 2^53.
    """
    r = _requests(spark, tables_dir).select("msg_id", "key", "cost_ms")
    # Redelivered copies are identical, so distinct messages are distinct (msg_id, cost) pairs.
    eligible = r.filter(F.col("key").isNotNull() & (F.col("cost_ms") >= 0)).select("msg_id", "cost_ms").distinct()
    per_cost = eligible.groupBy("cost_ms").agg(F.count(F.lit(1)).alias("n"))
    cum = running_total(per_cost, ["cost_ms"], "n", out="cum", block=magnitude_block("cost_ms"))
    n = per_cost.select(F.sum("n")).scalar()
    shares = [Fraction(str(t)) for t in TARGET_SHARES]
    ks = [F.expr(f"({s.numerator} * n_all + {s.denominator - 1}) div {s.denominator}") for s in shares]
    firsts = cum.withColumn("n_all", n).agg(
        *[F.min(F.when(F.col("cum") >= k, F.col("cost_ms"))).alias(f"c{i}") for i, k in enumerate(ks)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("target"),
                F.greatest(F.lit(1).cast("bigint"), F.coalesce(F.col(f"c{i}") + 1, F.lit(1).cast("bigint"))).alias(
                    "deadline_ms"
                ),
            )
            for i, t in enumerate(TARGET_SHARES)
        ]
    )
    return firsts.select(F.inline(rows))


def call_wait_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source kind and candidate deadline: calls, timeouts and the seconds spent waiting.

    Over distinct messages with a key and a non-negative cost, a call under
    deadline D waits ``min(cost, D)`` and times out when ``cost >= D``.  The
    total wait divided by ``tasks * capacity`` is the wall time a job needs,
    which sizes deadlines and calls in flight before running it.  One pass
    computes every deadline at once.
    """
    r = _requests(spark, tables_dir).select("msg_id", "key", "cost_ms", "source")
    # Redelivered copies are identical, so a distinct over the projected columns keeps one per message.
    msgs = r.filter(F.col("key").isNotNull() & (F.col("cost_ms") >= 0)).select("msg_id", "cost_ms", "source").distinct()
    cost = F.col("cost_ms")
    aggs = [F.count(F.lit(1)).alias("n_calls")]
    for d in BUDGET_DEADLINES_MS:
        aggs += [
            F.count_if(cost >= d).alias(f"t{d}"),
            F.sum(F.least(cost, F.lit(d))).alias(f"w{d}"),
        ]
    per_kind = msgs.groupBy(source_kind("source").alias("source_kind")).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(d).cast("bigint").alias("timeout_ms"),
                F.col(f"t{d}").alias("n_timeout"),
                (F.col(f"w{d}") / 1000.0).alias("wait_seconds"),
            )
            for d in BUDGET_DEADLINES_MS
        ]
    )
    return per_kind.select("source_kind", "n_calls", F.inline(rows)).withColumn(
        "timeout_share", F.col("n_timeout") / F.col("n_calls")
    )


def partition_by_key(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Spread records by key and show that each key sits in exactly one partition.

    The per-(key, partition) and per-key counts reuse the key partitioning,
    so the plan holds one shuffle.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = _requests(spark, tables_dir).select("key").repartition(n, "key")
    tagged = spread.withColumn("_pid", F.spark_partition_id())
    per_part = tagged.groupBy("key", "_pid").agg(F.count(F.lit(1)).alias("n"))
    return per_part.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_partitions")
    )


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with an event time, with its 2-second tumbling window."""
    r = _requests(spark, tables_dir).select("msg_id", "ts")
    return r.withColumn("w", F.window("ts", "2 seconds")).select(
        "msg_id", "ts", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
    )


def ingestion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record stamped with the time it entered the job (one stamp per query)."""
    return _requests(spark, tables_dir).select("msg_id", F.current_timestamp().alias("ingest_ts"))


def event_time_watermark(spark: SparkSession, tables_dir: str, block_rows: int = 1_000_000) -> DataFrame:
    """Which records a 10-minute watermark treats as late when the log arrives as a stream.

    A record is late when its event time is more than 10 minutes behind the
    largest event time of all earlier records in file order; the running
    maximum is a blocked prefix scan, so no task holds the whole log.
    """
    r = tables.with_file_order(_requests(spark, tables_dir).select("msg_id", "ts", "arrived_at"))
    scanned = max_before(r, ["_pos"], "ts", out="_max_before", block_rows=block_rows)
    behind = F.unix_micros("_max_before") - F.unix_micros("ts")
    is_late = F.when(F.col("ts").isNull(), F.lit(None)).otherwise(F.coalesce(behind > LATE_AFTER_US, F.lit(False)))
    return scanned.select("msg_id", "ts", "arrived_at", is_late.alias("is_late"))


def late_watermark_loss(spark: SparkSession, tables_dir: str, block_rows: int = 1_000_000) -> DataFrame:
    """For several watermark delays, how many records a stream of the log would treat as late.

    A record is late under delay W when its event time is more than W behind
    the largest event time of all earlier records in file order (the running
    maximum is the blocked scan of :func:`event_time_watermark`).  One pass
    counts every delay, to choose a delay that loses little data while
    keeping state small.
    """
    r = tables.with_file_order(_requests(spark, tables_dir).select("ts"))
    scanned = max_before(r, ["_pos"], "ts", out="_max_before", block_rows=block_rows)
    behind = F.unix_micros("_max_before") - F.unix_micros("ts")
    counts = scanned.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(behind > F.lit(us)).alias(f"l{i}") for i, (_n, us) in enumerate(WATERMARK_DELAYS)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("delay"), F.lit(us // 1000).cast("bigint").alias("delay_ms"),
                     F.col(f"l{i}").alias("n_late"))
            for i, (name, us) in enumerate(WATERMARK_DELAYS)
        ]
    )
    return counts.select("n_rows", F.inline(rows)).select(
        "delay", "delay_ms", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share")
    )


def generate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded workload as large as the request log: keys, costs of 10 to 399 ms, times 2 ms apart."""
    n = _requests(spark, tables_dir).count()
    return generate.generate_records(spark, n, seed=42, min_cost=10, max_cost=400)


# Expected results as SQL (DuckDB, with the tables as views), checked by the tests.

TABLE_SOURCE_SQL = "SELECT msg_id, key, cost_ms, ts FROM call_requests"

PROJECT_KEYED_SQL = """
SELECT key, struct_pack(msg_id := msg_id, key := key, cost_ms := cost_ms, ts := ts) AS record FROM call_requests
"""

FORMAT_RESULT_SQL = """
SELECT msg_id,
       '[' || repeat(' ', greatest(0, 6 - length(key))) || key || ' | '
           || repeat(' ', greatest(0, 6 - length(CAST(cost_ms AS VARCHAR)))) || CAST(cost_ms AS VARCHAR) || ']' AS text
FROM call_requests
"""

DEDUPE_REDELIVERIES_SQL = "SELECT DISTINCT * FROM call_requests"

HOT_KEY_CALL_SPREAD_SQL = """
WITH t AS (SELECT key, file_row_number % 4 AS task, count(*) AS n
           FROM read_parquet('{call_requests}', file_row_number = true) GROUP BY ALL)
SELECT key, sum(n)::BIGINT, 1, count(*), max(n) FROM t GROUP BY key
"""

HOT_KEY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, key) AS INTEGER) AS rank, key, n_rows,
       n_rows / (SELECT count(*) FROM call_requests) AS share
FROM (SELECT key, CAST(count(*) AS BIGINT) AS n_rows FROM call_requests WHERE key IS NOT NULL GROUP BY key)
ORDER BY n_rows DESC, key LIMIT 10
"""

KEY_NORMALIZATION_AUDIT_SQL = """
WITH k AS (SELECT key, lower(trim(nfc_normalize(key), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS norm_key
           FROM call_requests WHERE key IS NOT NULL)
SELECT norm_key, CAST(count(DISTINCT key) AS BIGINT) AS n_raw_keys, CAST(count(*) AS BIGINT) AS n_rows
FROM k GROUP BY norm_key HAVING count(DISTINCT key) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(arrived_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS n_null_ts,
       CAST(count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(ts) > 600000000) AS BIGINT) AS n_late,
       CAST(max((epoch_us(arrived_at) - epoch_us(ts)) // 1000) AS BIGINT) AS max_delay_ms
FROM call_requests GROUP BY ALL
"""

DEADLINE_FOR_TARGET_SUCCESS_SQL = """
WITH e AS (SELECT DISTINCT msg_id, cost_ms FROM call_requests WHERE key IS NOT NULL AND cost_ms >= 0),
n AS (SELECT count(*) AS n FROM e),
t AS (SELECT unnest([0.5, 0.9, 0.99, 0.999]) AS target),
c AS (SELECT cost_ms, count(*) OVER (ORDER BY cost_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le FROM e)
SELECT t.target, CAST(greatest(1, min(c.cost_ms) + 1) AS BIGINT) AS deadline_ms
FROM t, n, c WHERE c.le >= ceil(t.target * n.n - 1e-9) GROUP BY t.target
"""

PARTITION_BY_KEY_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS n_rows, CAST(1 AS BIGINT) AS n_partitions FROM call_requests GROUP BY key
"""

TUMBLING_WINDOW_SQL = """
SELECT msg_id, ts, make_timestamptz(floor(epoch_us(ts) / 2000000)::BIGINT * 2000000) AS window_start,
       make_timestamptz(floor(epoch_us(ts) / 2000000)::BIGINT * 2000000 + 2000000) AS window_end
FROM call_requests WHERE ts IS NOT NULL
"""

EVENT_TIME_WATERMARK_SQL = """
SELECT msg_id, ts, arrived_at,
       CASE WHEN ts IS NULL THEN NULL
            ELSE coalesce(epoch_us(max(ts) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                          - epoch_us(ts) > 600000000, false) END AS is_late
FROM read_parquet('{call_requests}', file_row_number = true)
"""

GENERATE_RECORDS_SQL = """
SELECT 'key_' || lpad(CAST(i AS VARCHAR), CAST(greatest(3, length(CAST(i AS VARCHAR))) AS INTEGER), '0') AS key,
       CAST(10 + (CAST(('0x' || substr(md5('42:' || CAST(i AS VARCHAR)), 1, 8)) AS BIGINT) % 390) AS BIGINT) AS cost_ms,
       make_timestamptz(CAST(epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') + 2000 * i AS BIGINT)) AS ts
FROM range((SELECT count(*) FROM call_requests)) r(i)
"""

CALL_WAIT_BUDGET_SQL = """
WITH m AS (SELECT DISTINCT msg_id, cost_ms, split_part(source, ':', 1) AS source_kind
           FROM call_requests WHERE key IS NOT NULL AND cost_ms >= 0),
d AS (SELECT unnest([100, 500, 1000, 2000, 3000]) AS timeout_ms)
SELECT source_kind, CAST(count(*) AS BIGINT) AS n_calls, CAST(d.timeout_ms AS BIGINT) AS timeout_ms,
       CAST(count(*) FILTER (WHERE cost_ms >= d.timeout_ms) AS BIGINT) AS n_timeout,
       sum(least(cost_ms, d.timeout_ms)) / 1000.0 AS wait_seconds,
       count(*) FILTER (WHERE cost_ms >= d.timeout_ms) / count(*) AS timeout_share
FROM m, d GROUP BY source_kind, d.timeout_ms
"""

LATE_WATERMARK_LOSS_SQL = """
WITH o AS (SELECT ts, epoch_us(max(ts) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                      - epoch_us(ts) AS behind
           FROM read_parquet('{call_requests}', file_row_number = true)),
d AS (SELECT * FROM (VALUES ('1 minute', 60000), ('10 minutes', 600000), ('1 hour', 3600000), ('6 hours', 21600000),
                            ('1 day', 86400000)) v(delay, delay_ms))
SELECT d.delay, CAST(d.delay_ms AS BIGINT) AS delay_ms, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE behind > CAST(d.delay_ms AS BIGINT) * 1000) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE behind > CAST(d.delay_ms AS BIGINT) * 1000) / count(*) AS late_share
FROM o, d GROUP BY d.delay, d.delay_ms
"""
