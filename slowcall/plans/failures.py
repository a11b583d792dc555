"""Jobs on failed and late calls of earlier runs: outages, stale answers, lost pairs, and calling again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowcall.operators import calls as C
from slowcall.operators.audit import running_total
from slowcall.operators.joins import spell_join
from slowcall.plans.calls import DEFAULT_RUN, WIDE_CAPACITY, deadline_service
from slowcall.session import use_utc, work_dir
from slowcall.sinks.text import audit_fanout, write_table
from slowcall.sinks.upsert import merge_upsert
from slowcall.sources.tables import read_table

HOUR_US = 3_600_000_000
REDRIVE_DEADLINE_MS = 3000


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "call_outcomes")


def failure_streaks(spark: SparkSession, tables_dir: str, block_us: int = HOUR_US) -> DataFrame:
    """Spells in which every call of a run failed, over all its tasks: an outage rather than scattered failures.

    Failures of one streak have the same number of successes before them, so
    the streaks are groups of a running total, scanned in blocks of call time.
    """
    o = _outcomes(spark, tables_dir).select("run_id", "outcome_id", "started_at", "status")
    steps = o.withColumns({"t_us": F.unix_micros("started_at"), "ok": (F.col("status") == "success").cast("long")})
    counted = running_total(steps, ["t_us", "outcome_id"], "ok", out="successes", block_rows=block_us, group=["run_id"])
    return (
        counted.where("ok = 0").groupBy("run_id", "successes")
        .agg(
            F.min(F.struct("started_at", "outcome_id")).alias("first"), F.max("started_at").alias("last_started_at"),
            F.count("*").alias("n_failed"), F.count_if(F.col("status") == "timeout").alias("n_timeout"),
        )
        .select(
            "run_id", F.col("first.outcome_id").alias("first_outcome_id"),
            F.col("first.started_at").alias("first_started_at"), "last_started_at", "n_failed", "n_timeout",
        )
    )


def last_good_answer(spark: SparkSession, tables_dir: str, block_us: int = HOUR_US) -> DataFrame:
    """For each failed call of the default-deadline run, the latest earlier good answer of its key, and its age.

    Each key is scanned in blocks of finishing time; a block starts from the
    latest answer of the key's earlier blocks, so a hot key is spread over tasks.
    """
    o = _outcomes(spark, tables_dir).where(F.col("run_id") == DEFAULT_RUN)
    end_us = F.unix_micros("started_at") + F.col("elapsed_ms") * 1000
    good = (F.col("status") == "success") & F.col("value").isNotNull() & F.col("key").isNotNull()
    o = o.select("outcome_id", "key", "status", "value", end_us.alias("end_us"))
    o = o.withColumns(
        {"good": F.when(good, F.struct("end_us", "outcome_id", "value")), "block": F.floor(F.col("end_us") / block_us)}
    )
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = o.where("key IS NOT NULL").groupBy("key", "block").agg(F.max("good").alias("good"))
    blocks = blocks.select("key", "block", F.max("good").over(before).alias("carried"))
    # ends are compared by value, so answers that ended at the same instant count
    until = Window.partitionBy("key", "block").orderBy("end_us").rangeBetween(Window.unboundedPreceding, 0)
    found = o.withColumn("here", F.max("good").over(until)).join(blocks, ["key", "block"], "left")
    source, own = F.coalesce("here", "carried"), F.col("status") == "success"
    return found.withColumn("source", source).select(
        "outcome_id", "status",
        F.when(own, F.col("value")).otherwise(F.col("source.value")).alias("answer"),
        F.when(own, "own").when(F.col("source").isNotNull(), "earlier").otherwise("none").alias("origin"),
        F.when(own, F.col("outcome_id")).otherwise(F.col("source.outcome_id")).alias("source_outcome_id"),
        F.when(own, F.lit(0)).otherwise(F.expr("(end_us - source.end_us) div 1000")).cast("long").alias("age_ms"),
    )


def window_join_late_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-result pairs per run and status, and how many a join by finishing time would lose.

    Within a key's window every record pairs with every result, so the pairs
    are products of counts and are never made.
    """
    runs = read_table(spark, tables_dir, "call_runs").where("window_ms > 0").select("run_id", F.expr("window_ms * 1000").alias("size"))
    requests = read_table(spark, tables_dir, "call_requests").where("key IS NOT NULL AND ts IS NOT NULL")
    requests = requests.select("msg_id", "key", F.unix_micros("ts").alias("ts_us")).distinct()
    o = _outcomes(spark, tables_dir).where("attempt = 1").select("run_id", "msg_id", "status", "elapsed_ms")
    rows = o.join(runs, "run_id").join(requests, "msg_id").withColumn("start", F.expr("ts_us - pmod(ts_us, size)"))
    outside = F.expr("ts_us + elapsed_ms * 1000 < start OR ts_us + elapsed_ms * 1000 >= start + size")
    results = rows.groupBy("run_id", "key", "start", "status").agg(F.count("*").alias("n"), F.count_if(outside).alias("late"))
    # a list holds one entry for each status
    windows = results.groupBy("run_id", "key", "start").agg(
        F.sum("n").alias("records"), F.collect_list(F.struct("status", "n", "late")).alias("results")
    )
    return windows.select("run_id", "records", F.inline("results")).groupBy("run_id", "status").agg(
        F.sum(F.expr("records * n")).alias("n_pairs"), F.sum(F.expr("records * late")).alias("n_lost")
    )


def redrive_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed messages of the default-deadline run called again under 3000 ms and merged into the stored outcomes.

    Messages that fail again, or whose request is gone, also go to a table of their own.
    """
    root = work_dir(spark, "redrive")
    order = ["attempt", "started_at", "outcome_id"]
    stored = _outcomes(spark, tables_dir).where(F.col("run_id") == DEFAULT_RUN).select(
        "msg_id", *order, "status", "value", F.lit(False).alias("again")
    )
    failed = merge_upsert(spark, f"{root}/outcomes", stored, ["msg_id"], order).where("status <> 'success'")
    requests = read_table(spark, tables_dir, "call_requests").select("msg_id", "key", "cost_ms").distinct()
    called = C.guarded_map(
        failed.select("msg_id", *order).join(requests, "msg_id"), deadline_service(REDRIVE_DEADLINE_MS),
        inputs=["key", "cost_ms"], keep=["msg_id", *order], timeout_ms=REDRIVE_DEADLINE_MS, capacity=WIDE_CAPACITY,
        ordered=False, partitions=spark.sparkContext.defaultParallelism,
    )
    new = audit_fanout(C.flatten_outcome(called), f"{root}/redriven").select(
        "msg_id", (F.col("attempt") + 1).alias("attempt"), "started_at", "outcome_id", "status", "value",
        F.lit(True).alias("again"),
    )
    merged = merge_upsert(spark, f"{root}/outcomes", new, ["msg_id"], order)
    result = F.when(F.col("status") != "success", "dead").when(F.col("again"), "repaired").otherwise("kept")
    merged = merged.select("msg_id", result.alias("result"), "status", "value")
    write_table(merged.where("result = 'dead'"), f"{root}/dead")
    return merged


def failures_during_outages(spark: SparkSession, tables_dir: str, least: int = 5) -> DataFrame:
    """For every failed call, how many other runs had an outage at that moment.

    An outage is a streak of at least ``least`` failures. A call that failed while
    other runs had none failed alone; otherwise the service was probably down.
    """
    failed = _outcomes(spark, tables_dir).where("status <> 'success'").select("outcome_id", "run_id", "started_at")
    streaks = failure_streaks(spark, tables_dir).where(F.col("n_failed") >= least)
    outages = streaks.select("run_id", "first_started_at", "last_started_at")
    found = spell_join(failed, outages, at="started_at", first="first_started_at", last="last_started_at", how="left")
    other = F.when(F.col("left.run_id") != F.col("right.run_id"), F.col("right.run_id"))
    return found.groupBy(F.col("left.outcome_id").alias("outcome_id"), F.col("left.run_id").alias("run_id")).agg(
        F.count_distinct(other).alias("n_other_runs")
    )


# Expected results as SQL (DuckDB, with the tables as views), checked by the tests.

FAILURES_DURING_OUTAGES_SQL = """
WITH o AS (
  SELECT *, sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id ORDER BY started_at, outcome_id ROWS UNBOUNDED PRECEDING) AS g
  FROM call_outcomes),
f AS (SELECT * FROM o WHERE status <> 'success'),
s AS (SELECT run_id, min(started_at) AS a, max(started_at) AS b FROM f GROUP BY run_id, g HAVING count(*) >= 5)
SELECT outcome_id, f.run_id, count(DISTINCT s.run_id)
FROM f LEFT JOIN s ON s.run_id <> f.run_id AND started_at BETWEEN a AND b GROUP BY ALL
"""

FAILURE_STREAKS_SQL = """
WITH o AS (
  SELECT *, sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id ORDER BY started_at, outcome_id ROWS UNBOUNDED PRECEDING) AS g
  FROM call_outcomes)
SELECT run_id, arg_min(outcome_id, (started_at, outcome_id)), min(started_at), max(started_at), count(*),
       count(*) FILTER (WHERE status = 'timeout')
FROM o WHERE status <> 'success' GROUP BY run_id, g
"""

LAST_GOOD_ANSWER_SQL = """
WITH o AS (SELECT *, epoch_us(started_at) + elapsed_ms * 1000 AS e FROM call_outcomes WHERE run_id = 8),
g AS (SELECT * FROM o WHERE status = 'success' AND value IS NOT NULL AND key IS NOT NULL),
m AS (
  SELECT o.outcome_id, g.outcome_id AS source, g.value, (o.e - g.e) // 1000 AS age,
         row_number() OVER (PARTITION BY o.outcome_id ORDER BY g.e DESC, g.outcome_id DESC) AS r
  FROM o JOIN g ON o.key = g.key AND g.e <= o.e WHERE o.status <> 'success')
SELECT o.outcome_id, o.status, CASE WHEN o.status = 'success' THEN o.value ELSE m.value END,
       CASE WHEN o.status = 'success' THEN 'own' WHEN m.source IS NULL THEN 'none' ELSE 'earlier' END,
       CASE WHEN o.status = 'success' THEN o.outcome_id ELSE m.source END,
       CASE WHEN o.status = 'success' THEN 0 ELSE m.age END
FROM o LEFT JOIN m ON m.outcome_id = o.outcome_id AND m.r = 1
"""

WINDOW_JOIN_LATE_LOSS_SQL = """
WITH q AS (SELECT DISTINCT msg_id, key, epoch_us(ts) AS t FROM call_requests WHERE key IS NOT NULL AND ts IS NOT NULL),
o AS (
  SELECT run_id, status, q.key, t // (window_ms * 1000) AS w, (t + elapsed_ms * 1000) // (window_ms * 1000) AS ended
  FROM call_outcomes JOIN call_runs r USING (run_id) JOIN q USING (msg_id) WHERE attempt = 1 AND window_ms > 0)
SELECT b.run_id, b.status, count(*), count(*) FILTER (WHERE b.ended <> b.w)
FROM o a JOIN o b ON a.run_id = b.run_id AND a.key = b.key AND a.w = b.w GROUP BY ALL
"""

REDRIVE_FAILURES_JOB_SQL = """
WITH s AS (
  SELECT msg_id, status, value FROM call_outcomes WHERE run_id = 8
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY attempt DESC, started_at DESC, outcome_id DESC) = 1),
q AS (SELECT DISTINCT msg_id, key, cost_ms, true AS known FROM call_requests),
n AS (
  SELECT s.msg_id, s.status AS old, s.value AS stored, key, cost_ms,
         CASE WHEN s.status = 'success' OR known IS NULL THEN s.status
              WHEN key IS NULL OR cost_ms IS NULL OR cost_ms < 0 THEN 'error'
              WHEN cost_ms < 3000 THEN 'success' ELSE 'timeout' END AS status
  FROM s LEFT JOIN q USING (msg_id))
SELECT msg_id, CASE WHEN status <> 'success' THEN 'dead' WHEN old = 'success' THEN 'kept' ELSE 'repaired' END, status,
       CASE WHEN old = 'success' THEN stored WHEN status = 'success' THEN
         '[' || repeat(' ', greatest(0, 6 - length(key))) || key || ' | '
             || repeat(' ', greatest(0, 6 - length(cost_ms::VARCHAR))) || cost_ms || ']' END
FROM n
"""
