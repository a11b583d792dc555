"""Jobs over the audit log of earlier call runs (``call_outcomes`` and ``call_runs``).

They answer the questions a team running enrichment asks of its audit log:
how often calls fail per run, hour, key or source, how long they take,
whether the measured times respect the deadlines, whether retries disagree,
whether tasks emitted in order, and whether two strategies gave the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowcall.functions.records import format_result
from slowcall.functions.records import render_outcome as render_outcome_col
from slowcall.functions.records import source_kind
from slowcall.operators import audit
from slowcall.operators.audit import running_total
from slowcall.session import use_utc, work_dir
from slowcall.sinks.upsert import SnapshotTable, merge_upsert
from slowcall.sources.tables import read_table

# The run with the default 1000 ms deadline in the run table.
DEFAULT_RUN = 8
# Two runs over the same messages at a 100 ms deadline: the deadline map and
# the ordered ten-in-flight strategy.
DIFF_RUNS = (2, 3)
# The stand-in client's own timeout, the longest wait of a run without a deadline of ours.
CLIENT_TIMEOUT_MS = 30_000


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "call_outcomes")


def _requests_by_msg(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """One row per msg_id of call_requests.

    Redelivered copies are identical, so a distinct over the few projected
    columns is exact, and it is a hash aggregation (no sort) on the join key.
    """
    return read_table(spark, tables_dir, "call_requests").select("msg_id", *cols).distinct()


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, successes, errors, timeouts and whether any call failed (retries included)."""
    return audit.outcome_summary(_outcomes(spark, tables_dir), by=["run_id"])


def timeout_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and UTC hour of call start, the share of calls that timed out."""
    o = _outcomes(spark, tables_dir)
    return (
        o.groupBy("run_id", F.date_trunc("hour", "started_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("status") == "timeout").alias("n_timeout"))
        .withColumn("timeout_rate", F.col("n_timeout") / F.col("n_rows"))
    )


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, approximate 50th, 90th and 99th percentiles of measured time of successful calls.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, and
    returns values present in the data; an accuracy of 10,000 bounds the rank
    error by 0.01 % of the rows.
    """
    o = _outcomes(spark, tables_dir).filter((F.col("status") == "success") & F.col("elapsed_ms").isNotNull())
    p = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], 10_000)
    return o.groupBy("run_id").agg(p.alias("_p")).select(
        "run_id",
        F.col("_p")[0].cast("bigint").alias("p50_ms"),
        F.col("_p")[1].cast("bigint").alias("p90_ms"),
        F.col("_p")[2].cast("bigint").alias("p99_ms"),
    )


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the approximate number of distinct non-null keys (HyperLogLog++, 1 % relative error)."""
    o = _outcomes(spark, tables_dir)
    return o.groupBy("run_id").agg(F.approx_count_distinct("key", 0.01).cast("bigint").alias("n_keys"))


def failure_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind of request source, failure rates of the default-deadline run."""
    o = _outcomes(spark, tables_dir).filter(F.col("run_id") == DEFAULT_RUN).select("msg_id", "status")
    src = _requests_by_msg(spark, tables_dir, "source")
    joined = o.join(src, "msg_id", "inner").withColumn("source_kind", source_kind("source"))
    return (
        joined.groupBy("source_kind")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("status") == "error").alias("n_error"),
            F.count_if(F.col("status") == "timeout").alias("n_timeout"),
        )
        .withColumn("failure_rate", (F.col("n_error") + F.col("n_timeout")) / F.col("n_rows"))
    )


def per_key_call_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key of the default-deadline run: calls by status and mean measured time.

    A hot key is aggregated map-side first, so it costs one partial row per task.
    """
    o = _outcomes(spark, tables_dir).filter(F.col("run_id") == DEFAULT_RUN)
    return o.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_calls"),
        *audit.status_counts("status"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def slow_key_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most timeouts in the default-deadline run, ranked."""
    o = _outcomes(spark, tables_dir).filter(
        (F.col("run_id") == DEFAULT_RUN) & (F.col("status") == "timeout") & F.col("key").isNotNull()
    )
    top = o.groupBy("key").agg(F.count(F.lit(1)).alias("n_timeout")).orderBy(F.desc("n_timeout"), "key").limit(k)
    # The window runs over at most k rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("n_timeout"), "key"))
    return top.select(rank.cast("int").alias("rank"), "key", "n_timeout")


def deadline_violation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes whose measured time contradicts their run's deadline."""
    o = _outcomes(spark, tables_dir)
    runs = read_table(spark, tables_dir, "call_runs").select("run_id", "timeout_ms")
    j = o.join(runs, "run_id", "inner")
    problem = (
        F.when((F.col("status") == "timeout") & F.col("timeout_ms").isNull(), "timeout_without_deadline")
        .when((F.col("status") == "timeout") & (F.col("elapsed_ms") < F.col("timeout_ms")), "early_timeout")
        .when((F.col("status") == "success") & (F.col("elapsed_ms") >= F.col("timeout_ms")), "late_success")
    )
    return (
        j.select("outcome_id", "run_id", "status", "elapsed_ms", "timeout_ms", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def retry_disagreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose attempts within one run ended with different statuses."""
    o = _outcomes(spark, tables_dir)
    g = o.groupBy("run_id", "msg_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("status")).alias("statuses"),  # at most three values
    )
    return g.filter(F.size("statuses") > 1)


def order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and task: did the task emit outcomes in the order it received their inputs?"""
    o = _outcomes(spark, tables_dir)
    return audit.order_check(o, group=["run_id", "task_id"], order=["seq", "outcome_id"], position="input_pos")


def outcome_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the deadline map and the ordered ten-in-flight run disagree, as multisets."""
    o = _outcomes(spark, tables_dir).filter(F.col("run_id").isin(*DIFF_RUNS))
    a = o.filter(F.col("run_id") == DIFF_RUNS[0])
    b = o.filter(F.col("run_id") == DIFF_RUNS[1])
    return audit.outcome_diff(a, b, ["msg_id", "status", "value"])


def render_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored outcome as a ``Success(...)`` or ``Failure(...)`` text marker."""
    o = _outcomes(spark, tables_dir)
    return o.select("outcome_id", render_outcome_col("status", "value", "error_type").alias("line"))


def call_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored call's measured time beside the time its record asked for."""
    o = _outcomes(spark, tables_dir).select("outcome_id", "run_id", "msg_id", "status", "elapsed_ms")
    cost = _requests_by_msg(spark, tables_dir, "cost_ms")
    return o.join(cost, "msg_id", "left").select(
        "outcome_id", "run_id", "status", "cost_ms", "elapsed_ms",
        (F.col("elapsed_ms") - F.col("cost_ms")).alias("overrun_ms"),
    )


def format_timed_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result text of every successful call with its key, requested cost and measured time."""
    ok = _outcomes(spark, tables_dir).where("status = 'success'").select("outcome_id", "msg_id", "elapsed_ms")
    asked = _requests_by_msg(spark, tables_dir, "key", "cost_ms")
    return ok.join(asked, "msg_id", "left").select("outcome_id", format_result("key", "cost_ms", "elapsed_ms").alias("text"))


def filter_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful outcomes only, every attempt included."""
    o = _outcomes(spark, tables_dir)
    return o.filter(F.col("status") == "success").select("outcome_id", "run_id", "msg_id", "key", "value")


def unwrap_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The returned values of successful outcomes, without the outcome wrapper."""
    o = _outcomes(spark, tables_dir)
    return o.filter(F.col("status") == "success").select("outcome_id", "value")


def inflight_profile(spark: SparkSession, tables_dir: str, block_us: int = 3_600_000_000) -> DataFrame:
    """Per run and task: calls made, the peak number in flight, and whether it exceeded the run's capacity.

    Each outcome is the interval ``[started_at, started_at + elapsed_ms)``.
    Starts count +1 and ends -1; ends sort before starts at the same instant,
    since the intervals are half-open.  The peak is the largest running total
    per task, computed as a blocked scan over hours of call time, so a task
    with a very long run of calls is still scanned in parallel.
    """
    o = _outcomes(spark, tables_dir).select("run_id", "task_id", "started_at", "elapsed_ms")
    start_us = F.unix_micros("started_at")
    starts = o.select("run_id", "task_id", start_us.alias("t_us"), F.lit(1).alias("kind"), F.lit(1).alias("delta"))
    ends = o.select(
        "run_id", "task_id", (start_us + F.col("elapsed_ms") * 1000).alias("t_us"), F.lit(0).alias("kind"),
        F.lit(-1).alias("delta"),
    )
    steps = running_total(
        starts.unionByName(ends), ["t_us", "kind"], "delta", out="in_flight", block_rows=block_us,
        group=["run_id", "task_id"],
    )
    runs = read_table(spark, tables_dir, "call_runs").select("run_id", "capacity")
    per_task = steps.groupBy("run_id", "task_id").agg(
        F.count_if(F.col("kind") == 1).alias("n_calls"), F.max("in_flight").cast("bigint").alias("peak_in_flight")
    )
    return per_task.join(runs, "run_id", "left").select(
        "run_id", "task_id", "n_calls", "peak_in_flight", "capacity",
        (F.col("peak_in_flight") > F.col("capacity")).alias("over_capacity"),
    )


def capacity_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored run: the wall time its strategy needs on the request log beside the time it took.

    A call under deadline D waits ``min(cost, D)`` (runs without a deadline of
    their own wait for the client, up to its own timeout).  The waiting of all
    distinct requests, spread over ``parallelism * capacity`` calls in flight,
    is the planned time; the observed span runs from the run's first call
    start to its last call end (for a run over a stream, that is the span of
    its input, so the planned time shows how much of it the calls kept busy).Requests are counted per cost once, and running totals over
    costs and deadlines together give the waiting for every deadline.
    """
    runs = read_table(spark, tables_dir, "call_runs").select(
        "run_id", "strategy", "timeout_ms", "capacity", "parallelism"
    )
    wait_for = F.coalesce(F.col("timeout_ms"), F.lit(CLIENT_TIMEOUT_MS)).cast("bigint")
    deadlines = runs.select(wait_for.alias("at")).distinct()
    longest = deadlines.agg(F.coalesce(F.max("at"), F.lit(0))).first()[0]
    msgs = _requests_by_msg(spark, tables_dir, "key", "cost_ms").filter(
        F.col("key").isNotNull() & (F.col("cost_ms") >= 0)
    )
    # Costs over the longest deadline wait alike, so this has at most longest + 2 rows.
    costs = msgs.groupBy(F.least("cost_ms", F.lit(longest + 1)).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    points = costs.withColumn("d", F.lit(None).cast("bigint")).unionByName(
        deadlines.select("at", F.lit(0).cast("bigint").alias("n"), F.col("at").alias("d"))
    )
    upto = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    over = F.sum("n").over(Window.partitionBy()) - F.sum("n").over(upto)
    planned = points.select(
        "d", F.sum("n").over(Window.partitionBy()).alias("n_messages"),
        ((F.sum(F.col("at") * F.col("n")).over(upto) + F.col("at") * over) / 1000.0).alias("wait_seconds"),
    ).filter(F.col("d").isNotNull())
    end_us = F.unix_micros("started_at") + F.col("elapsed_ms") * 1000
    observed = _outcomes(spark, tables_dir).groupBy("run_id").agg(
        ((F.max(end_us) - F.min(F.unix_micros("started_at"))) / 1_000_000.0).alias("observed_span_seconds")
    )
    return (
        runs.withColumn("d", wait_for)
        .join(planned, "d", "left")
        .join(observed, "run_id", "left")
        .select(
            "run_id", "strategy", "timeout_ms", "capacity", "parallelism", "n_messages", "wait_seconds",
            (F.col("wait_seconds") / (F.col("parallelism") * F.col("capacity"))).alias("planned_seconds"),
            "observed_span_seconds",
        )
    )


def merge_outcomes_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored outcomes merged into a table keyed by run and message; a later attempt replaces an earlier one.

    The outcomes are merged twice, the second time as a rerun of the same
    rows, which leaves the table as it was.
    """
    rows = _outcomes(spark, tables_dir).select(
        "run_id", "msg_id", "attempt", "started_at", "outcome_id", "status", "value"
    )
    root = f"{work_dir(spark, 'outcome-table')}/outcomes"
    merge_upsert(spark, root, rows, key=["run_id", "msg_id"], order=["attempt", "started_at", "outcome_id"])
    merged = merge_upsert(spark, root, rows, key=["run_id", "msg_id"], order=["attempt", "started_at", "outcome_id"])
    return merged.select("run_id", "msg_id", "outcome_id", "attempt", "status", "value")


def outcome_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run after run merged into a table of each message's latest outcome, and what each merge changed.

    The counts come from the snapshots that the merges left behind, read after
    the last one.
    """
    rows = _outcomes(spark, tables_dir).select("msg_id", "run_id", "attempt", "started_at", "outcome_id", "status", "value")
    table = SnapshotTable(spark, f"{work_dir(spark, 'outcome-snapshots')}/outcomes")
    runs = sorted(r.run_id for r in rows.select("run_id").distinct().collect())  # a run is a whole job, so there are few
    for run in runs:
        table.merge(rows.where(F.col("run_id") == run), ["msg_id"], ["run_id", "attempt", "started_at", "outcome_id"])
    counts = "run_id long, n_stored long, n_rows long, n_success long"
    found = spark.createDataFrame([], counts)
    for run, version in zip(runs, table.versions(), strict=True):
        found = found.unionByName(
            table.read(version).agg(
                F.lit(run).cast("long").alias("run_id"), F.count_if(F.col("run_id") == run).alias("n_stored"),
                F.count("*").alias("n_rows"), F.count_if(F.col("status") == "success").alias("n_success"),
            )
        )
    # a merge drops no message, so a snapshot has more rows than the one before by the new ones
    new = F.col("n_rows") - F.lag("n_rows", 1, 0).over(Window.orderBy("run_id"))  # a row for each run
    return found.select("run_id", new.alias("n_new"), (F.col("n_stored") - new).alias("n_replaced"), "n_rows", "n_success")


# Expected results as SQL (DuckDB, with the tables as views), checked by the tests.

OUTCOME_SNAPSHOTS_JOB_SQL = """
WITH r AS (SELECT DISTINCT run_id AS run FROM call_outcomes),
s AS (SELECT run, msg_id, arg_max(status, (run_id, attempt, started_at, outcome_id)) AS status, max(run_id) AS run_id,
             min(run_id) AS first_run
      FROM r JOIN call_outcomes ON run_id <= run GROUP BY run, msg_id)
SELECT run, count(*) FILTER (WHERE first_run = run), count(*) FILTER (WHERE run_id = run AND first_run < run), count(*),
       count(*) FILTER (WHERE status = 'success')
FROM s GROUP BY run
"""

OUTCOME_SUMMARY_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS n_success,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS n_error,
       CAST(count(*) FILTER (WHERE status = 'timeout') AS BIGINT) AS n_timeout,
       count(*) FILTER (WHERE status IN ('error', 'timeout')) > 0 AS any_failure
FROM call_outcomes GROUP BY run_id
"""

TIMEOUT_RATE_BY_HOUR_SQL = """
SELECT run_id, date_trunc('hour', started_at) AS hour_start, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE status = 'timeout') AS BIGINT) AS n_timeout,
       count(*) FILTER (WHERE status = 'timeout') / count(*) AS timeout_rate
FROM call_outcomes GROUP BY ALL
"""

FAILURE_RATE_BY_SOURCE_SQL = f"""
WITH src AS (SELECT DISTINCT msg_id, source FROM call_requests),
j AS (SELECT split_part(s.source, ':', 1) AS source_kind, o.status
      FROM call_outcomes o JOIN src s USING (msg_id) WHERE o.run_id = {DEFAULT_RUN})
SELECT source_kind, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS n_error,
       CAST(count(*) FILTER (WHERE status = 'timeout') AS BIGINT) AS n_timeout,
       count(*) FILTER (WHERE status IN ('error', 'timeout')) / count(*) AS failure_rate
FROM j GROUP BY source_kind
"""

PER_KEY_CALL_STATS_SQL = f"""
SELECT key, CAST(count(*) AS BIGINT) AS n_calls,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS n_success,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS n_error,
       CAST(count(*) FILTER (WHERE status = 'timeout') AS BIGINT) AS n_timeout,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM call_outcomes WHERE run_id = {DEFAULT_RUN} GROUP BY key
"""

SLOW_KEY_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_timeout DESC, key) AS INTEGER) AS rank, key, n_timeout
FROM (SELECT key, CAST(count(*) AS BIGINT) AS n_timeout FROM call_outcomes
      WHERE run_id = {DEFAULT_RUN} AND status = 'timeout' AND key IS NOT NULL GROUP BY key)
ORDER BY n_timeout DESC, key LIMIT 20
"""

DEADLINE_VIOLATION_CHECK_SQL = """
SELECT * FROM (
  SELECT o.outcome_id, o.run_id, o.status, o.elapsed_ms, r.timeout_ms,
         CASE WHEN o.status = 'timeout' AND r.timeout_ms IS NULL THEN 'timeout_without_deadline'
              WHEN o.status = 'timeout' AND o.elapsed_ms < r.timeout_ms THEN 'early_timeout'
              WHEN o.status = 'success' AND o.elapsed_ms >= r.timeout_ms THEN 'late_success' END AS problem
  FROM call_outcomes o JOIN call_runs r USING (run_id))
WHERE problem IS NOT NULL
"""

RETRY_DISAGREEMENT_REPORT_SQL = """
SELECT run_id, msg_id, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(DISTINCT status)) AS statuses
FROM call_outcomes GROUP BY run_id, msg_id HAVING count(DISTINCT status) > 1
"""

ORDER_CHECK_SQL = """
WITH s AS (
  SELECT run_id, task_id, input_pos,
         lag(input_pos) OVER (PARTITION BY run_id, task_id ORDER BY seq, outcome_id) AS prev
  FROM call_outcomes)
SELECT run_id, task_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prev > input_pos) AS BIGINT) AS n_inversions,
       count(*) FILTER (WHERE prev > input_pos) = 0 AS in_order
FROM s GROUP BY run_id, task_id
"""

OUTCOME_DIFF_SQL = f"""
WITH c AS (
  SELECT msg_id, status, value,
         count(*) FILTER (WHERE run_id = {DIFF_RUNS[0]}) AS ca,
         count(*) FILTER (WHERE run_id = {DIFF_RUNS[1]}) AS cb
  FROM call_outcomes WHERE run_id IN {DIFF_RUNS} GROUP BY msg_id, status, value)
SELECT CASE WHEN ca > cb THEN 'a' ELSE 'b' END AS side, msg_id, status, value,
       CAST(abs(ca - cb) AS BIGINT) AS n
FROM c WHERE ca <> cb
"""

RENDER_OUTCOME_SQL = """
SELECT outcome_id,
       CASE WHEN status = 'success' THEN 'Success(' || coalesce(value, 'null') || ')'
            ELSE 'Failure(' || coalesce(error_type, 'null') || ')' END AS line
FROM call_outcomes
"""

CALL_LATENCY_SQL = """
WITH c AS (SELECT DISTINCT msg_id, cost_ms FROM call_requests)
SELECT o.outcome_id, o.run_id, o.status, c.cost_ms, o.elapsed_ms, o.elapsed_ms - c.cost_ms AS overrun_ms
FROM call_outcomes o LEFT JOIN c USING (msg_id)
"""

FORMAT_TIMED_RESULT_SQL = """
WITH q AS (SELECT DISTINCT msg_id, key, cost_ms::VARCHAR AS cost FROM call_requests),
o AS (SELECT outcome_id, q.key, cost, elapsed_ms::VARCHAR AS took FROM call_outcomes o LEFT JOIN q USING (msg_id)
      WHERE status = 'success')
SELECT outcome_id, '[ ' || repeat(' ', greatest(0, 6 - length(key))) || key || ' | '
       || repeat(' ', greatest(0, 6 - length(cost))) || cost || ' | '
       || repeat(' ', greatest(0, 6 - length(took))) || took || ' ]'
FROM o
"""

FILTER_SUCCESS_SQL = """
SELECT outcome_id, run_id, msg_id, key, value FROM call_outcomes WHERE status = 'success'
"""

UNWRAP_SUCCESS_SQL = """
SELECT outcome_id, value FROM call_outcomes WHERE status = 'success'
"""

MERGE_OUTCOMES_UPSERT_SQL = """
SELECT run_id, msg_id, outcome_id, attempt, status, value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, msg_id
                               ORDER BY attempt DESC, started_at DESC, outcome_id DESC) AS rn
  FROM call_outcomes)
WHERE rn = 1
"""

INFLIGHT_PROFILE_SQL = """
WITH e AS (
  SELECT run_id, task_id, epoch_us(started_at) AS t, 1 AS kind, 1 AS delta FROM call_outcomes
  UNION ALL
  SELECT run_id, task_id, epoch_us(started_at) + elapsed_ms * 1000 AS t, 0 AS kind, -1 AS delta FROM call_outcomes),
s AS (SELECT run_id, task_id, kind,
             sum(delta) OVER (PARTITION BY run_id, task_id ORDER BY t, kind
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_flight FROM e),
p AS (SELECT run_id, task_id, CAST(count(*) FILTER (WHERE kind = 1) AS BIGINT) AS n_calls,
             CAST(max(in_flight) AS BIGINT) AS peak_in_flight FROM s GROUP BY run_id, task_id)
SELECT p.run_id, p.task_id, p.n_calls, p.peak_in_flight, r.capacity, p.peak_in_flight > r.capacity AS over_capacity
FROM p LEFT JOIN call_runs r USING (run_id)
"""

CAPACITY_PLAN_SQL = """
WITH r AS (SELECT run_id, strategy, timeout_ms, capacity, parallelism, coalesce(timeout_ms, 30000) AS d FROM call_runs),
m AS (SELECT DISTINCT msg_id, cost_ms FROM call_requests WHERE key IS NOT NULL AND cost_ms >= 0),
w AS (SELECT d, CAST((SELECT count(*) FROM m) AS BIGINT) AS n_messages,
             (SELECT sum(least(cost_ms, d)) FROM m) / 1000.0 AS wait_seconds
      FROM (SELECT DISTINCT d FROM r)),
o AS (SELECT run_id, (max(epoch_us(started_at) + elapsed_ms * 1000) - min(epoch_us(started_at))) / 1000000.0
                     AS observed_span_seconds
      FROM call_outcomes GROUP BY run_id)
SELECT r.run_id, r.strategy, r.timeout_ms, r.capacity, r.parallelism, w.n_messages, w.wait_seconds,
       w.wait_seconds / (r.parallelism * r.capacity) AS planned_seconds, o.observed_span_seconds
FROM r LEFT JOIN w USING (d) LEFT JOIN o USING (run_id)
"""
