"""Calling jobs over the request log: every enrichment pattern, end to end.

The service behind them is :class:`~slowcall.plans.service.StandInService`:
requests whose cost reaches the deadline never answer, malformed ones are
rejected, the rest answer ``[key | cost]`` at once.  Deadlines are real, so
every timeout waits out its deadline; the wall time of a job is about
``timeouts * deadline / (tasks * capacity)``.  The deadline map is the one
call-in-flight strategy by definition; the other jobs keep many calls in
flight, because the service is I/O bound and the waiting, not the work, sets
the pace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowcall.functions.records import render_outcome
from slowcall.operators import calls as C
from slowcall.operators.joins import window_join
from slowcall.operators.pipeline import enrich_pipeline
from slowcall.plans.service import RecordService, StandInService
from slowcall.session import remove_own, use_utc, work_dir
from slowcall.sinks.text import audit_fanout, write_table, write_text
from slowcall.sources import generate, tables
from slowcall.sources.lines import parse_lines, read_text_output

DEFAULT_DEADLINE_MS = 1000
# The service's own client gives up after this long; it reports an error.
CLIENT_TIMEOUT_MS = 30_000
# Calls in flight per task for jobs whose strategy does not fix it. A waiting call costs a few
# kilobytes and no time, so hung ones should not keep others from starting.
WIDE_CAPACITY = 10_000
# Calls in flight per task of the async strategies.
ASYNC_CAPACITY = 10
# Tasks making calls in the parallelism job.
CALL_TASKS = 4
# The run with the default deadline in the run table.
DEFAULT_RUN = 8
RETRY_DEADLINES_MS = (1000, 2000, 4000)
STRATEGY_DEADLINES_MS = (100, 500)
# Callers that each task of the comparison stands for; it multiplies the calls in flight.
STRATEGY_LANES = 20

RECORD = ["msg_id", "key", "cost_ms", "ts"]


def deadline_service(deadline_ms: int) -> StandInService:
    """The stand-in service whose slow requests never answer within ``deadline_ms``."""
    return StandInService(hang_from_ms=deadline_ms)


def client_timeout_service() -> StandInService:
    """The stand-in service with only its own client timeout (an error, not a hang)."""
    return StandInService(client_timeout_ms=CLIENT_TIMEOUT_MS)


def call_tasks(spark: SparkSession) -> int:
    """Tasks that make calls: one for each core."""
    return spark.sparkContext.defaultParallelism


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, tables_dir, "call_requests")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.table_source(_requests(spark, tables_dir))


def _flat(df: DataFrame, *cols: str) -> DataFrame:
    return C.flatten_outcome(df.select(*cols, "outcome"))


# The seven call presets.


def try_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record called with only the client's own timeout; exceptions kept as data."""
    called = C.try_map(
        _records(spark, tables_dir), client_timeout_service(), inputs=["key", "cost_ms"], keep=["key"],
        partitions=call_tasks(spark),
    )
    return _flat(called, "key")


def timeout_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadline map: 1000 ms deadline, only the outcome, input order within each task."""
    called = C.timeout_map(
        _records(spark, tables_dir), deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"],
        timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    return C.flatten_outcome(called)


def timeout_keyed_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed deadline map: the service sees the record, the key passes beside the outcome."""
    keyed = tables.project_keyed(_requests(spark, tables_dir), columns=["key", "cost_ms", "ts"])
    called = C.timeout_keyed_map(
        keyed, RecordService(deadline_service(DEFAULT_DEADLINE_MS)), key="key", value="record",
        timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    return C.flatten_outcome(called)


def timeout_map_keep_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadline map keeping every request column beside the outcome, so failures can be traced."""
    called = C.timeout_map_keep_input(
        _requests(spark, tables_dir), deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"],
        timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY, ordered=False, partitions=call_tasks(spark),
    )
    return C.flatten_outcome(called)


def timeout_map_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2000 ms deadline map whose success value pairs the record with the result."""
    called = C.timeout_map_paired(
        _records(spark, tables_dir), deadline_service(2000), inputs=["key", "cost_ms"], record_cols=RECORD,
        timeout_ms=2000, capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    return C.flatten_outcome(called)


def async_map_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten calls in flight per task under a 1000 ms deadline, input order within each task."""
    called = C.async_map_ordered(
        _records(spark, tables_dir), deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"],
        keep=RECORD, timeout_ms=DEFAULT_DEADLINE_MS, capacity=ASYNC_CAPACITY, partitions=call_tasks(spark),
    )
    return C.flatten_outcome(called)


def async_map_unordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten calls in flight per task under a 1000 ms deadline, completion order within each task."""
    called = C.async_map_unordered(
        _records(spark, tables_dir), deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"],
        keep=RECORD, timeout_ms=DEFAULT_DEADLINE_MS, capacity=ASYNC_CAPACITY, partitions=call_tasks(spark),
    )
    return C.flatten_outcome(called)


def call_parallelism(spark: SparkSession, tables_dir: str, tasks: int = CALL_TASKS) -> DataFrame:
    """Spread the calls over exactly ``tasks`` tasks of ten calls in flight each.

    The load on the service is bounded by ``tasks * capacity`` waiting calls.
    One row per task: how many calls it made and how they ended.
    """
    spread = _records(spark, tables_dir).repartition(tasks)
    called = C.guarded_map(
        spread, client_timeout_service(), inputs=["key", "cost_ms"], keep=[], timeout_ms=None,
        capacity=ASYNC_CAPACITY, positions=True,
    )
    status = F.col("outcome.status")
    return called.groupBy("call_task").agg(
        F.lit(tasks).alias("tasks"),
        F.lit(ASYNC_CAPACITY).alias("capacity"),
        F.lit(tasks * ASYNC_CAPACITY).alias("max_waiting_calls"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(status == "success").alias("n_success"),
        F.count_if(status == "error").alias("n_error"),
    )


# Exactly-once and incremental enrichment.


def _call_default(df: DataFrame, spark: SparkSession, keep: list[str]) -> DataFrame:
    called = C.guarded_map(
        df, deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"], keep=keep,
        timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY, ordered=False, partitions=call_tasks(spark),
    )
    return C.flatten_outcome(called)


def enrich_unique_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message called exactly once, redelivered copies dropped before calling."""
    # Redelivered copies are identical: a distinct over the record columns keeps one per message.
    unique = _records(spark, tables_dir).distinct()
    return _call_default(unique, spark, RECORD)


def enrich_missing(
    spark: SparkSession, requests: DataFrame, done: DataFrame, store_path: str
) -> int:
    """Call the messages that have no outcome yet and append their outcomes to ``store_path``.

    ``done`` holds the msg_ids that already have an outcome; the store's own
    rows count as done too, so running again appends nothing.  Returns the
    number of rows appended.
    """
    seen = done.select("msg_id")
    try:
        seen = seen.unionByName(spark.read.parquet(store_path).select("msg_id"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    missing = requests.select("msg_id", "key", "cost_ms").distinct().join(
        seen.distinct(), "msg_id", "left_anti"
    )
    staged = f"{store_path}-staged"
    write_table(_call_default(missing, spark, ["msg_id", "key", "cost_ms"]), staged)
    appended = spark.read.parquet(staged)
    n = appended.count()
    if n:
        appended.write.mode("append").parquet(store_path)
    remove_own(spark, staged)
    return n


def enrich_missing_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append outcomes for messages without one in the default-deadline run; a rerun appends nothing."""
    requests = _requests(spark, tables_dir)
    done = tables.read_table(spark, tables_dir, "call_outcomes").filter(F.col("run_id") == DEFAULT_RUN)
    root = work_dir(spark, "enrich-missing")
    store = f"{root}/outcomes"
    enrich_missing(spark, requests, done, store)
    again = enrich_missing(spark, requests, done, f"{store}")
    if again:
        raise RuntimeError(f"a second incremental run appended {again} rows")
    return spark.read.parquet(store)


def retry_failed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry failed calls in up to three rounds with doubling deadlines; each message's final outcome.

    Each round's outcomes are written before the next round reads its
    failures, so no call is repeated by recomputation.
    """
    root = work_dir(spark, "retry")
    pending = _records(spark, tables_dir).select("msg_id", "key", "cost_ms").distinct()
    finals: list[DataFrame] = []
    for rnd, deadline in enumerate(RETRY_DEADLINES_MS, start=1):
        called = C.guarded_map(
            pending, deadline_service(deadline), inputs=["key", "cost_ms"], keep=["msg_id", "key", "cost_ms"],
            timeout_ms=deadline, capacity=WIDE_CAPACITY, ordered=False, partitions=call_tasks(spark),
        ).select("msg_id", "key", "cost_ms", F.col("outcome.status").alias("status"))
        path = f"{root}/round-{rnd}"
        write_table(called, path)
        done = spark.read.parquet(path)
        last = rnd == len(RETRY_DEADLINES_MS)
        final = done if last else done.filter(F.col("status") == "success")
        finals.append(
            final.select(
                "msg_id", F.col("status").alias("final_status"), F.lit(rnd).alias("rounds"),
                F.lit(deadline).cast("bigint").alias("final_deadline_ms"),
            )
        )
        pending = done.filter(F.col("status") != "success").select("msg_id", "key", "cost_ms")
    out = finals[0]
    for f in finals[1:]:
        out = out.unionByName(f)
    return out


def strategy_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deadline map and both ten-in-flight strategies at 100 and 500 ms, compared.

    Each task stands for ``STRATEGY_LANES`` callers: it keeps so many times the
    strategy's calls in flight.

    All six runs are written once to one table and compared from there: per
    deadline and strategy, failures and whether the multiset of
    ``(msg_id, status, value)`` equals the deadline map's.
    """
    records = _records(spark, tables_dir).select("msg_id", "key", "cost_ms")
    runs: list[DataFrame] = []
    for d in STRATEGY_DEADLINES_MS:
        svc = deadline_service(d)
        variants = {
            "timeout_map": dict(capacity=1, ordered=True),
            "async_ordered": dict(capacity=ASYNC_CAPACITY, ordered=True),
            "async_unordered": dict(capacity=ASYNC_CAPACITY, ordered=False),
        }
        for name, opts in variants.items():
            called = C.guarded_map(
                records, svc, inputs=["key", "cost_ms"], keep=["msg_id"], timeout_ms=d,
                partitions=call_tasks(spark), lanes=STRATEGY_LANES, **opts,
            )
            runs.append(
                called.select(
                    F.lit(d).cast("bigint").alias("timeout_ms"), F.lit(name).alias("strategy"), "msg_id",
                    F.col("outcome.status").alias("status"), F.col("outcome.value").alias("value"),
                )
            )
    allruns = runs[0]
    for r in runs[1:]:
        allruns = allruns.unionByName(r)
    path = f"{work_dir(spark, 'strategies')}/outcomes"
    write_table(allruns, path)
    out = spark.read.parquet(path)

    names = ["timeout_map", "async_ordered", "async_unordered"]
    summary = out.groupBy("timeout_ms", "strategy").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") != "success").alias("n_failure"),
    )
    # One aggregation compares every strategy with the deadline map: per
    # deadline and (msg_id, status, value), the copies each strategy produced.
    copies = out.groupBy("timeout_ms", "msg_id", "status", "value").agg(
        *[F.count_if(F.col("strategy") == s).alias(s) for s in names]
    )
    differing = copies.groupBy("timeout_ms").agg(
        *[F.count_if(F.col(s) != F.col("timeout_map")).alias(f"d_{s}") for s in names]
    )
    diff = differing.select(
        "timeout_ms",
        F.inline(F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(f"d_{s}").alias("n_diff")) for s in names])),
    )
    return summary.join(diff, ["timeout_ms", "strategy"], "left").select(
        "timeout_ms", "strategy", "n_rows", "n_success", "n_failure",
        (F.col("n_failure") > 0).alias("any_failure"), (F.col("n_diff") == 0).alias("same_as_timeout_map"),
    )


# File jobs: landed lines in, rendered outcome text out. Each writes to ``<root>/out`` and bad lines to
# ``<root>/quarantine``; a second run with the same ``root`` replaces both. Without one it takes a fresh folder.


def _valid_lines(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    use_utc(spark)
    parsed = parse_lines(tables.read_table(spark, tables_dir, "request_lines"))
    bad = parsed.filter(~F.col("ok")).select("file_name", "line_no", "value", "reason")
    write_table(bad, quarantine_path)
    return parsed.filter(F.col("ok")).select("line_id", "key", "cost_ms")


def _rendered() -> Column:
    o = F.col("outcome")
    return render_outcome(o["status"], o["value"], o["error_type"])


def _file_job(
    spark: SparkSession, tables_dir: str, root: str, *, capacity: int, ordered: bool, keyed: bool = False
) -> DataFrame:
    valid = _valid_lines(spark, tables_dir, f"{root}/quarantine")
    if keyed:
        valid = tables.project_keyed(valid, columns=["key", "cost_ms"])
        called = C.timeout_keyed_map(
            valid, RecordService(deadline_service(DEFAULT_DEADLINE_MS)), key="key", value="record",
            timeout_ms=DEFAULT_DEADLINE_MS, capacity=capacity, ordered=ordered, partitions=call_tasks(spark),
        )
        line = F.concat(F.lit("("), F.col("key"), F.lit(","), _rendered(), F.lit(")"))
    else:
        called = C.guarded_map(
            valid, deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"], keep=[],
            timeout_ms=DEFAULT_DEADLINE_MS, capacity=capacity, ordered=ordered, partitions=call_tasks(spark),
        )
        line = _rendered()
    out = f"{root}/out"
    write_text(called.select(line.alias("value")), out)
    return read_text_output(spark, out)


def file_deadline_enrich_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed lines validated, called under 1000 ms, and written as one outcome line each."""
    return _file_job(spark, tables_dir, root or work_dir(spark, "file-deadline"), capacity=WIDE_CAPACITY, ordered=True)


def file_keyed_deadline_enrich_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """As the deadline file job, with each line carrying its key beside the success or failure."""
    return _file_job(spark, tables_dir, root or work_dir(spark, "file-keyed"), capacity=WIDE_CAPACITY, ordered=True, keyed=True)


def file_async_ordered_enrich_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed lines called ten in flight per task, written in input order."""
    return _file_job(spark, tables_dir, root or work_dir(spark, "file-async-ordered"), capacity=ASYNC_CAPACITY, ordered=True)


def file_async_unordered_enrich_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed lines called ten in flight per task, written in completion order."""
    return _file_job(spark, tables_dir, root or work_dir(spark, "file-async-unordered"), capacity=ASYNC_CAPACITY, ordered=False)


def sink_text(spark: SparkSession, tables_dir: str, files: int = 2) -> DataFrame:
    """Stored outcomes of the default-deadline run rendered as text, written twice to one path.

    The second write replaces the first; the file count is set apart from the
    parallelism that produced the rows.
    """
    o = tables.read_table(spark, tables_dir, "call_outcomes").filter(F.col("run_id") == DEFAULT_RUN)
    lines = o.select(render_outcome("status", "value", "error_type").alias("value"))
    path = f"{work_dir(spark, 'sink-text')}/out"
    write_text(lines, path, files=files)
    write_text(lines, path, files=files)
    return read_text_output(spark, path)


# Fan-out and window joins of outcomes back to their inputs.


def _join_back(left: DataFrame, right: DataFrame, right_key: str = "key") -> DataFrame:
    return window_join(left, right, left_key="key", right_key=right_key, left_time="ts", right_time="ts")


def sink_audit_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call once per record, write every outcome to an audit table, and join the same outcomes back.

    The join reads the written audit, not the calling plan, so every record is
    called once.  The joined pairs are written beside the audit; the audit is returned.
    """
    root = work_dir(spark, "audit-fanout")
    enrich_pipeline(
        _records(spark, tables_dir), deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"], root=root,
        timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    return spark.read.parquet(f"{root}/audit")


def enrich_pipeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pipeline on the request log: 1000 ms deadline calls, audit, every outcome joined back per 2 s window."""
    joined = enrich_pipeline(
        _records(spark, tables_dir), deadline_service(DEFAULT_DEADLINE_MS), inputs=["key", "cost_ms"],
        root=work_dir(spark, "enrich-pipeline"), timeout_ms=DEFAULT_DEADLINE_MS, capacity=WIDE_CAPACITY,
        partitions=call_tasks(spark),
    )
    return joined.select(*RECORD, "right_msg_id", "status", "value")


def _generated(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _requests(spark, tables_dir).count()
    return generate.generate_records(spark, n, seed=42, min_cost=0, max_cost=5000)


def generated_paired_join_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Generated records called under 2000 ms with paired values; successes joined back per 2 s window."""
    root = root or work_dir(spark, "generated-paired")
    records = _generated(spark, tables_dir)
    called = C.timeout_map_paired(
        records, deadline_service(2000), inputs=["key", "cost_ms"], record_cols=["key", "cost_ms", "ts"],
        timeout_ms=2000, capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    audit = audit_fanout(C.flatten_outcome(called), f"{root}/audit")
    unwrapped = audit.filter(F.col("status") == "success").select(
        F.col("value.record.key").alias("key"), F.col("value.record.ts").alias("ts"),
        F.col("value.result").alias("result"),
    )
    joined = _join_back(records, unwrapped).select(
        F.col("left.key").alias("key"), F.col("left.cost_ms").alias("cost_ms"), F.col("left.ts").alias("ts"),
        F.col("right.result").alias("value"),
    )
    write_table(joined, f"{root}/joined")
    out = spark.read.parquet(f"{root}/joined")
    write_text(out.select(F.concat_ws(",", "key", "cost_ms", "value").alias("value")), f"{root}/text")
    return out


def generated_keep_input_join_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Generated records called under 3000 ms keeping input rows; every outcome joined back per 2 s window."""
    root = root or work_dir(spark, "generated-keep-input")
    records = _generated(spark, tables_dir)
    called = C.timeout_map_keep_input(
        records, deadline_service(3000), inputs=["key", "cost_ms"], timeout_ms=3000,
        capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    audit = audit_fanout(C.flatten_outcome(called), f"{root}/audit")
    joined = _join_back(records, audit).select(
        F.col("left.key").alias("key"), F.col("left.cost_ms").alias("cost_ms"), F.col("left.ts").alias("ts"),
        F.col("right.status").alias("status"), F.col("right.value").alias("value"),
    )
    write_table(joined, f"{root}/joined")
    out = spark.read.parquet(f"{root}/joined")
    write_text(
        out.select(F.concat_ws(",", "key", "cost_ms", "status", F.coalesce("value", F.lit("null"))).alias("value")),
        f"{root}/text",
    )
    return out


def window_join_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records joined to the successful side-branch calls of equal key in the same 2 s window."""
    records = _records(spark, tables_dir)
    called = C.try_map(
        records, client_timeout_service(), inputs=["key", "cost_ms"], keep=["msg_id", "key", "ts"],
        capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    ok = C.flatten_outcome(called).filter(F.col("status") == "success")
    return _join_back(records, ok).select(
        *[F.col(f"left.{c}").alias(c) for c in RECORD],
        F.col("right.msg_id").alias("right_msg_id"), F.col("right.value").alias("value"),
    )


def window_join_unwrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records joined to unwrapped (record, result) successes on the nested record key, per 2 s window."""
    records = _records(spark, tables_dir)
    called = C.timeout_map_paired(
        records, deadline_service(2000), inputs=["key", "cost_ms"], record_cols=RECORD, timeout_ms=2000,
        capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    unwrapped = called.filter(F.col("outcome.status") == "success").select(
        F.col("outcome.value.record").alias("record"), F.col("outcome.value.result").alias("result"),
        F.col("outcome.value.record.ts").alias("ts"),
    )
    return window_join(
        records, unwrapped, left_key="key", right_key="record.key", left_time="ts", right_time="ts"
    ).select(
        *[F.col(f"left.{c}").alias(c) for c in RECORD],
        F.col("right.record.msg_id").alias("right_msg_id"), F.col("right.result").alias("result"),
    )


def window_join_all_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records joined to every outcome (failures included) of equal key in the same 2 s window."""
    records = _records(spark, tables_dir)
    called = C.timeout_map_keep_input(
        records, deadline_service(3000), inputs=["key", "cost_ms"], timeout_ms=3000,
        capacity=WIDE_CAPACITY, partitions=call_tasks(spark),
    )
    return _join_back(records, C.flatten_outcome(called)).select(
        *[F.col(f"left.{c}").alias(c) for c in RECORD],
        F.col("right.msg_id").alias("right_msg_id"), F.col("right.status").alias("status"),
        F.col("right.value").alias("value"),
    )


# Expected results as SQL (DuckDB, with the tables as views), checked by the tests: the service rule as a CASE.


def status_sql(deadline_ms: int | None, client_timeout_ms: int | None = None) -> str:
    rules = ["WHEN key IS NULL OR cost_ms IS NULL OR cost_ms < 0 THEN 'error'"]
    if client_timeout_ms is not None:
        rules.append(f"WHEN cost_ms >= {client_timeout_ms} THEN 'error'")
    if deadline_ms is not None:
        rules.append(f"WHEN cost_ms >= {deadline_ms} THEN 'timeout'")
    return "CASE " + " ".join(rules) + " ELSE 'success' END"


RESULT_SQL = (
    "'[' || repeat(' ', greatest(0, 6 - length(key))) || key || ' | ' "
    "|| repeat(' ', greatest(0, 6 - length(CAST(cost_ms AS VARCHAR)))) || CAST(cost_ms AS VARCHAR) || ']'"
)


def _pairs_sql(deadline_ms: int | None, client_timeout_ms: int | None, where: str, select: str) -> str:
    return f"""
WITH r AS (SELECT msg_id, key, cost_ms, ts, {status_sql(deadline_ms, client_timeout_ms)} AS status,
                  floor(epoch_us(ts) / 2000000) AS w FROM call_requests),
o AS (SELECT *, CASE WHEN status = 'success' THEN {RESULT_SQL} END AS value FROM r)
SELECT {select}
FROM o a JOIN o b ON a.key = b.key AND a.w = b.w
WHERE {where}
"""


WINDOW_JOIN_SUCCESS_SQL = _pairs_sql(
    None, CLIENT_TIMEOUT_MS, "b.status = 'success'",
    "a.msg_id, a.key, a.cost_ms, a.ts, b.msg_id AS right_msg_id, b.value",
)

WINDOW_JOIN_UNWRAPPED_SQL = _pairs_sql(
    2000, None, "b.status = 'success'",
    "a.msg_id, a.key, a.cost_ms, a.ts, b.msg_id AS right_msg_id, b.value AS result",
)

ENRICH_PIPELINE_JOB_SQL = _pairs_sql(
    DEFAULT_DEADLINE_MS, None, "true",
    "a.msg_id, a.key, a.cost_ms, a.ts, b.msg_id AS right_msg_id, b.status, b.value",
)

WINDOW_JOIN_ALL_OUTCOMES_SQL = _pairs_sql(
    3000, None, "true",
    "a.msg_id, a.key, a.cost_ms, a.ts, b.msg_id AS right_msg_id, b.status, b.value",
)

_GENERATED_SQL = """
WITH g AS (
  SELECT 'key_' || lpad(CAST(i AS VARCHAR), CAST(greatest(3, length(CAST(i AS VARCHAR))) AS INTEGER), '0') AS key,
         CAST(CAST(('0x' || substr(md5('42:' || CAST(i AS VARCHAR)), 1, 8)) AS BIGINT) % 5000 AS BIGINT) AS cost_ms,
         make_timestamptz(CAST(epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') + 2000 * i AS BIGINT)) AS ts
  FROM range((SELECT count(*) FROM call_requests)) r(i))
"""

GENERATED_PAIRED_JOIN_JOB_SQL = _GENERATED_SQL + f"""
SELECT key, cost_ms, ts, {RESULT_SQL} AS value FROM g WHERE cost_ms < 2000
"""

GENERATED_KEEP_INPUT_JOIN_JOB_SQL = _GENERATED_SQL + f"""
SELECT key, cost_ms, ts, CASE WHEN cost_ms < 3000 THEN 'success' ELSE 'timeout' END AS status,
       CASE WHEN cost_ms < 3000 THEN {RESULT_SQL} END AS value
FROM g
"""

STRATEGY_COMPARISON_JOB_SQL = f"""
WITH d AS (SELECT unnest([100, 500]) AS timeout_ms),
s AS (SELECT unnest(['timeout_map', 'async_ordered', 'async_unordered']) AS strategy),
r AS (SELECT d.timeout_ms,
             CASE WHEN key IS NULL OR cost_ms IS NULL OR cost_ms < 0 THEN 'error'
                  WHEN cost_ms >= d.timeout_ms THEN 'timeout' ELSE 'success' END AS status
      FROM call_requests, d)
SELECT CAST(r.timeout_ms AS BIGINT) AS timeout_ms, s.strategy, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS n_success,
       CAST(count(*) FILTER (WHERE status <> 'success') AS BIGINT) AS n_failure,
       count(*) FILTER (WHERE status <> 'success') > 0 AS any_failure, true AS same_as_timeout_map
FROM r, s GROUP BY r.timeout_ms, s.strategy
"""

RETRY_FAILED_CALLS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, key, cost_ms FROM call_requests)
SELECT msg_id,
       CASE WHEN key IS NULL OR cost_ms IS NULL OR cost_ms < 0 THEN 'error'
            WHEN cost_ms < 4000 THEN 'success' ELSE 'timeout' END AS final_status,
       CAST(CASE WHEN key IS NULL OR cost_ms IS NULL OR cost_ms < 0 THEN 3
                 WHEN cost_ms < 1000 THEN 1 WHEN cost_ms < 2000 THEN 2 ELSE 3 END AS INTEGER) AS rounds,
       CAST(CASE WHEN key IS NULL OR cost_ms IS NULL OR cost_ms < 0 THEN 4000
                 WHEN cost_ms < 1000 THEN 1000 WHEN cost_ms < 2000 THEN 2000 ELSE 4000 END AS BIGINT)
           AS final_deadline_ms
FROM m
"""

SINK_TEXT_SQL = f"""
SELECT CASE WHEN status = 'success' THEN 'Success(' || coalesce(value, 'null') || ')'
            ELSE 'Failure(' || coalesce(error_type, 'null') || ')' END AS value
FROM call_outcomes WHERE run_id = {DEFAULT_RUN}
"""
