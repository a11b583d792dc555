"""Enrichment of the ``events`` table through a guarded call with a 250 ms deadline.

Each event is one call whose key is its id as text.  The stand-in service is
slow for ids ending in 007 modulo 1000 (a timeout), rejects error events (an
error) and answers the rest at once (a success); the deadline is real, so the
statuses come from calls, not from predicting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowcall.operators.calls import guarded_map
from slowcall.operators.joins import window_join
from slowcall.plans.service import EventService
from slowcall.session import use_utc
from slowcall.sources.tables import events_as_records, read_table

EVENT_DEADLINE_MS = 250
# Calls in flight per task.  The service is I/O bound, so the wait, not the
# work, sets the pace; only the rare slow events hold a slot for the deadline.
EVENT_CAPACITY = 32


def enriched_events(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    """``keep`` columns of every event plus the outcome of its call.

    The results are counted or joined, never read in order, so calls leave in
    completion order and a small input is spread round robin.
    """
    use_utc(spark)
    events = events_as_records(read_table(spark, tables_dir, "events"))
    return guarded_map(
        events,
        EventService(),
        "string",
        inputs=["event_id", "event_type"],
        keep=keep,
        timeout_ms=EVENT_DEADLINE_MS,
        capacity=EVENT_CAPACITY,
        ordered=False,
        partitions=spark.sparkContext.defaultParallelism,
    )


def events_outcome_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type (null is a group), how many calls succeeded, failed or timed out."""
    called = enriched_events(spark, tables_dir, keep=["event_type"])
    status = F.col("outcome.status")
    return called.groupBy("event_type").agg(
        F.count_if(status == "success").alias("n_success"),
        F.count_if(status == "error").alias("n_error"),
        F.count_if(status == "timeout").alias("n_timeout"),
    )


def events_enrich_keep_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's id, user, type and value beside the status of its call."""
    called = enriched_events(spark, tables_dir, keep=["event_id", "user_id", "event_type", "value"])
    return called.select("event_id", "user_id", "event_type", "value", F.col("outcome.status").alias("status"))


def _events_join(spark: SparkSession, tables_dir: str, successes_only: bool) -> DataFrame:
    use_utc(spark)
    events = events_as_records(read_table(spark, tables_dir, "events")).select("event_id", "user_id", "ts")
    called = enriched_events(spark, tables_dir, keep=["event_id", "user_id", "ts"]).select(
        "event_id", "user_id", "ts", F.col("outcome.status").alias("status")
    )
    if successes_only:
        called = called.filter(F.col("status") == "success")
    joined = window_join(
        events, called, left_key="user_id", right_key="user_id",
        left_time="ts", right_time="ts", size="1 hour",
    )
    return joined.select(
        F.col("left.event_id").alias("left_event_id"),
        F.col("right.event_id").alias("right_event_id"),
        F.col("right.status").alias("status"),
    )


def events_window_join_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of events by one user in one 1-hour window whose right-hand call succeeded."""
    return _events_join(spark, tables_dir, successes_only=True).drop("status")


def events_window_join_all_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of events by one user in one 1-hour window, with the right-hand call's status."""
    return _events_join(spark, tables_dir, successes_only=False)


# Expected results as SQL (DuckDB, with the tables as views) stating the call rule as a CASE, as a
# check of the jobs above, whose statuses come from real calls.
_EVENT_STATUS = """
    CASE WHEN event_id % 1000 = 7 THEN 'timeout'
         WHEN event_type = 'error' THEN 'error'
         ELSE 'success' END"""

EVENTS_OUTCOME_BY_TYPE_SQL = f"""
SELECT event_type,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS n_success,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS n_error,
       CAST(count(*) FILTER (WHERE status = 'timeout') AS BIGINT) AS n_timeout
FROM (SELECT event_type, {_EVENT_STATUS} AS status FROM events)
GROUP BY event_type
"""

EVENTS_ENRICH_KEEP_INPUT_SQL = f"""
SELECT event_id, user_id, event_type, value, {_EVENT_STATUS} AS status FROM events
"""

_EVENTS_PAIRS = f"""
WITH e AS (
  SELECT event_id, user_id, {_EVENT_STATUS} AS status,
         floor(epoch_us(ts) / 3600000000) AS w
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT a.event_id AS left_event_id, b.event_id AS right_event_id, b.status AS status
FROM e a JOIN e b ON a.user_id = b.user_id AND a.w = b.w
"""

EVENTS_WINDOW_JOIN_ALL_OUTCOMES_SQL = _EVENTS_PAIRS

EVENTS_WINDOW_JOIN_SUCCESS_SQL = f"""
SELECT left_event_id, right_event_id FROM ({_EVENTS_PAIRS}) WHERE status = 'success'
"""
