"""Calls through a cache: rows of a group share the first good answer that one of them got."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowcall.operators.calls import guarded_map, outcome_type
from slowcall.operators.runner import call_within
from slowcall.sinks.text import audit_fanout

#: Rows of a group that one task asks for in turn before it gives the group back.
IN_TURN = 100
#: The same for the first turn, after which most groups have their answer.
AT_FIRST = 4


class UntilAnswered:
    """Calls a function for one row after another until a call succeeds."""

    def __init__(self, fn: Callable, timeout_ms: int | None):
        self.fn = fn
        self.timeout_ms = timeout_ms

    async def __call__(self, rows: list[dict]) -> list[dict]:
        outcomes = []
        for args in rows:
            outcomes.append(await call_within(self.fn, tuple(args.values()), self.timeout_ms))
            if outcomes[-1].status == "success":
                break
        return [o._asdict() for o in outcomes]


def cached_map(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    inputs: Sequence[str],
    group: Sequence[str],
    time: str,
    id_col: str,
    root: str,
    timeout_ms: int | None = 1000,
    capacity: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Call ``fn`` for rows of a group in order of ``time`` until one call succeeds; later rows get its answer.

    Returns ``id_col``, ``called``, ``status``, ``answered_by`` (the row whose
    call gave the answer) and ``value``, one row for each row of ``df``, whose
    ids are unique. Ties in time go by id. Rows with a null in ``group`` share
    no answer. Calls and their outcomes are kept under ``root``.

    A group's calls must follow each other, but groups are called side by side.
    Only rows that may need a call are gathered, first ``AT_FIRST`` of each group and
    then at most ``IN_TURN`` at a time; the others join the answers.
    """
    alone = F.when(F.greatest(*[F.col(c).isNull() for c in group], F.lit(False)), F.col(id_col))
    rows = audit_fanout(
        df.select(*group, alone.alias("alone"), F.struct(time, id_col).alias("at"), F.struct(*inputs).alias("args")),
        f"{root}/rows",
    )
    waiting, turn = rows, 0
    while True:
        most = IN_TURN if turn else min(AT_FIRST, IN_TURN)
        nth = F.row_number().over(W.partitionBy(*group, "alone").orderBy("at"))
        next_rows = waiting.withColumn("nth", nth).where(F.col("nth") <= most).groupBy(*group, "alone")
        next_rows = next_rows.agg(F.sort_array(F.collect_list(F.struct("at", "args"))).alias("rows"))
        asked = guarded_map(
            next_rows.select(*group, F.col("rows.at").alias("rows"), F.col("rows.args").alias("args")),
            UntilAnswered(fn, timeout_ms), T.ArrayType(outcome_type(return_type)), inputs=["args"], keep=[*group, "rows"],
            timeout_ms=None, capacity=capacity, ordered=False, partitions=partitions,
        )
        # the calls themselves can't fail here, but a value may not fit the declared type
        outcomes = F.coalesce("outcome.value", F.raise_error("outcome.error_message"))
        asked = audit_fanout(asked.select(*group, "rows", outcomes.alias("outcomes")), f"{root}/calls/turn={turn}")
        unanswered = asked.where((F.size("rows") == most) & (F.element_at("outcomes", -1)["status"] != "success"))
        unanswered = unanswered.select(*group, F.element_at("rows", -1).alias("last"))
        if unanswered.isEmpty():
            break
        waiting, turn = rows.join(unanswered, [*group]).where("at > last").drop("last"), turn + 1

    calls = df.sparkSession.read.parquet(f"{root}/calls").select(*group, F.explode(F.arrays_zip("rows", "outcomes")).alias("c"))
    calls = calls.where("c.outcomes IS NOT NULL").select(*group, F.col("c.rows").alias("at"), "c.outcomes.status", "c.outcomes.value")
    own = F.col(f"at.{id_col}")
    made = calls.select(
        own.alias(id_col), F.lit(True).alias("called"), "status", F.when(F.col("status") == "success", own).alias("answered_by"), "value"
    )
    answers = calls.where("status = 'success'").select(*group, F.col("at").alias("answer"), "status", "value")
    reused = rows.join(answers, [*group]).where("at > answer").select(
        own.alias(id_col), F.lit(False).alias("called"), "status", F.col(f"answer.{id_col}").alias("answered_by"), "value"
    )
    return made.unionByName(reused)
