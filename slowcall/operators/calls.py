"""Guarded calls over DataFrame rows.

:func:`guarded_map` is the one operator; the other functions are presets of
it with the shapes of the classic enrichment patterns:

=========================  ==========================================================
``try_map``                no deadline; exceptions become data (for clients with their own timeout)
``timeout_map``            deadline, one call in flight, only the outcome, input order
``timeout_keyed_map``      as ``timeout_map``, the key column passes beside the outcome
``timeout_map_keep_input`` deadline, every input column beside the outcome
``timeout_map_paired``     deadline, a success value pairs the input record with the result
``async_map_ordered``      ten calls in flight per task, input order
``async_map_unordered``    ten calls in flight per task, completion order
=========================  ==========================================================

Every operator emits exactly one row per input row.  The calls run inside
``mapInArrow``, so the rest of the plan stays in the JVM, and columns that are
only carried along pass through as Arrow arrays, untouched.

Calls are side effects.  Spark may repeat a task after a failure, so calls are
at-least-once; a result that feeds more than one consumer should be written
once (or persisted) and read back, so that the calls are not made again per
consumer.  Predicates and projections are not pushed through the call, so
filter and select before calling.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from slowcall.operators.limits import AdaptiveCapacity, share
from slowcall.operators.runner import CallWindow, Hedge, is_coroutine_function, rare_collections
from slowcall.session import ship_package

OUTCOME_FIELDS = ["status", "value", "error_type", "error_message", "elapsed_ms"]
POSITION_FIELDS = ["call_task", "call_pos", "call_seq"]
#: Most rows of a batch of calls that leave in the order in which they finished.
BATCH_ROWS = 10_000
#: How a row was called, beside its outcome.
TRACE_TYPE = "task int, started_at timestamp, in_flight int, end_no long, limit_after int, n_calls int, answered_by int"


def _as_type(t: T.DataType | str) -> T.DataType:
    if isinstance(t, T.DataType):
        return t
    return T._parse_datatype_string(t)


def outcome_type(value_type: T.DataType | str = "string") -> T.StructType:
    """The outcome struct: ``status``, ``value``, ``error_type``, ``error_message``, ``elapsed_ms``.

    ``status`` is ``success``, ``error`` or ``timeout`` and never null.  ``value``
    is null unless the call succeeded, and may be null even then.
    """
    return T.StructType(
        [
            T.StructField("status", T.StringType(), False),
            T.StructField("value", _as_type(value_type), True),
            T.StructField("error_type", T.StringType(), True),
            T.StructField("error_message", T.StringType(), True),
            T.StructField("elapsed_ms", T.LongType(), False),
        ]
    )


def spread_for_calls(df: DataFrame, partitions: int | None, keep_order: bool = False) -> DataFrame:
    """Deal rows out to exactly ``partitions`` tasks before calling; None calls them where they are.

    The number of tasks times the calls in flight per task bounds the load on
    the remote service.  With ``keep_order`` each task gets its rows in input
    order.  Streams cannot be sorted, so their tasks take rows as they arrive.
    """
    if not partitions:
        return df
    if df.isStreaming or not keep_order:
        return df.repartition(partitions)
    pos = "_slowcall_input_pos"
    numbered = df.withColumn(pos, F.monotonically_increasing_id())
    return numbered.repartition(partitions).sortWithinPartitions(pos).drop(pos)


def guarded_map(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    inputs: Sequence[str],
    keep: Sequence[str] | None = None,
    timeout_ms: int | None = 1000,
    capacity: int | AdaptiveCapacity = 1,
    ordered: bool = True,
    partitions: int | None = None,
    lanes: int = 1,
    isolated: bool = False,
    max_rate: int | None = None,
    hedge: Hedge | None = None,
    positions: bool = False,
    trace: bool = False,
    outcome_col: str = "outcome",
) -> DataFrame:
    """Call ``fn(*inputs)`` on every row and add its outcome as a struct column.

    ``fn`` may be a plain (blocking) function or a coroutine function; a hung
    coroutine is cancelled at the deadline. A hung blocking call is abandoned, or
    killed if calls are ``isolated`` in processes of their own.
    A task has up to ``capacity`` calls in flight, times ``lanes`` if it stands for
    several callers, so the service sees at most tasks * lanes * capacity calls.
    With an :class:`AdaptiveCapacity` each task finds its own number.
    ``max_rate`` bounds the calls that start in any second, over all of the
    ``partitions`` tasks together: each task has its fixed share, so the bound
    needs no coordination and holds however many run at once. A task that is run
    again lets its first second pass. Speculative execution would run tasks twice
    at a time; keep it off.
    With a :class:`Hedge`, slow calls get a second one beside them.
    ``keep`` names the columns returned beside the outcome (default: all).
    With ``positions`` the result also holds ``call_task`` (partition),
    ``call_pos`` (input position within the task) and ``call_seq`` (emission
    position within the task), which make the emission order checkable.
    With ``trace`` it holds a struct ``call``: the task, when the call started,
    the task's rows in flight then, the call's number in order of ending, the limit
    of calls in flight after it, and how many calls the row had and which answered.
    """
    adaptive = isinstance(capacity, AdaptiveCapacity)
    if lanes < 1 or (capacity.most if adaptive else capacity) < 1:
        raise ValueError("capacity and lanes must be at least 1")
    if isolated and (is_coroutine_function(fn) or hedge is not None):
        raise ValueError("only blocking functions without a second call can be isolated")
    if max_rate is not None and (hedge is not None or not partitions or partitions > max_rate):
        raise ValueError("a rate needs a number of tasks, no more than calls a second, and no second calls")
    ship_package(df.sparkSession)
    keep = list(df.columns if keep is None else keep)
    in_cols = list(inputs)
    needed = list(dict.fromkeys(keep + in_cols))
    src = spread_for_calls(df.select(*needed), partitions, keep_order=ordered)

    value_type = _as_type(return_type)
    otype = outcome_type(value_type)
    value_arrow = to_arrow_type(value_type)
    fields = [src.schema[k] for k in keep] + [T.StructField(outcome_col, otype, False)]
    if positions:
        fields += [
            T.StructField("call_task", T.IntegerType(), False),
            T.StructField("call_pos", T.LongType(), False),
            T.StructField("call_seq", T.LongType(), False),
        ]
    if trace:
        fields.append(T.StructField("call", _as_type(TRACE_TYPE), False))
    out_schema = T.StructType(fields)
    arrow_outcome = pa.struct(
        [
            pa.field("status", pa.string(), False),
            pa.field("value", value_arrow, True),
            pa.field("error_type", pa.string(), True),
            pa.field("error_message", pa.string(), True),
            pa.field("elapsed_ms", pa.int64(), False),
        ]
    )

    def call_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        emitted = 0

        def emit(finished: list) -> Iterator[pa.RecordBatch]:
            """Finished calls beside the kept columns, in batches of up to ``BATCH_ROWS`` or, if ordered, as they came in."""
            nonlocal emitted
            runs = (run for _, run in groupby(finished, key=lambda call: call[0][1])) if ordered else batched(finished, BATCH_ROWS)
            for run in runs:
                tags, outcomes = zip(*run, strict=True)
                n = len(tags)
                whole = ordered and n == tags[0][0].num_rows
                arrays = [tags[0][0].column(k) for k in keep] if whole else _picked(tags, keep)
                outcomes, values = _typed(outcomes, value_arrow)
                arrays.append(
                    pa.StructArray.from_arrays(
                        [
                            pa.array([o.status for o in outcomes], pa.string()),
                            values,
                            pa.array([o.error_type for o in outcomes], pa.string()),
                            pa.array([o.error_message for o in outcomes], pa.string()),
                            pa.array([o.elapsed_ms for o in outcomes], pa.int64()),
                        ],
                        fields=list(arrow_outcome),
                    )
                )
                names = keep + [outcome_col]
                if positions:
                    arrays += [
                        pa.array([task] * n, pa.int32()),
                        pa.array([first + i for _, first, i in tags], pa.int64()),
                        pa.array(range(emitted, emitted + n), pa.int64()),
                    ]
                    names += POSITION_FIELDS
                if trace:
                    arrays.append(_traced(task, outcomes))
                    names.append("call")
                emitted += n
                yield pa.RecordBatch.from_arrays(arrays, names=names)

        first = 0
        if max_rate is not None and ctx is not None and ctx.attemptNumber():
            time.sleep(1)  # calls of the earlier attempt may have just started
        with rare_collections(), CallWindow(
            fn, timeout_ms=timeout_ms, capacity=capacity if adaptive else capacity * lanes, ordered=ordered, isolated=isolated,
            rate=None if max_rate is None else share(max_rate, partitions, task), hedge=hedge, traced=trace,
        ) as calls:
            for batch in batches:
                cols = [batch.column(c).to_pylist() for c in in_cols]
                args = zip(*cols, strict=True) if cols else [()] * batch.num_rows
                yield from emit(calls.feed(((batch, first, i), row) for i, row in enumerate(args)))
                first += batch.num_rows
            yield from emit(calls.rest())

    return src.mapInArrow(call_partition, out_schema)


def _picked(tags: Sequence[tuple[pa.RecordBatch, int, int]], keep: Sequence[str]) -> list[pa.Array]:
    """The kept columns of rows from any of several batches, in the order of ``tags``."""
    places: dict[int, list[int]] = {}
    for place, (_, first, _) in enumerate(tags):
        places.setdefault(first, []).append(place)
    parts = [(tags[of[0]][0], pa.array([tags[place][2] for place in of], pa.int64())) for of in places.values()]
    if len(parts) == 1:
        batch, rows = parts[0]
        return [batch.column(k).take(rows) for k in keep]
    order = pc.sort_indices(pa.array(chain.from_iterable(places.values()), pa.int64()))
    return [pa.concat_arrays([batch.column(k).take(rows) for batch, rows in parts]).take(order) for k in keep]


def _traced(task: int, outcomes: Sequence) -> pa.StructArray:
    traces = [o.trace for o in outcomes]
    columns = {
        "task": pa.array([task] * len(traces), pa.int32()),
        "started_at": pa.array([t.started_us for t in traces], pa.timestamp("us", "UTC")),
        "in_flight": pa.array([t.in_flight for t in traces], pa.int32()),
        "end_no": pa.array([t.end_no for t in traces], pa.int64()),
        "limit_after": pa.array([t.limit_after for t in traces], pa.int32()),
        "n_calls": pa.array([t.n_calls for t in traces], pa.int32()),
        "answered_by": pa.array([t.answered_by for t in traces], pa.int32()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _typed(outcomes: Sequence, value_arrow: pa.DataType) -> tuple[Sequence, pa.Array]:
    """Outcomes and their values, which all fit the declared type; a value that does not becomes an error.

    The whole batch converts at once in the common case; values are only
    checked one by one when that fails.
    """
    try:
        return outcomes, pa.array([o.value for o in outcomes], value_arrow)
    except (pa.ArrowInvalid, pa.ArrowTypeError, TypeError, ValueError, OverflowError):
        pass
    checked = []
    for o in outcomes:
        try:
            pa.array([o.value], value_arrow)
            checked.append(o)
        except (pa.ArrowInvalid, pa.ArrowTypeError, TypeError, ValueError, OverflowError) as exc:
            checked.append(
                o._replace(status="error", value=None, error_type="ResultTypeError",
                           error_message=f"result does not fit {value_arrow}: {exc}")
            )
    return checked, pa.array([o.value for o in checked], value_arrow)


def flatten_outcome(df: DataFrame, outcome_col: str = "outcome") -> DataFrame:
    """Replace the outcome struct by its five top-level columns."""
    others = [F.col(c) for c in df.columns if c != outcome_col]
    return df.select(*others, *[F.col(f"{outcome_col}.{f}").alias(f) for f in OUTCOME_FIELDS])


def try_map(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    inputs: Sequence[str],
    keep: Sequence[str] | None = None,
    capacity: int = 1,
    ordered: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Call ``fn`` with no deadline of ours and keep every exception as data.

    Meant for clients that enforce their own timeout: their timeout error is an
    ``error`` outcome, and no row is ever ``timeout``.
    """
    return guarded_map(
        df, fn, return_type, inputs=inputs, keep=keep, timeout_ms=None,
        capacity=capacity, ordered=ordered, partitions=partitions,
    )


def timeout_map(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    inputs: Sequence[str],
    timeout_ms: int = 1000,
    capacity: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Deadline map: ``capacity`` calls in flight per task, only the outcome, in input order."""
    return guarded_map(
        df, fn, return_type, inputs=inputs, keep=[], timeout_ms=timeout_ms,
        capacity=capacity, ordered=True, partitions=partitions,
    )


def timeout_keyed_map(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    key: str,
    value: str,
    timeout_ms: int = 1000,
    capacity: int = 1,
    ordered: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Keyed deadline map: ``fn`` sees only the value column; the key survives any failure."""
    return guarded_map(
        df, fn, return_type, inputs=[value], keep=[key], timeout_ms=timeout_ms,
        capacity=capacity, ordered=ordered, partitions=partitions,
    )


def timeout_map_keep_input(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    inputs: Sequence[str],
    timeout_ms: int = 1000,
    capacity: int = 1,
    ordered: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Deadline map that keeps every input column beside the outcome, so failures can be traced."""
    return guarded_map(
        df, fn, return_type, inputs=inputs, keep=None, timeout_ms=timeout_ms,
        capacity=capacity, ordered=ordered, partitions=partitions,
    )


def paired_value(record_cols: Sequence[str], outcome_col: str = "outcome") -> Column:
    """Outcome whose success value is ``struct(record, result)``; failures carry no record."""
    o = F.col(outcome_col)
    ok = o["status"] == F.lit("success")
    value = F.when(
        ok,
        F.struct(F.struct(*[F.col(c) for c in record_cols]).alias("record"), o["value"].alias("result")),
    )
    return F.struct(
        o["status"].alias("status"),
        value.alias("value"),
        o["error_type"].alias("error_type"),
        o["error_message"].alias("error_message"),
        o["elapsed_ms"].alias("elapsed_ms"),
    )


def timeout_map_paired(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    inputs: Sequence[str],
    record_cols: Sequence[str],
    timeout_ms: int = 2000,
    capacity: int = 1,
    ordered: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Deadline map whose success value pairs the input record with the result.

    Only the outcome is returned, so a failed call loses its record; use
    :func:`timeout_map_keep_input` when failures must be traced.
    """
    called = guarded_map(
        df, fn, return_type, inputs=inputs, keep=list(record_cols), timeout_ms=timeout_ms,
        capacity=capacity, ordered=ordered, partitions=partitions,
    )
    return called.select(paired_value(record_cols).alias("outcome"))


def async_map_ordered(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    inputs: Sequence[str],
    keep: Sequence[str] | None = None,
    timeout_ms: int = 1000,
    capacity: int = 10,
    partitions: int | None = None,
) -> DataFrame:
    """Up to ``capacity`` calls in flight per task; rows leave in input order."""
    return guarded_map(
        df, fn, return_type, inputs=inputs, keep=keep, timeout_ms=timeout_ms,
        capacity=capacity, ordered=True, partitions=partitions,
    )


def async_map_unordered(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType | str = "string",
    *,
    inputs: Sequence[str],
    keep: Sequence[str] | None = None,
    timeout_ms: int = 1000,
    capacity: int = 10,
    partitions: int | None = None,
) -> DataFrame:
    """Up to ``capacity`` calls in flight per task; rows leave in completion order."""
    return guarded_map(
        df, fn, return_type, inputs=inputs, keep=keep, timeout_ms=timeout_ms,
        capacity=capacity, ordered=False, partitions=partitions,
    )
