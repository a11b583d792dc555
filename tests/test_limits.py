"""Calls that are killed, paced, hedged, or kept to what the service can take."""

import asyncio
import os
import signal
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from slowcall.operators import calls as C
from slowcall.operators.limits import AdaptiveCapacity, share
from slowcall.operators.runner import CallWindow, Hedge
from tests.test_runner import run_calls


def children(of=None):
    """Live processes below this one."""
    found, parents = set(), {of or os.getpid()}
    stats = [open(f"/proc/{p}/stat").read().rsplit(")", 1) for p in os.listdir("/proc") if p.isdigit()]
    below = {int(a.split(" ", 1)[0]): int(b.split()[1]) for a, b in stats}
    while parents:
        parents = {p for p, parent in below.items() if parent in parents} - found
        found |= parents
    return found


def stubborn(x):
    """Answers small numbers, and hangs on others whatever signal it gets."""
    if x == -1:
        raise ValueError("made up")
    if x == -2:
        os._exit(3)
    if x == -3:
        raise SystemExit
    if x == -4:
        return lambda: None
    if x >= 100:
        signal.signal(signal.SIGTERM, signal.SIG_IGN)
        while True:
            time.sleep(60)
    return "v" * x


def test_isolated_calls_are_killed_at_the_deadline_and_leave_nothing():
    before = children()
    rows = [(x,) for x in [1, 100, -1, -2, -3, -4, 2] + [100, 3] * 40]
    t0 = time.monotonic()
    outcomes, order = run_calls(stubborn, rows, timeout_ms=300, capacity=10, isolated=True)
    assert time.monotonic() - t0 < 6
    assert [o.status for o in outcomes] == ["success", "timeout", "error", "error", "error", "error", "success"] + ["timeout", "success"] * 40
    assert [o.error_type for o in outcomes[2:5]] == ["ValueError", "ProcessEnded", "SystemExit"]
    assert outcomes[-1].value == "vvv" and order == sorted(order)
    assert children() <= before


def test_many_killed_calls_never_stall_the_others():
    outcomes, _ = run_calls(stubborn, [(100,), (3,)] * 400, timeout_ms=60, capacity=40, isolated=True)
    assert {o.status for o in outcomes[::2]} == {"timeout"} and {o.status for o in outcomes[1::2]} <= {"success", "timeout"}
    assert len(outcomes) == 800


def test_isolated_calls_take_and_return_long_values():
    outcomes, _ = run_calls(lambda s: s * 3, [("x" * 2_000_000,), ("y",)], timeout_ms=20_000, isolated=True)
    assert [len(o.value) for o in outcomes] == [6_000_000, 3]


def test_calling_processes_start_from_one_that_has_not_loaded_spark():
    code = "import sys, slowcall.operators.callee, slowcall.plans.service; print({'pyspark', 'pyarrow', 'pandas'} & set(sys.modules))"
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": ":".join(sys.path)})
    assert done.stdout.strip() == "set()"


def test_isolated_calls_on_spark(spark):
    df = spark.createDataFrame([(i, 100 if i % 3 == 0 else 5) for i in range(60)], "id long, x int")
    options = dict(inputs=["x"], keep=["id"], timeout_ms=400, capacity=5, partitions=4, isolated=True)
    found = C.guarded_map(df, stubborn, **options).collect()
    assert {r.id: r.outcome.status for r in found} == {i: "success" if i % 3 else "timeout" for i in range(60)}

    async def coroutine(x):
        return x

    with pytest.raises(ValueError, match="isolated"):
        C.guarded_map(df, coroutine, **options)


def test_no_second_has_more_starts_than_the_rate(spark):
    async def answer(x):
        return None

    df = spark.range(130).repartition(5)
    calls = C.guarded_map(df, answer, inputs=["id"], capacity=50, max_rate=50, partitions=3, trace=True).select("id", "call.*").collect()
    starts = sorted(c.started_at.timestamp() for c in calls)
    assert len({c.id for c in calls}) == 130 and len({c.task for c in calls}) == 3
    assert all(b - a >= 0.999999 for a, b in zip(starts, starts[50:]))
    assert starts[-1] - starts[0] < 5
    assert [share(10, 4, i) for i in range(4)] == [3, 3, 2, 2]
    with pytest.raises(ValueError, match="rate"):
        C.guarded_map(df, answer, inputs=["id"], max_rate=2, partitions=3)


def test_a_slow_call_gets_a_second_one_and_the_loser_is_cancelled():
    cancelled, asked = [], []

    async def first(x):
        try:
            if x == "error":
                raise ValueError
            await asyncio.sleep({"fast": 0, "slow": 0.25}.get(x, 60))
            return f"first {x}"
        except asyncio.CancelledError:
            cancelled.append(("first", x))
            raise

    async def second(x):
        asked.append(x)
        try:
            if x == "refused":
                raise KeyError
            await asyncio.sleep(0 if x == "rescued" else 60)
            return f"second {x}"
        except asyncio.CancelledError:
            cancelled.append(("second", x))
            raise

    rows = ["fast", "error", "slow", "rescued", "refused", "lost"]
    outcomes, _ = run_calls(first, [(x,) for x in rows], timeout_ms=400, capacity=6, hedge=Hedge(100, second))
    assert [o.value for o in outcomes] == ["first fast", None, "first slow", "second rescued", None, None]
    assert [o.status for o in outcomes] == ["success", "error", "success", "success", "error", "timeout"]
    assert [(o.trace.n_calls, o.trace.answered_by) for o in outcomes] == [(1, 1), (1, 1), (2, 1), (2, 2), (2, 2), (2, None)]
    assert asked == rows[2:]
    assert set(cancelled) >= {("second", "slow"), ("first", "rescued"), ("first", "refused")}


def test_calls_answered_at_once_never_wait_for_a_second_one():
    async def answer(x):
        return x

    with CallWindow(answer, timeout_ms=1000, capacity=10, hedge=Hedge(100)) as calls:
        found = calls.feed([(i, (i,)) for i in range(5)])
        assert [o.value for _, o in found] == [0, 1, 2, 3, 4]
        assert {(o.trace.n_calls, o.trace.answered_by) for _, o in found} == {(1, 1)}


def test_capacity_grows_with_answers_and_halves_with_timeouts():
    state = {"now": 0, "peak": 0, "down": 0}

    async def service(x):
        state["now"] += 1
        state["peak"] = max(state["peak"], state["now"])
        if 100 <= x < 130:
            state["down"] = max(state["down"], state["now"]) if x > 115 else 0
        try:
            await asyncio.sleep(60 if 100 <= x < 130 else 0.002)
        finally:
            state["now"] -= 1
        if x % 50 == 3:
            raise ValueError
        return x

    outcomes, _ = run_calls(service, [(i,) for i in range(300)], timeout_ms=60, capacity=AdaptiveCapacity(most=12), ordered=False)
    assert state["peak"] == 12 and state["down"] < 6
    traces = sorted((o.trace.end_no, o.status, o.trace.limit_after) for o in outcomes)
    limit = 1
    for n, (end_no, status, after) in enumerate(traces, 1):
        limit = {"success": min(limit + 1, 12), "timeout": max(limit // 2, 1), "error": limit}[status]
        assert (end_no, after) == (n, limit)
    assert all(1 <= o.trace.in_flight <= 12 for o in outcomes)
    assert outcomes[0].trace.in_flight == 1
