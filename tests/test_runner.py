"""The in-task call runner, without Spark."""

import asyncio
import gc
import threading
import time

import pytest

from slowcall.operators.runner import CallStopped, CallWindow


def run_calls(fn, rows, batch=10_000, **options):
    """Outcomes by input position, and the order in which they were handed out."""
    tagged = list(enumerate(rows))
    with CallWindow(fn, **options) as calls:
        found = [f for at in range(0, len(rows), batch) for f in calls.feed(tagged[at : at + batch])] + calls.rest()
    return [o for _, o in sorted(found, key=lambda f: f[0])], [i for i, _ in found]


async def answer(x):
    return f"v{x}"


def test_one_outcome_per_row_with_all_three_statuses():
    async def fn(x):
        if x == "bad":
            raise ValueError("rejected")
        if x == "hang":
            await asyncio.Event().wait()
        return x

    outcomes, order = run_calls(fn, [("a",), ("bad",), ("hang",), ("b",)], timeout_ms=100, capacity=1)
    assert [o.status for o in outcomes] == ["success", "error", "timeout", "success"]
    assert order == [0, 1, 2, 3]
    assert outcomes[1].error_type == "ValueError"
    assert outcomes[2].value is None and outcomes[2].elapsed_ms >= 100


def test_null_result_is_a_success_and_own_timeout_error_is_an_error():
    async def none(x):
        return None

    async def own_timeout(x):
        raise TimeoutError("the function's own timeout")

    o, _ = run_calls(none, [(1,)], timeout_ms=100)
    assert o[0].status == "success" and o[0].value is None
    o, _ = run_calls(own_timeout, [(1,)], timeout_ms=1000)
    assert o[0].status == "error" and o[0].error_type == "TimeoutError"


def test_hung_call_does_not_make_later_calls_time_out():
    async def fn(x):
        if x == 0:
            await asyncio.sleep(60)
        return x

    outcomes, _ = run_calls(fn, [(i,) for i in range(20)], timeout_ms=150, capacity=1)
    assert outcomes[0].status == "timeout"
    assert all(o.status == "success" for o in outcomes[1:])


def test_concurrency_reaches_capacity_and_never_exceeds_it():
    state = {"now": 0, "peak": 0}

    async def fn(x):
        state["now"] += 1
        state["peak"] = max(state["peak"], state["now"])
        await asyncio.sleep(0.02)
        state["now"] -= 1
        return x

    t0 = time.monotonic()
    outcomes, order = run_calls(fn, [(i,) for i in range(100)], timeout_ms=1000, capacity=10)
    assert state["peak"] == 10
    assert order == list(range(100))
    assert all(o.status == "success" for o in outcomes)
    assert time.monotonic() - t0 < 1.0


def test_unordered_emits_in_completion_order():
    async def fn(x):
        await asyncio.sleep(0.3 if x == 0 else 0.01)
        return x

    _, order = run_calls(fn, [(i,) for i in range(5)], timeout_ms=1000, capacity=5, ordered=False)
    assert order[-1] == 0 and sorted(order) == list(range(5))
    _, order = run_calls(fn, [(i,) for i in range(5)], timeout_ms=1000, capacity=5, ordered=True)
    assert order == list(range(5))


def test_blocking_functions_run_on_threads_and_hung_ones_are_abandoned():
    release = threading.Event()

    def fn(x):
        if x == "hang":
            release.wait(30)
        return x

    try:
        outcomes, _ = run_calls(fn, [("hang",), ("a",), ("b",)], timeout_ms=100, capacity=1)
        assert [o.status for o in outcomes] == ["timeout", "success", "success"]
    finally:
        release.set()


def test_hundreds_of_hung_blocking_calls_only_time_out():
    release = threading.Event()

    def fn(x):
        if x % 2:
            release.wait(60)
        return x

    try:
        outcomes, _ = run_calls(fn, [(i,) for i in range(600)], timeout_ms=300, capacity=100)
        assert [o.status for o in outcomes] == ["success", "timeout"] * 300
    finally:
        release.set()


def test_a_late_answer_is_a_timeout_even_if_the_loop_was_blocked():
    async def blocks(x):
        time.sleep(0.3)
        return x

    outcomes, _ = run_calls(blocks, [(1,), (2,)], timeout_ms=200, capacity=2)
    assert [o.status for o in outcomes] == ["timeout", "timeout"]
    assert all(o.elapsed_ms >= 200 for o in outcomes)


def test_no_deadline_waits_for_the_answer():
    async def slow(x):
        await asyncio.sleep(0.2)
        return x

    outcomes, _ = run_calls(slow, [(1,)], timeout_ms=None)
    assert outcomes[0].status == "success" and outcomes[0].elapsed_ms >= 200


def test_empty_input():
    assert run_calls(answer, [], timeout_ms=100) == ([], [])


def test_a_call_that_cancels_itself_is_an_error():
    async def gives_up(x):
        inner = asyncio.ensure_future(asyncio.sleep(10))
        inner.cancel()
        await inner
        return x

    outcomes, _ = run_calls(gives_up, [(1,), (2,)], timeout_ms=1000, capacity=2)
    assert [o.status for o in outcomes] == ["error", "error"]
    assert outcomes[0].error_type == "CancelledError"


def test_a_hung_call_delays_no_later_batch():
    async def fn(x):
        if x % 100 == 0:
            await asyncio.Event().wait()
        return x

    for ordered in (True, False):
        t0 = time.monotonic()
        outcomes, order = run_calls(fn, [(i,) for i in range(300)], batch=100, timeout_ms=1000, capacity=10, ordered=ordered)
        assert time.monotonic() - t0 < 1.8
        assert [i for i, o in enumerate(outcomes) if o.status == "timeout"] == [0, 100, 200]
        assert (order == list(range(300))) == ordered


def test_calls_never_run_far_ahead_of_the_oldest_one(monkeypatch):
    monkeypatch.setattr("slowcall.operators.runner.MOST_AHEAD", 50)
    seen = []

    async def fn(x):
        seen.append(x)
        if x == 0:
            await asyncio.sleep(0.3)
            return max(seen)
        return x

    outcomes, _ = run_calls(fn, [(i,) for i in range(500)], batch=20, timeout_ms=None, capacity=10)
    assert outcomes[0].value == 49


def test_a_function_that_exits_fails_the_task():
    async def leaves(x):
        raise SystemExit(3)

    def leaves_blocking(x):
        raise SystemExit(3)

    for fn in (leaves, leaves_blocking):
        with pytest.raises(CallStopped):
            run_calls(fn, [(1,)], timeout_ms=1000)


def test_calls_answered_at_once_leave_waiting_ones_their_turn():
    async def fn(x):
        if x == 0:
            await asyncio.sleep(0.1)
        else:
            time.sleep(0.001)
        return x

    outcomes, order = run_calls(fn, [(i,) for i in range(800)], timeout_ms=400, capacity=1000, ordered=False)
    assert {o.status for o in outcomes} == {"success"}
    assert order[0] == 1 and order.index(0) < 400


def test_calls_that_never_answer_are_freed_without_the_garbage_collector():
    async def never(x):
        await asyncio.Event().wait()

    gc.collect()
    gc.disable()
    try:
        outcomes, _ = run_calls(never, [(i,) for i in range(500)], timeout_ms=50, capacity=500)
        left = gc.collect()
    finally:
        gc.enable()
    assert {o.status for o in outcomes} == {"timeout"}
    assert left < 500
