"""The call runner that executes inside each Spark task.

It takes rows as tuples of arguments and calls a user function on each one with
a per-call deadline, keeping at most ``capacity`` calls in flight.  Each call
ends in one of three outcomes:

* ``success``: the function returned (its value may be ``None``);
* ``error``: the function raised an ``Exception``, whatever its kind, including
  its own ``TimeoutError``;
* ``timeout``: the deadline passed first.

The deadline starts when the call starts, not when the row is queued, so a hung
call never makes a later call time out.  Coroutine functions are cancelled at
the deadline.  Blocking functions run on daemon threads; a thread whose call
timed out is replaced, and taken back once the call returns.  A call that never
returns keeps its thread until the worker process ends, so blocking functions
that hang for good should be ``isolated``: they then run in processes, which are
killed at the deadline (see :mod:`slowcall.operators.isolated`).

Calls start in input order, and at most ``capacity`` of them wait at once.  In
ordered mode finished results are held back until every earlier row is done,
so rows leave in input order; in unordered mode rows leave as their calls
complete.  The window of calls slides on from one batch of rows to the next, so
a hung call delays no other call, and it never gets more than ``MOST_AHEAD`` rows
ahead of its oldest call, which bounds the rows held back.
"""

from __future__ import annotations

import asyncio
import concurrent.futures
import gc
import inspect
import queue
import threading
import time
from collections.abc import Awaitable, Callable, Coroutine, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from slowcall.operators.isolated import CallProcesses
from slowcall.operators.limits import AdaptiveCapacity, Clock, Pace

#: Rows that calls may start ahead of the oldest call still waiting.
MOST_AHEAD = 50_000
#: Microseconds after which calls that are answered at once let waiting ones have a turn.
TURN_US = 1000
#: New objects after which the garbage collector looks for unused ones while calls are made.
COLLECT_AFTER = 100_000


@contextmanager
def rare_collections() -> Iterator[None]:
    """Let the garbage collector run seldom: it looks through all waiting calls again and again, and finds nothing."""
    before = gc.get_threshold()
    gc.set_threshold(max(before[0], COLLECT_AFTER) if before[0] else 0, *before[1:])
    try:
        yield
    finally:
        gc.set_threshold(*before)


class Trace(NamedTuple):
    """How a row was called: when, beside how many others, and what its end changed."""

    started_us: int
    in_flight: int
    end_no: int = 0
    limit_after: int = 0
    n_calls: int = 1
    answered_by: int | None = None


class Outcome(NamedTuple):
    status: str
    value: Any
    error_type: str | None
    error_message: str | None
    elapsed_ms: int
    #: Calls made for the row, and which of them answered.
    n_calls: int = 1
    answered_by: int | None = None
    trace: Trace | None = None


@dataclass(frozen=True)
class Hedge:
    """A second call where the first has not answered after ``after_ms``; the first answer of either counts.

    It goes to ``fn``, such as a client of another replica, or by default to the same function.
    """

    after_ms: int
    fn: Callable | None = None


class CallStopped(BaseException):
    """A called function tried to end its process; this fails the task."""


class _Worker(threading.Thread):
    def __init__(self, pool: _ThreadPool):
        super().__init__(daemon=True, name="slowcall-call")
        self.pool = pool
        self.inbox: queue.SimpleQueue = queue.SimpleQueue()

    def run(self) -> None:
        while True:
            fn, args, fut = self.inbox.get()
            result = error = None
            try:
                result = fn(*args)
            except BaseException as exc:
                error = exc
            fut.finished = time.monotonic()
            self.pool.release(self)
            if error is None:
                fut.set_result(result)
            else:
                fut.set_exception(error)


class _ThreadPool:
    """Daemon threads reused across calls; one whose call hangs is missing until the call returns."""

    def __init__(self) -> None:
        self._idle: list[_Worker] = []
        self._lock = threading.Lock()

    def submit(self, fn: Callable, args: tuple) -> concurrent.futures.Future:
        fut: concurrent.futures.Future = concurrent.futures.Future()
        with self._lock:
            worker = self._idle.pop() if self._idle else None
        if worker is None:
            worker = _Worker(self)
            worker.start()
        worker.inbox.put((fn, args, fut))
        return fut

    def release(self, worker: _Worker) -> None:
        with self._lock:
            self._idle.append(worker)


# One pool per Python worker process; workers are reused across tasks.
_POOL = _ThreadPool()


def _describe(exc: BaseException) -> tuple[str, str]:
    return type(exc).__name__, str(exc)


def _late(start: float, finished: float, timeout_s: float | None) -> Outcome | None:
    """The timeout outcome of a call that took until ``finished``, unless that was in time."""
    if timeout_s is None or finished - start < timeout_s:
        return None
    message = f"no answer within {int(timeout_s * 1000)} ms"
    return Outcome("timeout", None, "DeadlineExceeded", message, int((finished - start) * 1000))


def _begin(work: Coroutine) -> asyncio.Task:
    """Run ``work`` up to its first wait right away; what never waits is done on return."""
    return asyncio.Task(work, loop=asyncio.get_running_loop(), eager_start=True)


async def _await_deadline(fut: asyncio.Future, start: float, timeout_s: float | None) -> bool:
    """Wait for ``fut`` until ``start + timeout_s``; True when it finished in time."""
    if timeout_s is None:
        await asyncio.wait({fut})
        return True
    while not fut.done():
        left = start + timeout_s - time.monotonic()
        if left <= 0:
            return False
        await asyncio.wait({fut}, timeout=left)
    return True


async def _timed(fn: Callable, args: tuple, ends: list[float]) -> Any:
    try:
        return await fn(*args)
    except (KeyboardInterrupt, SystemExit) as exc:
        raise CallStopped(repr(exc)) from exc
    finally:
        ends.append(time.monotonic())


def _ask_async(fn: Callable, args: tuple, timeout_s: float | None) -> Outcome | asyncio.Future:
    """The outcome of a call that is answered at once; of any other, a future of it."""
    ends: list[float] = []
    start = time.monotonic()
    task = _begin(_timed(fn, args, ends))
    if task.done():
        return _ended(task, start, ends[0], timeout_s)
    return _Waiting(task, start, ends, timeout_s).answer


class _Waiting:
    """A call that waits. Its ``answer`` is the outcome that ``task`` will have, or has at the deadline.

    Once the answer is known or cancelled, so is the task. A timer and callbacks do
    the waiting, since a task for it would cost more than the call. They let go of
    each other at the end: thousands of calls that only the garbage collector could
    free would keep it busier than the calls keep the task.
    """

    __slots__ = ("answer", "ends", "start", "task", "timeout_s", "timer")

    def __init__(self, task: asyncio.Task, start: float, ends: list[float], timeout_s: float | None) -> None:
        self.task, self.start, self.ends, self.timeout_s = task, start, ends, timeout_s
        loop = task.get_loop()
        self.answer = loop.create_future()
        self.timer = None if timeout_s is None else loop.call_at(start + timeout_s, self.give_up)
        task.add_done_callback(self.finish)
        self.answer.add_done_callback(self.stop)

    def finish(self, task: asyncio.Task) -> None:
        if self.answer.done():
            return
        try:
            self.answer.set_result(_ended(task, self.start, self.ends[0] if self.ends else time.monotonic(), self.timeout_s))
        except CallStopped as exc:
            self.answer.set_exception(exc)

    def give_up(self) -> None:
        self.timer = None
        if self.task.done() or self.answer.done():
            return
        if late := _late(self.start, time.monotonic(), self.timeout_s):
            self.answer.set_result(late)
        else:  # timers may be early by a tick of the clock
            self.timer = self.task.get_loop().call_later(0.0001, self.give_up)

    def stop(self, _: asyncio.Future) -> None:
        self.task.cancel()
        if self.timer:
            self.timer.cancel()
            self.timer = None


async def _call_blocking(fn: Callable, args: tuple, timeout_s: float | None) -> Outcome:
    start = time.monotonic()
    call = _POOL.submit(fn, args)
    fut = asyncio.wrap_future(call)
    if not await _await_deadline(fut, start, timeout_s):
        return _late(start, time.monotonic(), timeout_s)
    return _ended(fut, start, call.finished, timeout_s)


async def _call_isolated(processes: CallProcesses, args: tuple, timeout_s: float | None) -> Outcome:
    process = await processes.take()  # the deadline counts from when the process is ready
    start = time.monotonic()
    reply = asyncio.ensure_future(processes.ask(process, args))
    try:
        if not await _await_deadline(reply, start, timeout_s):
            await asyncio.wait({reply}, timeout=0.001)  # an answer may have come in without being read yet
            if not reply.done():
                return _late(start, time.monotonic(), timeout_s)
        answer = reply.result()
    finally:
        reply.cancel()  # kills the process if it is still busy
    if late := _late(start, answer.finished, timeout_s):
        return late
    elapsed = int((answer.finished - start) * 1000)
    if answer.error is not None:
        return Outcome("error", None, *answer.error, elapsed)
    return Outcome("success", answer.value, None, None, elapsed)


async def _call_hedged(
    first: asyncio.Future, second: Callable[[float | None], Outcome | Awaitable], start: float, after_s: float, timeout_s: float | None
) -> Outcome:
    """The first answer of two calls, the second of which starts when the first, begun at ``start``, is slow."""
    calls = [first]
    try:
        await asyncio.wait(calls, timeout=max(start + after_s - time.monotonic(), 0))
        if not first.done():
            asked = second(None if timeout_s is None else max(start + timeout_s - time.monotonic(), 0))
            if isinstance(asked, Outcome) and asked.status != "timeout":
                return asked._replace(n_calls=2, answered_by=2, elapsed_ms=int((time.monotonic() - start) * 1000))
            if not isinstance(asked, Outcome):
                calls.append(asyncio.ensure_future(asked))
            n_calls = 2
        else:
            n_calls = 1
        waiting = set(calls)
        while waiting:
            done, waiting = await asyncio.wait(waiting, return_when=asyncio.FIRST_COMPLETED)
            answers = [(i, c.result()) for i, c in enumerate(calls, 1) if c in done and c.result().status != "timeout"]
            if answers:
                i, outcome = answers[0]
                elapsed = int((time.monotonic() - start) * 1000) if i > 1 else outcome.elapsed_ms
                return outcome._replace(n_calls=n_calls, answered_by=i, elapsed_ms=elapsed)
        return first.result()._replace(n_calls=n_calls)
    finally:
        for call in calls:
            call.cancel()


def _ended(fut: asyncio.Future, start: float, finished: float, timeout_s: float | None) -> Outcome:
    """The outcome of a finished call, by when it finished and not by when that was noticed."""
    elapsed = int((finished - start) * 1000)
    exc = None if fut.cancelled() else fut.exception()
    if exc is not None and not isinstance(exc, Exception):
        raise CallStopped(repr(exc)) from exc
    if late := _late(start, finished, timeout_s):
        return late
    if fut.cancelled():
        # The function cancelled its own work; that is its failure, not our deadline.
        return Outcome("error", None, "CancelledError", "the call was cancelled from inside", elapsed)
    if exc is not None:
        return Outcome("error", None, *_describe(exc), elapsed)
    return Outcome("success", fut.result(), None, None, elapsed)


def is_coroutine_function(fn: Callable) -> bool:
    return inspect.iscoroutinefunction(fn) or inspect.iscoroutinefunction(getattr(fn, "__call__", None))


def _asking(fn: Callable) -> Callable[[Callable, tuple, float | None], Outcome | Awaitable]:
    """How to call ``fn``: what it returns is an outcome or can be awaited for one."""
    return _ask_async if is_coroutine_function(fn) else _call_blocking


async def call_within(fn: Callable, args: tuple, timeout_ms: int | None) -> Outcome:
    """The outcome of one call of a blocking or coroutine function."""
    asked = _asking(fn)(fn, args, None if timeout_ms is None else timeout_ms / 1000.0)
    return asked if isinstance(asked, Outcome) else await asked


class CallWindow:
    """The calls of one task: at most ``capacity`` rows at once, sliding over all rows it is fed.

    Calls run on an event loop in a thread of its own, so they go on while the
    task reads its next rows or writes finished ones. ``rate`` bounds the calls
    that start in any second. Outcomes have a trace unless ``traced`` is off.
    """

    def __init__(
        self,
        fn: Callable,
        *,
        timeout_ms: int | None,
        capacity: int | AdaptiveCapacity = 1,
        ordered: bool = True,
        isolated: bool = False,
        rate: int | None = None,
        hedge: Hedge | None = None,
        traced: bool = True,
    ):
        self._adaptive = capacity if isinstance(capacity, AdaptiveCapacity) else None
        self._limit = 1 if self._adaptive else capacity
        if self._limit < 1:
            raise ValueError("capacity must be at least 1")
        self.fn, self.ordered, self.timeout_ms, self.hedge, self.traced = fn, ordered, timeout_ms, hedge, traced
        self._clock = Clock()
        self._pace = None if rate is None else Pace(rate, self._clock)
        self._timeout_s = None if timeout_ms is None else timeout_ms / 1000.0
        self._ask = _asking(fn)
        self._ask_again = None if hedge is None else _asking(hedge.fn or fn)
        self._started = self._handed_out = self._ended = self._oldest = 0
        self._running: dict[int, tuple[Any, asyncio.Future, tuple[int, int]]] = {}
        self._done: dict[int, tuple[Any, Outcome]] = {}
        self._finished: asyncio.Queue[int] = asyncio.Queue()
        # processes are forked before there are threads
        self._processes = CallProcesses(fn) if isolated else None
        self._loop = asyncio.new_event_loop()
        self._thread = threading.Thread(target=self._loop.run_forever, daemon=True, name="slowcall-loop")
        self._thread.start()

    def __enter__(self) -> CallWindow:
        return self

    def __exit__(self, *_: object) -> None:
        self._wait_for(self._cancel())
        self._loop.call_soon_threadsafe(self._loop.stop)
        self._thread.join()
        self._loop.close()
        if self._processes:
            self._processes.close()

    def feed(self, rows: Iterable[tuple[Any, tuple]]) -> list[tuple[Any, Outcome]]:
        """Start a call for each row, a tag and its arguments; return finished calls by tag.

        Some of the last calls may still be waiting then. Later feeds or ``rest`` return them.
        """
        return self._wait_for(self._feed(rows))

    def rest(self) -> list[tuple[Any, Outcome]]:
        """Wait for the calls that are still out and return them."""
        return self._wait_for(self._rest())

    def _wait_for(self, work: Coroutine) -> Any:
        return asyncio.run_coroutine_threadsafe(work, self._loop).result()

    def _full(self) -> bool:
        if not self._running:
            return False
        while self._oldest not in self._running:
            self._oldest += 1
        return len(self._running) >= self._limit or self._started - self._oldest >= MOST_AHEAD

    async def _feed(self, rows: Iterable[tuple[Any, tuple]]) -> list[tuple[Any, Outcome]]:
        turn = self._clock.now()
        for tag, args in rows:
            if self._clock.now() - turn >= TURN_US:
                await asyncio.sleep(0)
                turn = self._clock.now()
            while self._full():
                self._note(await self._finished.get())
            if self._pace:
                while (wait := self._pace.wait()) > 0:
                    await asyncio.sleep(wait)
            self._note_finished()
            i, now = self._started, self._pace.start() if self._pace else self._clock.now()
            start = now, len(self._running) + 1
            self._started += 1
            asked = self._call(args)
            if isinstance(asked, Outcome):
                self._end(i, tag, asked, start)
                continue
            task = asyncio.ensure_future(asked)
            task.add_done_callback(lambda _, i=i: self._finished.put_nowait(i))
            self._running[i] = tag, task, start
        return self._hand_out()

    def _call(self, args: tuple) -> Outcome | Awaitable:
        """The outcome of a row whose call is answered at once; of any other, what to wait for."""
        if self._processes:
            return _call_isolated(self._processes, args, self._timeout_s)
        start = time.monotonic()
        asked = self._ask(self.fn, args, self._timeout_s)
        if self.hedge is None or isinstance(asked, Outcome):
            return asked
        second = self.hedge.fn or self.fn
        return _call_hedged(
            asyncio.ensure_future(asked), lambda left: self._ask_again(second, args, left), start, self.hedge.after_ms / 1000.0, self._timeout_s
        )

    async def _rest(self) -> list[tuple[Any, Outcome]]:
        while self._running:
            self._note(await self._finished.get())
        return self._hand_out()

    def _note(self, i: int) -> None:
        tag, task, start = self._running.pop(i)
        self._end(i, tag, task.result(), start)

    def _end(self, i: int, tag: Any, outcome: Outcome, start: tuple[int, int]) -> None:
        self._ended += 1
        if self._adaptive:
            self._limit = self._adaptive.after(self._limit, outcome.status)
        if self.traced:
            answered_by = outcome.answered_by or (None if outcome.status == "timeout" else 1)
            outcome = Outcome(*outcome[:-1], Trace(*start, self._ended, self._limit, outcome.n_calls, answered_by))
        self._done[i] = tag, outcome

    def _note_finished(self) -> None:
        while not self._finished.empty():
            self._note(self._finished.get_nowait())

    def _hand_out(self) -> list[tuple[Any, Outcome]]:
        self._note_finished()
        if not self.ordered:
            found, self._done = list(self._done.values()), {}
            return found
        found = []
        while self._handed_out in self._done:
            found.append(self._done.pop(self._handed_out))
            self._handed_out += 1
        return found

    async def _cancel(self) -> None:
        left = asyncio.all_tasks() - {asyncio.current_task()}
        for task in left:
            task.cancel()
        if left:
            await asyncio.wait(left, timeout=1)
