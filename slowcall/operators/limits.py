"""Limits on the calls of a task: how many may be in flight, and how many may start in a second."""

from __future__ import annotations

import time
from collections import deque
from dataclasses import dataclass

SECOND_US = 1_000_000


class Clock:
    """Wall time in microseconds that never jumps or runs backwards."""

    def __init__(self) -> None:
        self._offset = time.time_ns() - time.monotonic_ns()

    def now(self) -> int:
        return (time.monotonic_ns() + self._offset) // 1000


@dataclass(frozen=True)
class AdaptiveCapacity:
    """Calls in flight that grow by one with each success and halve with each timeout.

    A task starts with one call in flight and never has more than ``most``.
    Errors are answers too, though no sign of spare capacity; they change nothing.
    """

    most: int = 64

    def after(self, limit: int, status: str) -> int:
        """The limit that follows ``limit`` when a call ends with ``status``."""
        if status == "success":
            return min(limit + 1, self.most)
        return max(limit // 2, 1) if status == "timeout" else limit


class Pace:
    """At most ``calls`` starts within any second."""

    def __init__(self, calls: int, clock: Clock) -> None:
        if calls < 1:
            raise ValueError("a task needs at least one call a second")
        self._clock, self._last = clock, deque([-SECOND_US] * calls, maxlen=calls)

    def wait(self) -> float:
        """Seconds until the next call may start."""
        return (self._last[0] + SECOND_US - self._clock.now()) / SECOND_US

    def start(self) -> int:
        """Note a start; returns its time in microseconds."""
        self._last.append(self._clock.now())
        return self._last[-1]


def share(total: int, tasks: int, task: int) -> int:
    """The part of ``total`` that falls to one of so many tasks; the parts add up to it."""
    return total // tasks + (task < total % tasks)
