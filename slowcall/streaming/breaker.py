"""Circuit breakers over a stream of call outcomes: when to stop calling, and for how long."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slowcall.operators.joins import duration_us

_STATE = "times array<long>, ids array<long>, failed array<boolean>, in_a_row int, opened long, spared long"
_OPENING = "key string, opened long, spared long"


def breaker_openings(
    outcomes: DataFrame, *, key: str, time: str, id_col: str, failed: Column, watermark: str, failures: int = 3, pause: str = "1 hour"
) -> DataFrame:
    """``(key, opened_at, closes_at, n_spared)``: the spells in which a key should not be called.

    ``failures`` failed calls in a row open a key's breaker for the time of
    ``pause`` from the last of them. Calls that start before its end are spared
    and count for nothing else; from then on the breaker is closed and counts anew.

    Calls of a key are looked at in order of ``time``, ties by ``id_col`` (a
    number), once ``watermark`` says that no earlier one will come. An opening is
    emitted when its end has passed, which needs no further call of that key.
    Rows without a key only move time on. Later rows than ``watermark`` allows
    are left out. State holds the calls of the watermark's span and a few numbers a key.
    """
    pause_us = duration_us(pause)

    def watch(of: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if of[0] is None:
            for _ in frames:
                pass
            return
        times, ids, bad, in_a_row, opened, spared = state.get if state.exists else ([], [], [], 0, None, 0)
        waiting = list(zip(times, ids, bad, strict=True))
        heapify(waiting)
        if not state.hasTimedOut:
            for frame in frames:
                for call in zip(*(frame[c].tolist() for c in ("at", "id", "failed")), strict=True):
                    heappush(waiting, call)
        now, openings = state.getCurrentWatermarkMs() * 1000, []

        def close(until: int) -> None:
            nonlocal opened, in_a_row
            if opened is not None and opened + pause_us <= until:
                openings.append((of[0], opened, spared))
                opened, in_a_row = None, 0

        while waiting and waiting[0][0] <= now:
            at, _, is_bad = heappop(waiting)
            close(at)
            if opened is not None:
                spared += 1
            else:
                in_a_row = in_a_row + 1 if is_bad else 0
                if in_a_row == failures:
                    opened, spared = at, 0
        close(now)
        if waiting or in_a_row:  # an open breaker has failures in a row
            columns = [list(c) for c in zip(*waiting, strict=True)] or [[], [], []]
            state.update((*columns, in_a_row, opened, spared))
            ends = [waiting[0][0]] if waiting else []
            if opened is not None:
                ends.append(opened + pause_us)
            if ends:
                state.setTimeoutTimestamp(max(min(ends) // 1000, now // 1000 + 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(openings, columns=["key", "opened", "spared"])

    calls = outcomes.withWatermark(time, watermark).select(
        F.col(key).alias("key"), time, F.unix_micros(time).alias("at"), F.col(id_col).cast("long").alias("id"), failed.alias("failed")
    )
    found = calls.groupBy("key").applyInPandasWithState(watch, _OPENING, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(
        "key", F.timestamp_micros("opened").alias("opened_at"), F.timestamp_micros(F.col("opened") + pause_us).alias("closes_at"),
        F.col("spared").alias("n_spared"),
    )
