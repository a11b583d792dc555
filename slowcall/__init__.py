"""slowcall: enrich tables and streams through slow or unreliable calls, on Spark.

The core is :func:`slowcall.operators.calls.guarded_map`, which runs a user
function over DataFrame rows inside ``mapInArrow`` with a per-call deadline and
a bounded number of calls in flight per task, and records every success, error
or timeout as data.  Around it sit line sources, tumbling-window joins of
results back to their inputs, text and audit sinks, outcome audits and
streaming jobs, all built on the DataFrame and Structured Streaming APIs.

Names are imported when they are first used, so that small processes can load
single modules without Spark.
"""

from importlib import import_module

_HOMES = {
    "slowcall.operators.calls": [
        "OUTCOME_FIELDS", "async_map_ordered", "async_map_unordered", "guarded_map", "outcome_type", "timeout_keyed_map",
        "timeout_map", "timeout_map_keep_input", "timeout_map_paired", "try_map",
    ],
}
__all__ = sorted(name for names in _HOMES.values() for name in names)


def __getattr__(name: str) -> object:
    for module, names in _HOMES.items():
        if name in names:
            return getattr(import_module(module), name)
    raise AttributeError(f"module {__name__!r} has no attribute {name!r}")
