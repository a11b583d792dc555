"""Texts that called functions make. Nothing here needs Spark, so they load fast in processes of their own."""

from __future__ import annotations


def format_result_text(key: str, cost_ms: int, width: int = 6) -> str:
    """The same text as :func:`format_result`, for code that runs inside a call."""
    return f"[{key:>{width}} | {cost_ms:>{width}}]"
