"""Per-row helpers written as Spark column expressions, so they stay in whole-stage codegen."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowcall.text import format_result_text as format_result_text

# Largest cost a record may carry: 2^63 - 1, the largest 64-bit signed integer.
MAX_COST = "9223372036854775807"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_record_line(value: Column | str) -> Column:
    """Parse a headerless ``key,cost`` line into ``struct(key, cost_ms, ok, reason)``.

    One trailing carriage return is dropped, then the line is split on commas:
    field 0 is the key exactly as written (it may be empty, and leading zeros
    stay), field 1 must be ASCII digits with a value of at most 2^63 - 1, and
    further fields are ignored.  Other lines are bad, with a reason:
    ``empty`` (nothing left), ``missing_cost`` (no comma), ``overflow`` (digits
    beyond 2^63 - 1) or ``bad_cost`` (anything else, such as `` 12``, ``1.5``,
    ``-5`` or ``12 ``).  Bad lines have null key and cost.
    """
    raw = _col(value)
    line = F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    has_comma = F.instr(line, ",") > 0
    key = F.substring_index(line, ",", 1)
    field1 = F.regexp_extract(line, r"^[^,]*,([^,]*)", 1)
    digits = field1.rlike(r"\A[0-9]+\z")
    cost = field1.try_cast("bigint")
    reason = (
        F.when(raw.isNull() | (line == ""), F.lit("empty"))
        .when(~has_comma, F.lit("missing_cost"))
        .when(~digits, F.lit("bad_cost"))
        .when(cost.isNull(), F.lit("overflow"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, key).alias("key"),
        F.when(ok, cost).alias("cost_ms"),
        ok.alias("ok"),
        reason.alias("reason"),
    )


def _pad_left(text: Column, width: int) -> Column:
    """Right-align ``text`` to at least ``width`` code points; longer text is never cut."""
    return F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(text))), text)


def format_result(
    key: Column | str, cost_ms: Column | str, elapsed_ms: Column | str | None = None, width: int = 6
) -> Column:
    """``[<key> | <cost>]``, or with a measured time ``[ <key> | <cost> | <elapsed> ]``.

    Each part is right-aligned to at least ``width`` code points; null when any
    part is null.  ``lpad`` is not used because it cuts long values.
    """
    columns = [_col(key), _col(cost_ms), *([] if elapsed_ms is None else [_col(elapsed_ms)])]
    parts = [_pad_left(c.cast("string"), width) for c in columns]
    between = [p for part in parts for p in (F.lit(" | "), part)][1:]
    opened, closed = ("[", "]") if elapsed_ms is None else ("[ ", " ]")
    return F.concat(F.lit(opened), *between, F.lit(closed))


def render_outcome(status: Column | str, value: Column | str, error: Column | str) -> Column:
    """``Success(<value>)`` for a success, else ``Failure(<error>)``; nulls print as ``null``."""
    s, v, e = _col(status), _col(value), _col(error)
    return F.when(
        s == F.lit("success"), F.concat(F.lit("Success("), F.coalesce(v.cast("string"), F.lit("null")), F.lit(")"))
    ).otherwise(F.concat(F.lit("Failure("), F.coalesce(e.cast("string"), F.lit("null")), F.lit(")")))


def source_kind(source: Column | str) -> Column:
    """Text before the first ``:`` of a request source (``file``, ``socket``, ``bench``)."""
    return F.substring_index(_col(source), ":", 1)


@F.pandas_udf(T.StringType())
def normalize_key(keys: pd.Series) -> pd.Series:
    """Unicode NFC, then surrounding white space removed, then lower case."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k).strip().lower())
