"""Column functions and operators against hand-made rows and brute force."""

import datetime as dt

import pytest

from slowcall.functions.records import format_result, format_result_text, render_outcome
from slowcall.operators.audit import magnitude_block, max_before, order_check, outcome_diff, running_total
from slowcall.sources.generate import generate_records

# Made-up landed lines, including deliberately broken ones.
LINES = [
    ("0001,5", "0001", 5, True, None),
    ("k,5,extra", "k", 5, True, None),
    ("k,3000000000", "k", 3000000000, True, None),
    ("k,9223372036854775807", "k", 9223372036854775807, True, None),
    (",7", "", 7, True, None),
    ("k,5\r", "k", 5, True, None),
    ("﻿k,1", "﻿k", 1, True, None),
    ("k,5\r\r", None, None, False, "bad_cost"),
    ("", None, None, False, "empty"),
    ("\r", None, None, False, "empty"),
    ("k", None, None, False, "missing_cost"),
    ("k;5", None, None, False, "missing_cost"),
    ("k,", None, None, False, "bad_cost"),
    ("k, 12", None, None, False, "bad_cost"),
    ("k,12 ", None, None, False, "bad_cost"),
    ("k,1.5", None, None, False, "bad_cost"),
    ("k,-5", None, None, False, "bad_cost"),
    ("k,9223372036854775808", None, None, False, "overflow"),
    ("k,99999999999999999999999", None, None, False, "overflow"),
]


def test_format_result_pads_by_code_points_and_never_cuts(spark):
    rows = [("key_7", 78), ("a_very_long_key", 1234567), ("🔑_1", -5), ("clé", 3), (None, 1), ("k", None)]
    df = spark.createDataFrame(rows, "key string, cost_ms long")
    got = [r.t for r in df.select(format_result("key", "cost_ms").alias("t")).collect()]
    assert got[0] == "[ key_7 |     78]"
    assert got[1] == "[a_very_long_key | 1234567]"
    assert got[2] == "[   🔑_1 |     -5]"
    assert got[3] == "[   clé |      3]"
    assert got[4] is None and got[5] is None
    assert got[:4] == [format_result_text(k, c) for k, c in rows[:4]]


def test_render_outcome_prints_nulls(spark):
    df = spark.createDataFrame(
        [("success", "v", None), ("success", None, None), ("error", None, "ValueError"), ("timeout", None, None)],
        "status string, value string, error_type string",
    )
    got = [r.l for r in df.select(render_outcome("status", "value", "error_type").alias("l")).collect()]
    assert got == ["Success(v)", "Success(null)", "Failure(ValueError)", "Failure(null)"]


def test_order_check_stitches_buckets_like_a_plain_scan(spark):
    rows = []
    for task in range(3):
        for seq in range(50):
            pos = seq if task != 1 else (seq + 7) % 50
            rows.append((task, seq, seq * 10 + task, pos))
    rows.append((2, 25, 999, 0))  # a repeated seq, ordered after the first by its id
    df = spark.createDataFrame(rows, "task int, seq long, oid long, pos long")
    got = {r.task: (r.n_rows, r.n_inversions) for r in order_check(df, ["task"], ["seq", "oid"], "pos", 4).collect()}
    want = {}
    for task in range(3):
        seqd = sorted((s, o, p) for t, s, o, p in rows if t == task)
        inv = sum(1 for a, b in zip(seqd, seqd[1:]) if a[2] > b[2])
        want[task] = (len(seqd), inv)
    assert got == want


def test_max_before_matches_a_plain_scan(spark):
    vals = [5, 3, None, 9, 1, 9, 2, 12, 0, 4, 11, 7]
    df = spark.createDataFrame(list(enumerate(vals)), "pos long, v long")
    got = {r.pos: r.m for r in max_before(df, ["pos"], "v", out="m", block_rows=3).collect()}
    for i in range(len(vals)):
        earlier = [v for v in vals[:i] if v is not None]
        assert got[i] == (max(earlier) if earlier else None)


def test_outcome_diff_counts_surplus_with_null_values(spark):
    a = spark.createDataFrame([(1, "success", None), (1, "success", None), (2, "error", None)], "m long, s string, v string")
    b = spark.createDataFrame([(1, "success", None), (2, "timeout", None)], "m long, s string, v string")
    got = sorted(tuple(r) for r in outcome_diff(a, b, ["m", "s", "v"]).collect())
    assert got == [("a", 1, "success", None, 1), ("a", 2, "error", None, 1), ("b", 2, "timeout", None, 1)]


def test_generated_records_do_not_depend_on_partitioning(spark):
    a = generate_records(spark, 500, partitions=1).collect()
    b = generate_records(spark, 500, partitions=7).collect()
    assert sorted(a) == sorted(b)
    first = sorted(a, key=lambda r: r.ts)[:2]
    assert first[0].key == "key_000" and first[1].key == "key_001"
    assert first[1].ts - first[0].ts == dt.timedelta(milliseconds=2)
    assert all(10 <= r.cost_ms < 400 for r in a)


def test_running_total_over_widely_spread_numbers(spark):
    values = sorted({0, 1, 2047, 2048, 2049, 4095, 4096, 2**63 - 1, *(3**i for i in range(40)), *(2**62 + i * 2**48 for i in range(300))})
    df = spark.createDataFrame([(v, 1) for v in values], "v long, n int").withColumn("block", magnitude_block("v"))
    rows = running_total(df, ["v"], "n", block=magnitude_block("v")).orderBy("v").collect()
    assert [r.running_total for r in rows] == list(range(1, len(values) + 1))
    assert [r.block for r in rows] == sorted(r.block for r in rows) and rows[-1].block < 120_000
