"""Guarded calls on Spark: statuses, pass-through columns, order, and calls made once."""

import asyncio
import datetime as dt
import gc

from pyspark.sql import functions as F

from slowcall.operators import calls as C
from slowcall.operators.runner import COLLECT_AFTER
from slowcall.plans.service import StandInService


def four_rows(spark):
    return spark.createDataFrame(
        [("a", 3000, 10), ("b", 2500, 20), ("c", 1500, 30), ("d", 1000, 40)], "key string, cost_ms long, ms long"
    ).select("key", "cost_ms", F.timestamp_millis("ms").alias("ts")).coalesce(1)


def test_four_row_fixture_splits_two_and_two_in_input_order(spark):
    out = C.flatten_outcome(
        C.timeout_map(four_rows(spark), StandInService(hang_from_ms=2000), inputs=["key", "cost_ms"], timeout_ms=2000)
    ).collect()
    assert [r.status for r in out] == ["timeout", "timeout", "success", "success"]
    assert [r.value for r in out] == [None, None, "[     c |   1500]", "[     d |   1000]"]
    assert all(r.elapsed_ms >= 2000 for r in out[:2])


def test_keyed_map_keeps_the_key_through_failures(spark):
    keyed = four_rows(spark).select("key", F.struct("key", "cost_ms").alias("record"))

    async def by_record(rec):
        return await StandInService(hang_from_ms=2000)(rec["key"], rec["cost_ms"])

    out = C.flatten_outcome(C.timeout_keyed_map(keyed, by_record, key="key", value="record", timeout_ms=2000)).collect()
    assert [(r.key, r.status) for r in out] == [("a", "timeout"), ("b", "timeout"), ("c", "success"), ("d", "success")]


def test_paired_value_holds_record_and_result_only_on_success(spark):
    out = C.flatten_outcome(
        C.timeout_map_paired(
            four_rows(spark), StandInService(hang_from_ms=2000), inputs=["key", "cost_ms"],
            record_cols=["key", "cost_ms"], timeout_ms=2000, capacity=4,
        )
    ).collect()
    assert out[0].value is None and out[1].value is None
    assert out[2].value.record.key == "c" and out[2].value.result == "[     c |   1500]"


def test_pass_through_columns_are_unchanged(spark):
    big = 2**53 + 1
    df = spark.createDataFrame(
        [(1, big, "x", dt.datetime(2024, 3, 1, 0, 0, 0, 1000)), (2, None, None, None), (3, -big, "ключ", None)],
        "id long, n long, s string, ts timestamp",
    )

    async def echo(x):
        return None

    out = C.guarded_map(df.repartition(3), echo, inputs=["id"], capacity=3, ordered=False).drop("outcome")
    assert sorted(out.collect()) == sorted(df.collect())
    empty = C.guarded_map(df.filter("id < 0"), echo, inputs=["id"])
    assert empty.count() == 0


def test_ordered_keeps_input_order_and_unordered_shows_completion_order(spark):
    df = spark.range(0, 40, 1, 2)

    async def slow_first(i):
        await asyncio.sleep(0.5 if i % 20 == 0 else 0.01)
        return str(i)

    for ordered in (True, False):
        out = C.guarded_map(
            df, slow_first, inputs=["id"], keep=["id"], capacity=10, ordered=ordered, positions=True
        ).collect()
        assert len(out) == 40 and all(r.outcome.status == "success" for r in out)
        for task in {r.call_task for r in out}:
            rows = sorted((r for r in out if r.call_task == task), key=lambda r: r.call_seq)
            pos = [r.call_pos for r in rows]
            if ordered:
                assert pos == sorted(pos)
            else:
                assert pos[-1] == 0  # the slow first call leaves last


def test_strategies_agree_on_statuses_and_values(spark):
    df = spark.range(0, 200, 1, 4).select(F.col("id").alias("msg_id"), F.format_string("k%d", "id").alias("key"),
                                         ((F.col("id") * 37) % 300).alias("cost_ms"))
    svc = StandInService(hang_from_ms=150)
    runs = [
        C.guarded_map(df, svc, inputs=["key", "cost_ms"], keep=["msg_id"], timeout_ms=150, capacity=c, ordered=o)
        .select("msg_id", "outcome.status", "outcome.value")
        for c, o in ((1, True), (10, True), (10, False))
    ]
    base = sorted(runs[0].collect())
    assert sorted(runs[1].collect()) == base == sorted(runs[2].collect())


def test_ordered_calls_keep_input_order(spark):
    df = spark.range(0, 500, 1, 1).select(F.col("id"), (F.col("id") * 7 % 13).alias("cost_ms"))

    async def fn(i, cost_ms):
        await asyncio.sleep(cost_ms / 10000)
        return str(i)

    out = C.guarded_map(df, fn, inputs=["id", "cost_ms"], keep=["id"], capacity=5).collect()
    assert [r.id for r in out] == list(range(500))
    # dealt out to several tasks, each of them keeps the order
    out = C.guarded_map(df, fn, inputs=["id", "cost_ms"], keep=["id"], capacity=5, partitions=4, positions=True).collect()
    assert sorted(r.id for r in out) == list(range(500))
    for task in range(4):
        own = [r.id for r in sorted(out, key=lambda r: r.call_seq) if r.call_task == task]
        assert own and own == sorted(own)


def test_unordered_calls_of_several_batches_keep_their_columns(spark):
    async def fn(i):
        await asyncio.sleep(0.2 if i % 3 == 0 else 0)
        return str(i)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        df = spark.range(100).selectExpr("id", "named_struct('a', id, 'b', CAST(id AS STRING)) AS s").coalesce(1)
        rows = C.guarded_map(df, fn, inputs=["id"], capacity=100, ordered=False, positions=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(r.outcome.value == str(r.id) == r.s.b and r.s.a == r.id == r.call_pos for r in rows)
    assert [r.call_seq for r in rows] == list(range(100)) and {r.id % 3 for r in rows[:50]} == {1, 2}


def test_array_and_struct_values_round_trip(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n long")

    async def many(n):
        return [f"part-{i}" for i in range(n)]

    async def shaped(n):
        return {"n": n, "label": "odd" if n % 2 else "even"}

    parts = C.guarded_map(df, many, "array<string>", inputs=["n"], keep=["n"]).select(
        "n", F.explode("outcome.value").alias("part")
    )
    assert sorted((r.n, r.part) for r in parts.collect()) == [
        (1, "part-0"), (2, "part-0"), (2, "part-1"), (3, "part-0"), (3, "part-1"), (3, "part-2")
    ]
    rows = C.guarded_map(df, shaped, "struct<n:bigint,label:string>", inputs=["n"], keep=[]).select(
        "outcome.value.*"
    ).collect()
    assert sorted((r.n, r.label) for r in rows) == [(1, "odd"), (2, "even"), (3, "odd")]


def test_a_result_that_does_not_fit_the_declared_type_is_an_error_row(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n long")

    async def sometimes_text(n):
        return "not a number" if n == 2 else n * 10

    out = C.flatten_outcome(C.guarded_map(df, sometimes_text, "bigint", inputs=["n"], keep=["n"])).collect()
    got = {r.n: (r.status, r.value, r.error_type) for r in out}
    assert got == {1: ("success", 10, None), 2: ("error", None, "ResultTypeError"), 3: ("success", 30, None)}


def test_partitions_sets_the_calling_tasks_and_chained_calls_run_once(spark, tmp_path):
    log = str(tmp_path / "calls")

    async def noted(i):
        with open(log, "a") as file:
            file.write("x")
        return str(i)

    spread = spark.range(0, 100, 1, 16)
    for source in (spread, spread.repartition(8), spread.groupBy("id").count().select("id")):
        open(log, "w").close()
        first = C.guarded_map(source, noted, inputs=["id"], keep=["id"], partitions=4).select("id")
        second = C.guarded_map(first, noted, inputs=["id"], keep=["id"], partitions=2, positions=True)
        assert len({r.call_task for r in second.select("call_task").collect()}) == 2
        assert len(open(log).read()) == 200


def test_waiting_calls_are_seldom_searched_for_garbage(spark):
    async def objects_between_searches(_):
        return gc.get_threshold()[0]

    called = C.guarded_map(spark.range(5), objects_between_searches, "long", inputs=["id"])
    assert {r.outcome.value for r in called.collect()} == {COLLECT_AFTER}
