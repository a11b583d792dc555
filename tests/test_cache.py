"""Calls through a cache."""

from slowcall.operators import cache
from slowcall.plans.service import StandInService


def test_groups_ask_in_turn_until_an_answer_comes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cache, "IN_TURN", 3)
    # made-up requests: negative costs fail; group a succeeds at its ninth row, b at once, c never, and null groups share nothing
    rows = [(i, "a", 5 if i >= 8 else -1, 0) for i in range(12)]
    rows += [(20, "b", 1, 3), (21, "b", 2, 2), (30, "c", -1, 0), (31, "c", -1, 0), (40, None, 1, 0), (41, None, 1, 0)]
    df = spark.createDataFrame(rows, "id long, g string, cost long, t long")
    found = cache.cached_map(
        df, StandInService(), inputs=["g", "cost"], group=["g"], time="t", id_col="id", root=str(tmp_path / "cache"), capacity=4
    )
    got = {r.id: (r.called, r.status, r.answered_by) for r in found.collect()}
    failed = (True, "error", None)
    want = {i: failed for i in (*range(8), 30, 31, 40, 41)} | {8: (True, "success", 8)}
    want |= {i: (False, "success", 8) for i in (9, 10, 11)} | {21: (True, "success", 21), 20: (False, "success", 21)}
    assert got == want and found.count() == len(rows)


def test_an_empty_table_has_no_answers(spark, tmp_path):
    df = spark.createDataFrame([], "id long, g string, cost long, t long")
    found = cache.cached_map(df, StandInService(), inputs=["g", "cost"], group=["g"], time="t", id_col="id", root=str(tmp_path / "cache"))
    assert found.count() == 0


def test_only_the_first_rows_of_an_answered_group_are_gathered(spark, tmp_path):
    df = spark.createDataFrame([(i, "a", 5, i) for i in range(50)], "id long, g string, cost long, t long")
    found = cache.cached_map(df, StandInService(), inputs=["g", "cost"], group=["g"], time="t", id_col="id", root=str(tmp_path / "cache"))
    assert {(r.id, r.called, r.answered_by) for r in found.collect()} == {(i, i == 0, 0) for i in range(50)}
    assert [len(r.rows) for r in spark.read.parquet(str(tmp_path / "cache/calls")).collect()] == [cache.AT_FIRST]
