"""Table helpers: keyed upserts and file order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slowcall.sinks.upsert import SnapshotTable, merge_upsert, read_current
from slowcall.sources.tables import with_file_order


def test_upsert_keeps_the_latest_attempt_and_is_idempotent(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 1)
    rows = [
        (1, 10, 1, t0, 100, "timeout"),
        (1, 10, 2, t0, 101, "success"),  # a retry replaces the first attempt
        (1, 11, 1, t0, 102, "error"),
        (1, 11, 1, t0 + dt.timedelta(seconds=1), 103, "success"),  # same attempt, later start wins
        (2, 10, 1, t0, 104, "success"),
    ]
    df = spark.createDataFrame(rows, "run_id long, msg_id long, attempt int, started_at timestamp, outcome_id long, status string")
    root = str(tmp_path / "table")
    assert read_current(spark, root) is None
    first = merge_upsert(spark, root, df, key=["run_id", "msg_id"], order=["attempt", "started_at", "outcome_id"])
    first = first.collect()
    got = {(r.run_id, r.msg_id): (r.outcome_id, r.status) for r in first}
    assert got == {(1, 10): (101, "success"), (1, 11): (103, "success"), (2, 10): (104, "success")}
    again = merge_upsert(spark, root, df, key=["run_id", "msg_id"], order=["attempt", "started_at", "outcome_id"])
    assert sorted(again.collect()) == sorted(first)
    later = spark.createDataFrame([(2, 10, 2, t0, 105, "error")], df.schema)
    merged = merge_upsert(spark, root, later, key=["run_id", "msg_id"], order=["attempt", "started_at", "outcome_id"])
    assert {(r.run_id, r.msg_id): r.outcome_id for r in merged.collect()}[(2, 10)] == 105
    assert merged.count() == 3


def test_upsert_writes_only_the_folders_of_its_updates(spark, tmp_path):
    root = tmp_path / "table"
    rows = spark.range(200).selectExpr("id", "1 AS version", "'first' AS value")
    merge_upsert(spark, str(root), rows, ["id"], ["version"], buckets=8)
    files = set(root.rglob("*.parquet"))
    update = spark.createDataFrame([(17, 2, "second")], rows.schema)
    merged = merge_upsert(spark, str(root), update, ["id"], ["version"], buckets=8)
    assert files < set(root.rglob("*.parquet"))
    assert len({f.parent for f in set(root.rglob("*.parquet")) - files}) == 1
    assert merged.count() == 200 and merged.where("value = 'second'").collect()[0].id == 17


def test_every_snapshot_stays_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    states = []
    for n in range(1, 5):
        rows = spark.range(n * 10).selectExpr("id", f"{n} AS version", f"id % {n} AS value").where("value = 0")
        states.append((rows.count(), table.merge(rows, ["id"], ["version"], buckets=3)))
    kept = [sorted(map(tuple, df.collect())) for _, df in states]
    assert table.versions() == [1, 2, 3, 4]
    assert [sorted(map(tuple, table.read(v).collect())) for v in table.versions()] == kept
    assert sum(v == 4 for _, v, _ in kept[-1]) == states[-1][0]
    nothing = table.merge(table.read().limit(0), ["id"], ["version"])
    assert sorted(map(tuple, nothing.collect())) == kept[-1]


@pytest.mark.parametrize("stops_at", ["write", "publish", "rename"])
def test_a_merge_that_breaks_off_loses_no_row_and_can_run_again(spark, tmp_path, monkeypatch, stops_at):
    root = tmp_path / "table"
    table = SnapshotTable(spark, str(root))
    first = spark.range(50).selectExpr("id", "1 AS version")
    before = table.merge(first, ["id"], ["version"], buckets=4)
    second = spark.range(40, 60).selectExpr("id", "2 AS version")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if stops_at == "rename":  # the list of folders is written, but under its first name only
            (root / "snapshots" / ".draft").write_text('{"folders": {')
        patch.setattr(SnapshotTable, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(second, ["id"], ["version"])
    if stops_at == "write":  # only some of the new files were written
        newest = max((root / "data").iterdir(), key=lambda f: f.stat().st_mtime)
        next(newest.rglob("*.parquet")).unlink()
    assert table.versions() == [1] and table.read().count() == before.count() == 50
    merged = table.merge(second, ["id"], ["version"])
    assert {(r.id, r.version) for r in merged.collect()} == {(i, 1 + (i >= 40)) for i in range(60)}
    assert before.count() == 50


def test_file_order_runs_file_by_file(spark, tmp_path):
    folder = tmp_path / "t"
    spark.createDataFrame([(i,) for i in range(5)], "v long").coalesce(1).write.parquet(str(folder / "a"))
    spark.createDataFrame([(i,) for i in range(5, 9)], "v long").coalesce(1).write.parquet(str(folder / "b"))
    df = spark.read.parquet(str(folder / "a"), str(folder / "b"))
    ordered = [r.v for r in with_file_order(df).orderBy("_pos").collect()]
    assert ordered == list(range(9))
    assert sorted(r._pos for r in with_file_order(df).collect()) == list(range(9))
    assert with_file_order(df).select(F.countDistinct("_pos")).first()[0] == 9
