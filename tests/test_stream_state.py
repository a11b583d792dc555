"""Streaming jobs that keep state per key or file: breakers, bursts and growing files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from slowcall.streaming import follow
from slowcall.streaming.follow import follow_lines
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("stops_in", ["write", "merge", "after"])
def test_a_stop_inside_a_batch_loses_and_repeats_no_line(spark, tmp_path, monkeypatch, stops_in):
    root, landing = str(tmp_path / "out"), str(tmp_path / "landing")
    kind = "file_name string, line_no long, line_id long, value string"
    # Made-up lines; the second landing holds file a from its start again, as a writer that sends whole files would.
    first = [("a", 1, 1, "k,1"), ("a", 2, 2, "broken"), ("b", 1, 3, "k,2\r")]
    second = [*first[:2], ("a", 3, 4, "k,3,more"), ("a", 4, 5, ""), ("c", 1, 6, ",4")]

    def land_and_run(rows):
        spark.createDataFrame(rows, kind).write.mode("append").parquet(landing)
        follow_lines(spark.readStream.schema(kind).parquet(landing), root).awaitTermination()

    land_and_run(first)
    with monkeypatch.context() as patch:
        real_write, real_merge = follow.write_table, follow.SnapshotTable.merge

        def write(df, path):
            if stops_in == "write" and "bad_lines" in path:
                raise RuntimeError("stopped here")
            real_write(df, path)

        def merge(*args):
            if stops_in == "after":
                real_merge(*args)
            raise RuntimeError("stopped here")

        patch.setattr(follow, "write_table", write)
        patch.setattr(follow.SnapshotTable, "merge", merge)
        with pytest.raises(Exception, match="stopped here"):
            land_and_run(second)
    follow_lines(spark.readStream.schema(kind).parquet(landing), root).awaitTermination()
    records = spark.read.parquet(f"{root}/records").select("file_name", "line_no", "key", "cost_ms")
    assert sorted(map(tuple, records.collect())) == [("a", 1, "k", 1), ("a", 3, "k", 3), ("b", 1, "k", 2), ("c", 1, "", 4)]
    assert sorted(r.line_id for r in spark.read.parquet(f"{root}/bad_lines").collect()) == [2, 5]
    places = follow.SnapshotTable(spark, f"{root}/places").read().select("file_name", "last_line_no", "n_lines", "n_records")
    assert sorted(map(tuple, places.collect())) == [("a", 4, 4, 2), ("b", 1, 1, 1), ("c", 1, 1, 1)]
    assert places.where(F.col("n_lines") < 1).isEmpty()
