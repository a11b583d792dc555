"""Following files that are still being written, with the place reached in each of them.

A writer may hand over a file's new lines only, or the whole file again and
longer each time. Either way each line is taken once, because a table keeps how
far each file was read. Each micro-batch writes its lines to folders of its own
and then moves all places on in one step, so it can stop anywhere and run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowcall.sinks.text import write_table
from slowcall.sinks.upsert import SnapshotTable
from slowcall.sources.lines import parse_lines


def take_new_lines(lines: DataFrame, batch: int, root: str) -> None:
    """Write the lines behind the place reached in their file, and move that place on.

    ``lines`` has ``file_name``, ``line_no``, ``line_id`` and ``value``. Records go to
    ``<root>/records``, bad lines to ``<root>/bad_lines``, places and counts to the
    table ``<root>/places``.
    """
    spark = lines.sparkSession
    table = SnapshotTable(spark, f"{root}/places")
    places = table.read()
    if places is not None:
        if not places.where(F.col("batch") == batch).isEmpty():
            return  # the batch was done, but stopped before the stream took note
        reached = places.select("file_name", F.struct("last_line_no", "last_line_id").alias("reached"))
        at = F.struct("line_no", "line_id")
        lines = lines.join(reached, "file_name", "left").where(F.col("reached").isNull() | (at > F.col("reached"))).drop("reached")
    parsed = parse_lines(lines.select("file_name", "line_no", "line_id", "value").distinct())
    records, bad = f"{root}/records/batch={batch}", f"{root}/bad_lines/batch={batch}"
    write_table(parsed.where("ok").select("file_name", "line_no", "line_id", "key", "cost_ms"), records)
    write_table(parsed.where("NOT ok").select("file_name", "line_no", "line_id", "value", "reason"), bad)

    where = ["file_name", "line_no", "line_id"]
    written = spark.read.parquet(records).select(*where, F.lit(1).alias("ok")).unionByName(
        spark.read.parquet(bad).select(*where, F.lit(0).alias("ok"))
    )
    moved = written.groupBy("file_name").agg(
        F.max(F.struct("line_no", "line_id")).alias("last"), F.count("*").alias("n_lines"), F.sum("ok").alias("n_records")
    )
    moved = moved.select(
        "file_name", F.lit(batch).cast("long").alias("batch"), F.col("last.line_no").alias("last_line_no"),
        F.col("last.line_id").alias("last_line_id"), "n_lines", "n_records",
    )
    if places is not None:
        before = places.select("file_name", F.col("n_lines").alias("lines_before"), F.col("n_records").alias("records_before"))
        zero = F.lit(0).cast("long")
        moved = moved.join(before, "file_name", "left").select(
            "file_name", "batch", "last_line_no", "last_line_id", (F.col("n_lines") + F.coalesce("lines_before", zero)).alias("n_lines"),
            (F.col("n_records") + F.coalesce("records_before", zero)).alias("n_records"),
        )
    table.merge(moved, ["file_name"], ["batch"])


def follow_lines(stream: DataFrame, root: str) -> StreamingQuery:
    """Start a query that takes the lines which have arrived since its last run with this ``root``."""
    writer = stream.writeStream.foreachBatch(lambda lines, batch: take_new_lines(lines, batch, root))
    return writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
