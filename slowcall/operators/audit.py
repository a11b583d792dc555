"""Audits of call outcomes: summaries, strategy diffs, emission order and ordered scans.

All of them are aggregations that Spark combines map-side before shuffling,
and none gathers a whole group into one task: ordered checks split each group
into buckets of its ordering column and stitch the bucket edges together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def status_counts(status: Column | str = "status") -> list[Column]:
    """``n_success``, ``n_error`` and ``n_timeout`` aggregates for a status column."""
    s = F.col(status) if isinstance(status, str) else status
    return [
        F.count_if(s == "success").alias("n_success"),
        F.count_if(s == "error").alias("n_error"),
        F.count_if(s == "timeout").alias("n_timeout"),
    ]


def outcome_summary(outcomes: DataFrame, by: Sequence[str] = ("run_id",), status: str = "status") -> DataFrame:
    """Per group: rows, successes, errors, timeouts, and whether any call failed."""
    counts = outcomes.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), *status_counts(status))
    return counts.withColumn("any_failure", (F.col("n_error") + F.col("n_timeout")) > 0)


def outcome_diff(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Where two outputs disagree as multisets of ``columns`` (nulls compare equal).

    One row per distinct tuple whose counts differ: ``side`` is ``a`` or ``b``
    (the side holding more copies) and ``n`` the surplus.  No rows: the outputs agree.
    """
    cols = list(columns)
    tagged = a.select(*cols, F.lit(True).alias("_in_a")).unionByName(b.select(*cols, F.lit(False).alias("_in_a")))
    counts = tagged.groupBy(*cols).agg(
        F.count_if(F.col("_in_a")).alias("_ca"), F.count_if(~F.col("_in_a")).alias("_cb")
    )
    return counts.filter(F.col("_ca") != F.col("_cb")).select(
        F.when(F.col("_ca") > F.col("_cb"), F.lit("a")).otherwise(F.lit("b")).alias("side"),
        *cols,
        F.abs(F.col("_ca") - F.col("_cb")).alias("n"),
    )


def order_check(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    position: str,
    bucket_rows: int = 1_000_000,
) -> DataFrame:
    """Per group: ``n_rows``, ``n_inversions`` and ``in_order``.

    Rows of a group are sorted by ``order``; an inversion is an adjacent pair
    in that order whose ``position`` decreases.  The first ``order`` column
    must be numeric: it splits each group into buckets of ``bucket_rows``
    consecutive values, so a group far larger than one task's memory is still
    checked in parallel.  Pairs inside a bucket come from a window over the
    bucket; pairs across buckets join each bucket's last row to the next
    non-empty bucket's first row.
    """
    group = list(group)
    order = list(order)
    bucket = F.floor(F.col(order[0]) / F.lit(bucket_rows)).alias("_bucket")
    rows = df.select(*group, *order, position, bucket)

    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(*order)
    flagged = rows.withColumn("_prev", F.lag(position).over(in_bucket))
    per_bucket = flagged.groupBy(*group, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_prev") > F.col(position)).alias("_inv"),
        F.min(F.struct(*order, F.col(position).alias("_pos"))).alias("_first"),
        F.max(F.struct(*order, F.col(position).alias("_pos"))).alias("_last"),
    )
    across = Window.partitionBy(*group).orderBy("_bucket")
    stitched = per_bucket.withColumn("_prev_last", F.lag(F.col("_last._pos")).over(across)).withColumn(
        "_edge", F.when(F.col("_prev_last") > F.col("_first._pos"), 1).otherwise(0)
    )
    return stitched.groupBy(*group).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        (F.sum("_inv") + F.sum("_edge")).cast("bigint").alias("n_inversions"),
    ).withColumn("in_order", F.col("n_inversions") == 0)


def max_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str = "max_before",
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Add the largest ``value`` over all earlier rows in ``order`` (null for the first row).

    A running maximum over a whole table is a prefix scan.  The first
    ``order`` column must be numeric and is cut into blocks of ``block_rows``
    values: each block gets the maximum of all earlier blocks from a small
    table of per-block maxima, and rows within a block scan only their block,
    so no task sees more than one block.
    """
    order = list(order)
    block = F.floor(F.col(order[0]) / F.lit(block_rows))
    with_block = df.withColumn("_block", block)
    block_max = with_block.groupBy("_block").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: a prefix over the block maxima is small.
    prefix = block_max.withColumn("_before_block", F.max("_bmax").over(earlier)).select("_block", "_before_block")
    in_block = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_block.withColumn("_in_block", F.max(value).over(in_block))
    joined = scanned.join(prefix, "_block", "left")
    return joined.withColumn(out, F.greatest("_before_block", "_in_block")).drop("_block", "_before_block", "_in_block")


def magnitude_block(column: str) -> Column:
    """A block number for whole numbers from 0 up to 2^63 - 1: their leading 11 bits and how many bits follow.

    However widely the numbers spread, there are fewer than 60,000 blocks, each
    narrower than a thousandth of its numbers.
    """
    rest = f"greatest(length(bin({column})) - 11, 0)"
    return F.expr(f"{rest} * 2048L + shiftright({column}, {rest})")


def running_total(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str = "running_total",
    block_rows: int = 1_000_000,
    group: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including this one in ``order``, per ``group``.

    The same blocked scan as :func:`max_before`: blocks of ``block_rows``
    values of the first (numeric) ``order`` column get the total of all
    earlier blocks of their group from a small table of block totals, and rows
    sum within their block only, so a group larger than a task is still
    scanned in parallel.  Rows tied in ``order`` are summed in an arbitrary order.
    ``block`` replaces the blocks of equal width, for values that spread widely;
    it must never fall as the first ``order`` column rises (see :func:`magnitude_block`).
    """
    order, group = list(order), list(group)
    block = F.floor(F.col(order[0]) / F.lit(block_rows)) if block is None else block
    with_block = df.withColumn("_block", block)
    block_sum = with_block.groupBy(*group, "_block").agg(F.sum(value).alias("_bsum"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a group: a prefix over the block totals is small.
    prefix = block_sum.withColumn("_before_block", F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)))
    in_block = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = with_block.withColumn("_in_block", F.sum(value).over(in_block))
    joined = scanned.join(prefix.select(*group, "_block", "_before_block"), [*group, "_block"], "left")
    return joined.withColumn(out, F.col("_before_block") + F.col("_in_block")).drop("_block", "_before_block", "_in_block")
