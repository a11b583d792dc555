"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowcall.llm.common import stored


def _stars(edges: DataFrame, smaller: bool) -> DataFrame:
    """Tie neighbours to the least node around each node: those above it, or (``smaller``) those below it."""
    ways = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = ways.join(least, "a")
    if smaller:
        pairs = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        pairs = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return pairs.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``), the component being its least node.

    Each round moves links towards the least node of their component until every
    node hangs on it directly; the rounds grow with the logarithm of the longest
    chain. Loops and repeated edges do no harm; an empty table gives none back.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if found == mark or not found[0]:
            break
        mark = found
        now = stored(_stars(_stars(now, smaller=False), smaller=True), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
