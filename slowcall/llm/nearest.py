"""Exact top-k search by inner product over KD-trees, one tree a shard of the vectors.

Shards are regions of space, so that most queries need few of them. A query
first searches the shard it lies in. Its k-th best score there decides which
regions it still has to visit, by the tight box of each, and goes with it to
their trees, which skip every box that cannot reach it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slowcall.llm.common import stored

LEAF = 128
#: Vectors that decide where space is split, and the most regions it is split into.
SAMPLE, REGIONS = 16_384, 512
SHARD = ["size", "region", "part", "block"]
#: Region of vectors whose length is not in the sample.
ELSEWHERE = -1
LEAST = -(2**63)


class KDTree:
    """Median splits of the widest side down to ``LEAF`` vectors, with the tight box of every node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.order = np.arange(len(ids))
        self.spans, self.low, self.high, self.children = [], [], [], []
        waiting = [(0, len(ids), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            rows = vectors[self.order[start:end]]
            low, high = rows.min(axis=0), rows.max(axis=0)
            if parent >= 0:
                self.children[parent].append(len(self.spans))
            if end - start > LEAF:
                middle = (end - start) // 2
                split = np.argpartition(rows[:, (high - low).argmax()], middle)
                self.order[start:end] = self.order[start:end][split]
                waiting += [(start, start + middle, len(self.spans)), (start + middle, end, len(self.spans))]
            self.spans.append((start, end))
            self.low.append(low)
            self.high.append(high)
            self.children.append([])
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def search(self, query: np.ndarray, own: int, k: int, bound: int) -> list[tuple[int, int]]:
        """Up to ``k`` best ``(score, -id)`` of at least ``bound``, leaving out the vector ``own``."""

        def reach(node: int) -> float:
            return np.maximum(query * self.low[node], query * self.high[node]).sum()

        best: list[tuple[int, int]] = []
        waiting = [(-reach(0), 0)]
        while waiting and -waiting[0][0] >= bound:
            node = heapq.heappop(waiting)[1]
            for child in self.children[node]:
                heapq.heappush(waiting, (-reach(child), child))
            if not self.children[node]:
                start, end = self.spans[node]
                scores, ids = self.vectors[start:end] @ query, self.ids[start:end]
                good = (scores >= bound) & (ids != own)
                found = zip(scores[good].tolist(), (-ids[good]).tolist(), strict=True)
                best = heapq.nlargest(k, [*best, *found])
                if len(best) == k:
                    bound = max(bound, best[-1][0])
        return best


class Regions:
    """Median splits of the widest side of sampled vectors; each length of vector has splits of its own."""

    def __init__(self, sample: list[np.ndarray], most: int) -> None:
        self.trees, self.count = {}, 0
        lengths = np.array([len(v) for v in sample])
        for length in np.unique(lengths):
            rows = np.stack([v for v in sample if len(v) == length])
            self.trees[int(length)] = self._split(rows, most * len(rows) // len(sample))

    def _split(self, rows: np.ndarray, leaves: int) -> int | tuple:
        side = (rows.max(axis=0) - rows.min(axis=0)).argmax()
        cut = np.partition(rows[:, side], (len(rows) - 1) // 2)[(len(rows) - 1) // 2]
        left = rows[:, side] <= cut
        if leaves < 2 or left.all():
            self.count += 1
            return self.count - 1
        return int(side), int(cut), self._split(rows[left], leaves // 2), self._split(rows[~left], leaves - leaves // 2)

    def find(self, vectors: pd.Series) -> pd.Series:
        """The region of each vector."""
        found = np.full(len(vectors), ELSEWHERE, "int32")
        lengths = vectors.map(len).to_numpy()
        for length in set(lengths.tolist()) & set(self.trees):
            at = np.flatnonzero(lengths == length)
            rows = np.stack(vectors.iloc[at].to_numpy())
            waiting = [(self.trees[length], np.arange(len(at)))]
            while waiting:
                node, some = waiting.pop()
                if isinstance(node, int):
                    found[at[some]] = node
                else:
                    left = rows[some, node[0]] <= node[1]
                    waiting += [(node[2], some[left]), (node[3], some[~left])]
        return pd.Series(found)


def _exact(*parts: np.ndarray) -> type:
    """Numbers for inner products of two sets of vectors: floats are faster, and exact below 2^53."""
    top = parts[0].shape[1] * float(np.abs(parts[0]).max()) * float(np.abs(parts[1]).max())
    return np.float64 if top < 2**53 else np.int64


def _merge_boxes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One tight box for each region, with the number of vectors in it."""
    boxes: dict[tuple[int, int], tuple] = {}
    for frame in frames:
        for key, rows in frame.groupby(["size", "region"]):
            n, low, high = rows.n.sum(), np.stack(rows.low.to_numpy()).min(axis=0), np.stack(rows.high.to_numpy()).max(axis=0)
            if key in boxes:
                m, lower, higher = boxes[key]
                n, low, high = n + m, np.minimum(low, lower), np.maximum(high, higher)
            boxes[key] = n, low, high
    yield pd.DataFrame([(*key, *box) for key, box in boxes.items()], columns=["size", "region", "n", "low", "high"])


def _visits(boxes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Column:
    """The regions whose box can reach ``bound`` for the query ``vector``; ``boxes`` has regions, lows and highs by length."""

    def visits(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for vectors, bounds in frames:
            found = pd.Series([[ELSEWHERE]] * len(vectors), dtype=object)
            lengths = vectors.map(len).to_numpy()
            for length in set(lengths.tolist()) & set(boxes):
                at = np.flatnonzero(lengths == length)
                regions, low, high = boxes[length]
                asked = np.stack(vectors.iloc[at].to_numpy())
                kind = _exact(asked, np.stack([np.abs(low).max(axis=0), np.abs(high).max(axis=0)]))
                asked, low, high = asked.astype(kind), low.astype(kind), high.astype(kind)
                reach = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
                for i, good in zip(at, reach >= bounds.to_numpy()[at, None], strict=True):
                    found[i] = regions[good].tolist()
            yield found

    return F.pandas_udf(visits, "array<int>")(F.col("vector"), F.col("bound"))


def _search(points: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best ``k`` vectors for each query in each shard that it visits.

    A task gets the vectors of a shard first, builds their tree and then lets
    the queries through it as they come, so that it holds one shard at a time.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, trees = None, [], {}
        for frame in frames:
            found: list[tuple[int, int, int]] = []
            for key, rows in frame.groupby(SHARD, sort=False):
                if key != shard:
                    shard, held, trees = key, [], {}
                points, queries = rows[~rows.asks], rows[rows.asks]
                if len(points):
                    held.append((points.id.to_numpy(), np.stack(points.vector.to_numpy())))
                if not len(queries) or not held:
                    continue
                held = [tuple(np.concatenate(part) for part in zip(*held, strict=True))]
                ids, vectors = held[0]
                asked = np.stack(queries.vector.to_numpy())
                kind = _exact(vectors, asked)
                if kind not in trees:
                    trees[kind] = KDTree(ids, vectors.astype(kind))
                for own, query, bound in zip(queries.id, asked.astype(kind), queries.bound, strict=True):
                    found += [(own, -minus, int(score)) for score, minus in trees[kind].search(query, own, k, bound)]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    columns = [*SHARD, "asks", "id", "vector", "bound"]
    points = points.select(*SHARD, F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "vector", F.lit(LEAST).alias("bound"))
    rows = points.unionByName(asked.withColumn("asks", F.lit(True)).withColumnRenamed("vec_id", "id").select(*columns))
    rows = rows.repartition(*SHARD).sortWithinPartitions(*SHARD, "asks")
    return rows.mapInPandas(search, "query_id long, vec_id long, score long")


def scaled(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null where the vector or a component is null or not finite, or it is empty."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = 10_000, block_queries: int = 10_000
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest integer inner products of each query.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; rows where either
    is null take no part, and of rows that repeat an id the least vector counts.
    Ties go to the smaller id. A query meets vectors of its own length only. An
    empty table gives an empty result.

    Space is split into at most ``REGIONS`` regions. One with over twice
    ``shard_rows`` vectors, such as many copies of one, is dealt out to several
    shards, and a shard that over ``block_queries`` queries visit is searched by
    several tasks.
    """
    known = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).select("vector").toArrow()
    regions = Regions(sample["vector"].to_pandas().tolist(), min(REGIONS, -(-known.count() // shard_rows)))
    region = F.pandas_udf(regions.find, "int")
    rows = known.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = rows.select("*", F.coalesce(is_query, F.lit(False)).alias("query"), F.size("vector").alias("size"), region("vector").alias("region"))
    rows = stored(rows, "vectors")

    box = "size int, region int, n long, low array<long>, high array<long>"
    boxes = rows.select("size", "region", F.lit(1).alias("n"), F.col("vector").alias("low"), F.col("vector").alias("high"))
    boxes = stored(boxes.mapInPandas(_merge_boxes, box).repartition("size", "region").mapInPandas(_merge_boxes, box), "boxes")
    parts = boxes.select("size", "region", F.ceil(F.col("n") / (2 * shard_rows)).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), "parts")
    points = rows.join(parts, ["size", "region"]).withColumn("part", part).drop("parts")
    queries = points.where("query").withColumn("bound", F.lit(LEAST))
    home = stored(_search(points.withColumn("block", F.lit(0)), queries.withColumn("block", F.lit(0)), k), "home")

    near = boxes.where(F.col("region") != ELSEWHERE).toPandas()  # at most a box for each region
    near = {
        int(size): (of.region.to_numpy(), np.stack(of.low.to_numpy()), np.stack(of.high.to_numpy()))
        for size, of in near.groupby("size")
    }
    bounds = home.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    asked = queries.join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("least", "bound"))
    visits = asked.select(
        "vec_id", "size", "bound", F.struct("region", "part").alias("home"), F.explode(_visits(near)).alias("region")
    ).join(parts, ["size", "region"])
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    visits = visits.where(F.struct("region", "part") != F.col("home")).select("vec_id", "size", "bound", "region", "part")
    visits = stored(visits, "visits")
    blocks = visits.groupBy("size", "region", "part").agg(F.ceil(F.count("*") / block_queries).cast("int").alias("blocks"))
    shard = ["size", "region", "part"]
    away = _search(
        points.join(blocks, shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))),
        visits.join(blocks, shard).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks").cast("int"))
        .join(rows.where("query").select("vec_id", "vector"), "vec_id"),
        k,
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = home.unionByName(away).withColumn("rank", rank)
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
