"""Cluster integer vectors around centroids, with distances looked up by subvector.

Vectors are kept in packs. Within a pack, each block of dimensions is stored as
its distinct subvectors and a code per vector, without loss. A round computes the
distance of each distinct subvector to each centroid once and adds up the parts
that a vector's codes name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowcall.llm.common import stored

#: Dimensions in a block.
BLOCK = 2
#: Vectors in a pack at most, so that a code fits 16 bits and a pack a few hundred kilobytes.
PACK = 4096
#: Components beyond this would make squared distances too large for a long.
LARGEST = 2**27


def scaled(vector: Column, dims: int, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component.

    Null for vectors of other than ``dims`` components, with one that is null or
    not finite, or with a result beyond ``LARGEST``.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.when((F.size(vector) == dims) & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def encode(vectors: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Sizes of the dictionaries, their subvectors, and the codes of all vectors, block after block."""
    sizes, entries, codes = [], [], []
    for at in range(0, vectors.shape[1], BLOCK):
        part = np.ascontiguousarray(vectors[:, at : at + BLOCK], "<i4")
        # two components side by side are one number, so equal subvectors are equal numbers
        found, code = np.unique(part.view("<u8") if part.shape[1] == 2 else part, return_inverse=True)
        sizes.append(len(found))
        entries.append(found.tobytes())
        codes.append(code.astype("<u2").tobytes())
    return np.array(sizes, "<i4").tobytes(), b"".join(entries), b"".join(codes)


class Pack:
    """The vectors of one pack, as dictionaries and codes."""

    def __init__(self, sizes: bytes, entries: bytes, codes: bytes, dims: int) -> None:
        widths = [min(BLOCK, dims - at) for at in range(0, dims, BLOCK)]
        ends = np.cumsum(np.frombuffer(sizes, "<i4") * widths)
        parts = np.split(np.frombuffer(entries, "<i4").astype(np.int64), ends[:-1])
        self.entries = [part.reshape(-1, width) for part, width in zip(parts, widths, strict=True)]
        self.codes = np.frombuffer(codes, "<u2").reshape(len(widths), -1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equally near ones, and the squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        at = 0
        for entries, codes in zip(self.entries, self.codes, strict=True):
            block = centroids[:, at : at + entries.shape[1]]
            total += ((entries[:, None, :] - block[None]) ** 2).sum(axis=2)[codes]
            at += entries.shape[1]
        best = total.argmin(axis=1)
        return best, total[np.arange(len(best)), best]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """The sum of the vectors of each cluster: each distinct subvector times how often the cluster has it."""
        parts = []
        for entries, codes in zip(self.entries, self.codes, strict=True):
            uses = np.bincount(cluster * len(entries) + codes, minlength=clusters * len(entries))
            parts.append(uses.reshape(clusters, -1) @ entries)
        return np.hstack(parts)


def packed(vectors: DataFrame) -> DataFrame:
    """Packs of the rows of ``vectors`` (``vec_id``, ``vector``), written once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACK):
                part = batch.slice(at, PACK)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("vec_id"))
                vectors = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                encoded = [pa.array([one], pa.binary()) for one in encode(vectors)]
                yield pa.RecordBatch.from_arrays([ids, *encoded], ["ids", "sizes", "entries", "codes"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return stored(rows.mapInArrow(pack, "ids array<long>, sizes binary, entries binary, codes binary"), "packs")


def _unpacked(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, Pack]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("ids")[i].values, Pack(*(batch.column(c)[i].as_py() for c in ("sizes", "entries", "codes")), dims)


def _moved(packs: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without any stays."""
    clusters, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(clusters, np.int64), np.zeros((clusters, dims), np.int64)
        for _, pack in _unpacked(batches, dims):
            cluster, _ = pack.nearest(centroids)
            count += np.bincount(cluster, minlength=clusters)
            total += pack.sums(cluster, clusters)
        columns = [pa.array(np.arange(clusters, dtype=np.int32)), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    parts = packs.mapInArrow(add, "cluster int, n long, total array<long>").where("n > 0")
    sums = parts.select("cluster", "n", F.posexplode("total").alias("dim", "part")).groupBy("cluster", "dim")
    moved = centroids.copy()
    for r in sums.agg(F.sum("n").alias("n"), F.sum("part").alias("total")).collect():  # clusters * dims numbers
        moved[r.cluster, r.dim] = r.total // r.n
    return moved


def cluster(vectors: DataFrame, order: Column, clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Rows ``(vec_id, cluster, distance)`` of all vectors, and the centroids.

    ``vectors`` has ``vec_id`` and ``vector``, an integer array of one length; rows
    without a vector take no part. The first ``clusters`` vectors by ``order`` are
    the first centroids. Each round moves every centroid to the floor of the mean
    of the vectors that are nearest to it (squared distance, ties to the smaller
    number). Repeated rows count as often as they are there. With fewer vectors
    than clusters each is a centroid; an empty table gives an empty result.
    """
    rows = vectors.where("vector is not null").select("vec_id", "vector")
    first = rows.orderBy(order, "vec_id", "vector").limit(clusters).collect()
    if not first:
        return rows.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), np.zeros((0, 0), np.int64)
    centroids, packs = np.array([r.vector for r in first], np.int64), packed(rows)
    for _ in range(rounds):
        centroids = _moved(packs, centroids)
    dims = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, pack in _unpacked(batches, dims):
            nearest, distance = pack.nearest(centroids)
            columns = [ids, pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return stored(packs.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids
