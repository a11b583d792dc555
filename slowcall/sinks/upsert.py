"""A keyed Parquet table that takes upserts and keeps every earlier state.

Rows are spread over folders by a hash of their key. A merge reads the folders
that its updates fall into and writes new ones beside them; it never touches a
file that is there. At its end, a small file that lists the table's current
folders appears in one step: the new snapshot. Until then readers see the table
as it was, so a merge that breaks off at any point loses nothing and is simply
run again. Which row of a key survives depends only on the rows, so merging the
same rows again changes nothing.

Snapshots share the folders that did not change. Nothing is ever deleted here;
old folders are the owner's to remove. One merge may run at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "key_bucket"


class SnapshotTable:
    """The table in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._log = f"{self.root}/snapshots"

    def _path(self, path: str) -> tuple[Any, Any]:
        """A path and its file system, on any store the cluster uses."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The numbers of all snapshots, oldest first."""
        path, fs = self._path(self._log)
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def _snapshot(self, version: int) -> dict:
        return json.loads(self.spark.read.text(f"{self._log}/{version:08}.json", wholetext=True).first()[0])

    def _read(self, snapshot: dict, buckets: Sequence[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(snapshot["schema"])
        folders = [f"{self.root}/{f}" for b, f in snapshot["folders"].items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, version: int | None = None) -> DataFrame | None:
        """A snapshot, by default the latest; None before the first merge."""
        known = self.versions()
        if version is None and not known:
            return None
        return self._read(self._snapshot(known[-1] if version is None else version))

    def merge(self, updates: DataFrame, key: Sequence[str], order: Sequence[str], buckets: int = 32) -> DataFrame:
        """Merge ``updates`` into the table and return its new snapshot.

        Per key the surviving row is the greatest by ``order`` (compared in that
        order). Columns are those of ``updates``. The first merge sets the number
        of ``buckets``; choose it so that one holds a few gigabytes at most.
        """
        key, order, known = list(key), list(order), self.versions()
        before = self._snapshot(known[-1]) if known else {"folders": {}, "buckets": buckets}
        buckets = before["buckets"]
        bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
        touched = {r[0] for r in updates.select(bucket).distinct().collect()}  # at most `buckets` numbers
        rows = updates
        if before["folders"].keys() & {str(b) for b in touched}:
            rows = self._read(before, touched).select(*updates.columns).unionByName(updates)
        rest = [c for c in updates.columns if c not in key and c not in order]
        best = rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_best"))
        merged = best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*updates.columns)
        folder = f"data/{uuid4().hex}"
        merged.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
        folders = before["folders"] | {str(b): f"{folder}/{BUCKET}={b}" for b in touched}
        snapshot = {"buckets": buckets, "schema": updates.schema.jsonValue(), "folders": folders}
        self._publish(known[-1] + 1 if known else 1, snapshot)
        return self._read(snapshot)

    def _publish(self, version: int, snapshot: dict) -> None:
        """Let a snapshot appear as a whole: written under another name first, then renamed."""
        draft, fs = self._path(f"{self._log}/.{uuid4().hex}")
        final, _ = self._path(f"{self._log}/{version:08}.json")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(snapshot).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another merge has made snapshot {version} of {self.root}; run this one again")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest snapshot of the table at ``root``, or None before the first merge."""
    return SnapshotTable(spark, root).read()


def merge_upsert(
    spark: SparkSession, root: str, updates: DataFrame, key: Sequence[str], order: Sequence[str], buckets: int = 32
) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` (see :meth:`SnapshotTable.merge`)."""
    return SnapshotTable(spark, root).merge(updates, key, order, buckets)
