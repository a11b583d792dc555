"""Near-duplicate groups by SimHash fingerprints within a few bits of each other.

Sorting the two bits of each of a fingerprint's 32 segments gives its segment
bit counts in unary, so the bit distance of two such embeddings is the Manhattan
distance of their counts, which never exceeds the distance of the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slowcall.llm.common import stored
from slowcall.llm.components import connected_components

SEED = 42
_LANES = np.uint64(0x0101010101010101)
_LOW = 0x5555555555555555


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words.

    A bit is set if more than half of the shingle hashes have it, repeats
    included. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in spans], np.uint64)
    # eight bits at a time are added up in byte lanes, which hold sums of up to 255
    blocks = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)
    for k in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(k) & _LANES, blocks)
        counts[:, k] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, into: str = "simhash") -> DataFrame:
    """Add the SimHash of ``text`` as a long column ``into`` (the same 64 bits, signed)."""

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return docs.withColumn(into, F.pandas_udf(hashed, "long")("text"))


def _embedded(bits: Column) -> Column:
    low = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_LOW))
    both = bits.bitwiseAND(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_LOW))
    return low.bitwiseOR(F.shiftleft(both, 1))


def near_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints (column ``simhash``) that differ in ``max_bits`` bits at most.

    A Manhattan distance of 3 or less leaves one half of the 32 counts with a
    distance of 0 or 1. So the counts of each half name a grid cell, one side
    also looks into the cells one count higher, and pairs that meet are held
    against both distances. Each pair comes once for each half that finds it.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    half = F.expr("explode(array(0, 32))")
    cells = fingerprints.select("simhash", _embedded(F.col("simhash")).alias("counts")).select("*", half.alias("half"))
    cells = cells.withColumn("cell", F.expr("shiftrightunsigned(counts, half) & 4294967295L"))
    higher = F.expr(
        "filter(transform(sequence(0, 15), i -> CASE shiftright(cell, 2 * i) & 3 WHEN 0 THEN cell + shiftleft(1L, 2 * i)"
        " WHEN 1 THEN cell + shiftleft(2L, 2 * i) ELSE -1L END), c -> c >= 0)"
    )
    near = cells.select("simhash", "counts", "half", F.explode(F.concat(F.array("cell"), higher)).alias("cell"), F.col("cell").alias("own"))
    a, b = near.alias("a"), cells.alias("b")
    met = a.join(
        b,
        F.expr(
            "a.half = b.half AND a.cell = b.cell AND (a.cell <> a.own OR a.simhash < b.simhash)"
            f" AND bit_count(a.counts ^ b.counts) <= {max_bits} AND bit_count(a.simhash ^ b.simhash) <= {max_bits}"
        ),
    )
    return met.select(F.col("a.simhash").alias("a"), F.col("b.simhash").alias("b"))


def _linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component``, shared by fingerprints linked over ``max_bits`` bits at most, to distinct ``simhash`` values."""
    parts = connected_components(near_pairs(distinct.select("simhash"), max_bits)).withColumnRenamed("node", "simhash")
    return distinct.join(parts, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, simhash, component_id)``: groups linked by fingerprints ``max_bits`` bits apart at most.

    ``component_id`` is the least ``doc_id`` that can be reached over links, the
    document's own included. Texts without words all have fingerprint 0 and so
    form a group; rows without a ``doc_id`` belong to groups but never name one
    unless it has no other.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash"), "simhash")
    placed = _linked(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")), max_bits)
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(named, "component").select("simhash", "component_id"), "simhash").select(
        "doc_id", "simhash", "component_id"
    )


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Exactly one row of each near-duplicate group, the one with the least ``doc_id``.

    Rows are told apart by a key of their own, so ids may repeat or be missing. A
    row without an id stays only if no row of its group has one.
    """
    # the key depends on how rows are read, so it is written once, together with the rows
    keyed = with_fingerprint(docs, shingle_words, "simhash_").withColumn("row_", F.monotonically_increasing_id())
    rows = stored(keyed, "rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_")
    placed = _linked(rows.groupBy(F.col("simhash_").alias("simhash")).agg(F.min(order).alias("first")), max_bits)
    kept = placed.groupBy("component").agg(F.min("first").alias("first")).select("first.row_")
    return rows.join(kept, "row_", "left_semi").select(docs.columns)
