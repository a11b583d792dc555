"""Find passages of a benchmark in documents by winnowing.

Documents and benchmark items are words, and runs of ``GRAM`` words have a hash.
Of every ``SPAN`` neighbouring hashes the least is kept, so any shared passage of
``GRAM + SPAN - 1`` words has a kept hash at the same place in both. Where kept
hashes meet, the words around them are compared to see how far the match goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowcall.llm.common import stored

#: Words in a hashed run.
GRAM = 5
#: Neighbouring hashes of which the least is kept.
SPAN = 6
#: Words that a shared passage has at least; shorter items count as a whole.
WINDOW = GRAM + SPAN - 1
#: Bits of the filter that keeps hashes away which no item has.
FILTER_BITS = 1 << 24
#: Copies of the benchmark's hashes, each for a share of the documents, so that no passage is one task's work.
COPIES = 16

_CHARS = np.zeros(256, np.uint64)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _CHARS[_low:_high] = np.arange(_low, _high)
_CHARS[0x41:0x5B] = _CHARS[0x61:0x7B]  # A-Z count as a-z
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BACK = pow(_BASE, -1, 2**64)
#: Bytes hashed at a time.
_SLICE = 1 << 18


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_STEP)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found)


_UP, _DOWN = _powers(_BASE, _SLICE), _powers(_BACK, _SLICE)


class Words:
    """The words of a text: where they begin and end, and a hash of each.

    A word is a run of digits, letters and anything beyond ASCII.
    """

    def __init__(self, text: bytes) -> None:
        self.text = text
        chars = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(chars) + 2, np.int8)
        inside[1:-1] = _CHARS[chars] > 0
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):
            first = self.starts[at]
            to = max(int(np.searchsorted(self.ends, first + _SLICE, "right")), at + 1)
            n = int(self.ends[to - 1] - first)
            up, down = (_UP, _DOWN) if n <= _SLICE else (_powers(_BASE, n), _powers(_BACK, n))
            upto = np.zeros(n + 1, np.uint64)
            np.cumsum(_CHARS[chars[first : first + n]] * up[:n], out=upto[1:])
            starts, ends = self.starts[at:to] - first, self.ends[at:to] - first
            self.hashes[at:to] = _mixed((upto[ends] - upto[starts]) * down[starts])
            at = to

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words."""
        n = max(len(self) - size + 1, 0)
        found = np.full(n, size, np.uint64)
        for i in range(size):
            found = found * np.uint64(_BASE) + self.hashes[i : i + n]
        return _mixed(found)

    def winnowed(self) -> tuple[np.ndarray, np.ndarray]:
        """Kept hashes and their places: the least of each window, the last one of equals."""
        hashes = self.runs(GRAM)
        n = len(hashes) - SPAN + 1
        if n <= 0:
            return hashes[:0], np.zeros(0, np.int64)
        least, at = hashes[:n].copy(), np.zeros(n, np.int64)
        for i in range(1, SPAN):
            here = hashes[i : i + n]
            at[here <= least] = i
            np.minimum(least, here, out=least)
        places = np.unique(np.arange(n) + at)
        return hashes[places], places

    def between(self, first: int, end: int) -> list[str]:
        """Words ``first`` to ``end``, as far as there are any, in lower case."""
        first, end = max(first, 0), min(end, len(self))
        return [self.text[a:b].lower().decode(errors="replace") for a, b in zip(self.starts[first:end], self.ends[first:end], strict=True)]


def _seeds(words: Words, hashes: np.ndarray, places: np.ndarray) -> list[dict]:
    """Kept hashes with the words before them, nearest first, and from them on."""
    return [
        {"hash": h, "place": p, "before": words.between(p - SPAN + 1, p)[::-1], "after": words.between(p, p + WINDOW)}
        for h, p in zip(hashes.view(np.int64).tolist(), places.tolist(), strict=True)
    ]


_SEEDS = pa.list_(pa.struct({
    "hash": pa.int64(), "place": pa.int64(), "before": pa.list_(pa.string()), "after": pa.list_(pa.string())
}))
_SEEDS_SQL = "seeds array<struct<hash: long, place: long, before: array<string>, after: array<string>>>"


def _texts(batch: pa.RecordBatch) -> Iterator[Words]:
    return (Words(text.as_py() or b"") for text in batch.column("text"))


def item_seeds(items: DataFrame) -> DataFrame:
    """``(item, n_words, seed)``: the kept hashes of every item with words.

    An item shorter than ``WINDOW`` has one, the hash of all its words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, seeds = [], []
            for words in _texts(batch):
                short = len(words) < WINDOW
                found = (words.runs(len(words)), np.zeros(1, np.int64)) if short else words.winnowed()
                sizes.append(len(words))
                seeds.append(_seeds(words, *found) if len(words) else [])
            columns = [batch.column("item"), pa.array(sizes, pa.int64()), pa.array(seeds, _SEEDS)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "n_words", "seeds"])

    found = items.mapInArrow(find, f"item string, n_words long, {_SEEDS_SQL}")
    return stored(found.select("item", "n_words", F.explode("seeds").alias("seed")), "item-seeds")


def _filter(seeds: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit per remainder of the items' hashes, and the sizes of short items."""
    bits = seeds.select(F.expr(f"seed.hash & {FILTER_BITS - 1}L").alias("bit"))
    parts = bits.groupBy(F.expr("bit div 32").alias("part")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 32)))").alias("bits"))
    mask = np.zeros(FILTER_BITS // 32, np.uint32)
    found = parts.toPandas()  # at most FILTER_BITS / 32 rows
    mask[found.part.to_numpy(np.int64)] = found.bits.to_numpy(np.int64)
    short = seeds.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect()  # at most WINDOW numbers
    return mask, sorted(r.n_words for r in short)


def document_seeds(docs: DataFrame, mask: np.ndarray, short: list[int]) -> DataFrame:
    """``docs`` without the text, with ``n_words`` and the ``seeds`` that items may share."""
    kept = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(mask)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = shared.value
        for batch in batches:
            sizes, seeds = [], []
            for words in _texts(batch):
                found = []
                for hashes, places in (words.winnowed(), *((r := words.runs(n), np.arange(len(r))) for n in short)):
                    bit = hashes & np.uint64(FILTER_BITS - 1)
                    known = mask[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & np.uint32(1) > 0
                    found += _seeds(words, hashes[known], places[known])
                sizes.append(len(words))
                seeds.append(found)
            columns = [*(batch.column(c) for c in kept), pa.array(sizes, pa.int64()), pa.array(seeds, _SEEDS)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_words", "seeds"])

    kind = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(find, f"{kind}, n_words long, {_SEEDS_SQL}")


def _alike(a: Column, b: Column, most: int) -> Column:
    """How many words two lists have in common from their start on."""
    same = F.transform(F.sequence(F.lit(0), F.lit(most)), lambda i: F.coalesce(F.get(a, i) == F.get(b, i), F.lit(False)))
    return F.array_position(same, False) - 1


def _covered(passages: Column) -> Column:
    """How many words lie in sorted passages, which may overlap."""

    def add(seen: Column, one: Column) -> Column:
        new = F.greatest(one["end"] - F.greatest(one["first"], seen["upto"]), F.lit(0).cast("long"))
        return F.struct(F.greatest(one["end"], seen["upto"]).alias("upto"), (seen["n"] + new).alias("n"))

    zero = F.lit(0).cast("long")
    return F.aggregate(passages, F.struct(zero.alias("upto"), zero.alias("n")), add, lambda seen: seen["n"])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    ``n_hit`` counts a document's words inside passages of ``WINDOW`` words that
    an item has too; a shorter item counts as one passage. ``items`` lists the ids of
    those items as sorted strings, each once. Null texts have no words, items without an id are
    told apart from none, repeated rows get equal results, and an empty table of
    documents gives an empty result.
    """
    item = F.col("item_id").cast("string").alias("item")
    known = item_seeds(items.select(item, F.col("text").cast("binary").alias("text")))
    texts = docs.select(F.col("doc_id"), F.col("text").cast("binary").alias("text"))
    scanned = document_seeds(texts, *_filter(known)).withColumn("row", F.monotonically_increasing_id())
    scanned = stored(scanned, "document-seeds")

    asked = scanned.select("row", F.pmod(F.xxhash64("row"), F.lit(COPIES)).alias("copy"), F.inline("seeds"))
    offered = known.select(
        "item", "n_words", "seed.hash", F.col("seed.before").alias("item_before"), F.col("seed.after").alias("item_after"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))).alias("copy"),
    )
    met = asked.join(offered, ["hash", "copy"]).select(
        "row", "item", "n_words", "place", _alike(F.col("before"), F.col("item_before"), SPAN - 1).alias("left"),
        _alike(F.col("after"), F.col("item_after"), WINDOW).alias("right"),
    ).where(F.col("left") + F.col("right") >= F.least("n_words", F.lit(WINDOW)))
    passage = F.struct((F.col("place") - F.col("left")).alias("first"), (F.col("place") + F.col("right")).alias("end"))
    found = met.groupBy("row").agg(
        F.sort_array(F.collect_set(passage)).alias("passages"), F.sort_array(F.collect_set("item")).alias("items")
    )
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce(_covered(F.col("passages")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
