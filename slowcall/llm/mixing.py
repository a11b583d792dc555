"""Mix sources to target weights, cutting each at its exact budget of words.

Documents of a source are taken in the order of a hash of their ids. Word sums
over ranges of that hash tell in which range the budget ends; only documents of
that range are sorted and summed up one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slowcall.llm.common import stored, word_count

#: Ranges of the hash that word sums are kept for, as a power of two.
RANGE_BITS = 12


def _key() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 1)


def targets(sizes: dict[str | None, int], weight: Callable[[int], float], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get ``share`` times all words by
    ``weight(position)``. None gets over ``most`` times its size; what it leaves
    goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: weight(i) for i, s in enumerate(order)}
    found: dict[str | None, float] = {}
    left, total = share * sum(sizes.values()), sum(weights.values())
    while len(found) < len(order):
        full = [s for s in order if s not in found and left * weights[s] / total > most * sizes[s]]
        if not full:
            return found | {s: left * weights[s] / total for s in order if s not in found}
        for s in full:
            found[s] = most * sizes[s]
        left = share * sum(sizes.values()) - sum(found.values())
        total = sum(weights[s] for s in order if s not in found)
    return found


def plan_cuts(sized: DataFrame, weight: Callable[[int], float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row a source: its size and target, whole passes over it, and where the last, partial pass ends.

    ``sized`` holds ``doc_id``, ``source`` and ``size`` in words. The result is as
    small as the list of sources and may be broadcast.
    """
    spark = sized.sparkSession
    ranges = sized.withColumn("range", F.shiftright(_key(), 63 - RANGE_BITS)).groupBy("source", "range")
    ranges = stored(ranges.agg(F.sum("size").alias("words")), "ranges")
    totals = {r.source: r.words for r in ranges.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    plan = []
    for source, target in targets(totals, weight, share, most).items():
        passes = int(target // totals[source]) if totals[source] else 0
        plan.append((source, totals[source], float(target), passes, int(target) - passes * totals[source]))
    kind = "source string, source_size long, target double, passes long, rest long"
    plan = spark.createDataFrame(plan, kind)

    before = F.sum("words").over(W.partitionBy("source").orderBy("range")) - F.col("words")
    ends = ranges.withColumn("before", before).join(
        F.broadcast(plan.select(F.col("source").alias("of"), "rest")), F.expr("source <=> of")
    )
    ends = ends.where("before < rest AND rest <= before + words").select("of", "range", (F.col("rest") - F.col("before")).alias("rest"))
    last = sized.withColumn("key", _key()).join(
        F.broadcast(ends), F.expr(f"source <=> of AND shiftright(key, {63 - RANGE_BITS}) = range")
    )
    # rows that repeat an id share one place in the order
    last = last.groupBy("source", "key", "doc_id", "rest").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(W.partitionBy("source").orderBy("key", "doc_id")) - F.col("words")
    cut = last.withColumn("before", before).where("before < rest AND rest <= before + words")
    cut = cut.select(
        F.col("source").alias("of"), F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"),
        F.col("words").alias("cut_words"), (F.col("rest") - F.col("before")).alias("cut_taken"),
    )
    rows = plan.join(F.broadcast(cut), F.expr("source <=> of"), "left").drop("of", "rest").collect()
    return spark.createDataFrame(
        rows, "source string, source_size long, target double, passes long, cut_key long, cut_id long, cut_words long, cut_taken long"
    )


def with_taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``passes`` and ``taken``, the words the mix takes of each row, to ``sized``."""
    cuts = cuts.select([F.col(c).alias(f"{c}_") for c in cuts.columns])
    key = _key()
    earlier = (key < F.col("cut_key_")) | ((key == F.col("cut_key_")) & (F.col("doc_id") < F.col("cut_id_")))
    ends = (key == F.col("cut_key_")) & F.col("doc_id").eqNullSafe(F.col("cut_id_"))
    part = F.when(ends, F.expr("size * cut_taken_ div cut_words_")).when(earlier, F.col("size")).otherwise(0)
    joined = sized.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("source_")))
    return joined.select(
        *[sized[c] for c in sized.columns], F.col("source_size_").alias("source_size"), F.col("target_").alias("target"),
        F.col("passes_").alias("passes"), (F.col("passes_") * F.col("size") + part).cast("long").alias("taken"),
    )


def mix_sources(docs: DataFrame, weight: Callable[[int], float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take of every document: ``doc_id, source, size, source_size, target, passes, taken``.

    A null text has no words and takes none. Rows without a source form one of
    their own, the last in order. Where rows repeat an id and the budget ends
    among them, each gives its share. An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return with_taken(sized, plan_cuts(sized, weight, share, most))


def mixed_documents(docs: DataFrame, weight: Callable[[int], float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each pass over a document.

    The one document of a source at which its budget ends is cut after the last
    word that fits. Documents without words are in as many passes as their source has whole ones.
    """
    columns = docs.columns
    sized = docs.select(F.struct(*columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    cuts = plan_cuts(stored(sized.select("doc_id", "source", "size"), "sizes"), weight, share, most)
    copies = F.expr(
        "concat(array_repeat(size, int(passes)), filter(array(taken - passes * size), w -> w > 0))"
    )
    taken = with_taken(sized, cuts).select("row", "size", F.explode(copies).alias("words"))
    begun = F.expr(r"array_join(slice(regexp_extract_all(row.text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0), 1, int(words)), '')")
    text = F.when(F.col("words") < F.col("size"), begun).otherwise(F.col("row.text"))
    taken = taken.withColumn("text_", text)
    changed = {"text": F.col("text_")} | ({"n_chars": F.when(F.col("words") < F.col("size"), F.length("text_")).otherwise(F.col("row.n_chars"))} if "n_chars" in columns else {})
    return taken.select([changed.get(c, F.col("row")[c]).alias(c) for c in columns])
