"""Document fingerprints by order MinHash, in DataFrame functions only.

Repeated word k-mers are told apart by numbering their occurrences. Hashes deal
them out to slots; the two least of each slot, in the order they have in the
text, are hashed together. Moving text around thus changes a fingerprint, as it
changes the edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: An edit of a third of a text leaves about a fourth of the slots as they are; with 64, some practically always stay.
SLOTS = 64
#: Documents in a block of neighbours, about.
BLOCK = 10_000
#: Bound on the number of blocks, whose first documents are broadcast.
MOST_BLOCKS = 4096


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def order_minhash(text: Column, k: int = 2, slots: int = SLOTS) -> Column:
    """Array of ``slots`` hashes, null where a slot got no k-mer.

    Texts of fewer words than ``k`` have one k-mer of all their words. Null and
    empty texts have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def kmers(ws: Column) -> Column:
        last = F.greatest(F.size(ws) - k, F.lit(0))
        one = F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.struct(F.xxhash64(*[F.get(ws, i + j) for j in range(k)]).alias("g"), i.alias("at")),
        )
        return F.when(F.size(ws) > 0, F.sort_array(one)).otherwise(F.slice(one, 1, 0))

    def starts(found: Column, part: str) -> Column:
        """Where runs of an equal ``part`` begin in a sorted array."""
        begins = F.transform(found, lambda x, i: F.when((i > 0) & (F.get(found, i - 1)[part] == x[part]), -1).otherwise(i))
        return F.filter(begins, lambda i: i >= 0)

    def numbered(found: Column) -> Column:
        """Each k-mer with a hash of itself and the number of its occurrence, dealt to a slot and sorted."""

        def runs(begins: Column) -> Column:
            def run(start: Column, n: Column) -> Column:
                end = F.coalesce(F.get(begins, n + 1), F.size(found))
                # a slice would copy the whole array for each k-mer
                return F.transform(F.sequence(start, end - 1), lambda i: _dealt(F.get(found, i), i - start, slots))

            return F.sort_array(F.flatten(F.transform(begins, run)))

        return _let(starts(found, "g"), runs)

    def sketch(dealt: Column) -> Column:
        def least(first: Column) -> Column:
            a, b = F.get(dealt, first), F.get(dealt, first + 1)
            both = F.when(a["at"] < b["at"], F.xxhash64(a["g"], b["g"])).otherwise(F.xxhash64(b["g"], a["g"]))
            return F.when(a["slot"] == b["slot"], both).otherwise(F.xxhash64(a["g"]))

        def filled(begins: Column) -> Column:
            def slot(at: Column) -> Column:
                return F.coalesce(F.get(dealt, at)["slot"], F.lit(-1))

            def empty(after: Column, before: Column) -> Column:
                return F.array_repeat(F.lit(None).cast("long"), before - after - 1)

            def place(first: Column, n: Column) -> Column:
                return F.concat(empty(slot(F.get(begins, n - 1)), slot(first)), F.array(least(first)))

            return F.concat(F.flatten(F.transform(begins, place)), empty(slot(F.size(dealt) - 1), F.lit(slots)))

        return _let(starts(dealt, "slot"), filled)

    return _let(words, lambda ws: _let(kmers(ws), lambda found: _let(numbered(found), sketch)))


def _dealt(kmer: Column, occurrence: Column, slots: int) -> Column:
    hashed = F.xxhash64(kmer["g"], occurrence)
    return F.struct(
        F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"), hashed.alias("h"), kmer["at"].alias("at"), kmer["g"].alias("g")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among slots that either fingerprint fills; 1 for equal ones."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    filled = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(filled == 0, 1.0).otherwise(same / filled)


def written(fingerprint: Column) -> Column:
    """Eight hex digits for each slot, dashes where it is empty."""
    digits = F.transform(fingerprint, lambda h: F.coalesce(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8)), F.lit("--------")))
    return F.lower(F.array_join(digits, ""))


def _place(value: Column, borders: list[int]) -> Column:
    """How many sorted ``borders`` are at most ``value``, by binary search; 0 for null."""
    all_borders, step = F.array(*map(F.lit, borders)).cast("array<long>"), 1 << len(borders).bit_length()
    steps = F.array(*[F.lit(step >> i) for i in range(1, step.bit_length())])

    def move(at: Column, by: Column) -> Column:
        return F.when(F.get(all_borders, at + by - 1) <= value, at + by).otherwise(at)

    return F.aggregate(steps, F.lit(0), move)


def with_next(docs: DataFrame, columns: list[str], block: int = BLOCK) -> DataFrame:
    """Add a struct ``next`` of the given columns of the document that follows in descending ``doc_id``.

    After the last comes the first. Documents without an id come last. Blocks of
    about ``block`` documents with neighbouring ids, whatever gaps those have, are
    sorted on their own; the first document of a block is also sent to the block
    before.
    """
    blocks = min(docs.count() // block + 1, MOST_BLOCKS)
    shares = [i / blocks for i in range(1, blocks)]
    borders = docs.agg(F.percentile_approx("doc_id", shares, 10 * MOST_BLOCKS)).first()[0] if shares else None
    own_block = _place(F.col("doc_id"), sorted(set(borders or [])))
    firsts = docs.groupBy(own_block.alias("from")).agg(F.max("doc_id").alias("first"))
    around = W.orderBy(F.desc("from"))  # at most MOST_BLOCKS rows
    firsts = firsts.withColumn("to", F.coalesce(F.lag("from").over(around), F.min("from").over(W.partitionBy())))
    own = F.struct(own_block.alias("block"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("to").alias("block"), F.lit(True).alias("guest"))
    placed = docs.join(F.broadcast(firsts.select("first", "to")), F.col("doc_id").eqNullSafe(F.col("first")), "left")
    placed = placed.select(*docs.columns, F.explode(F.when(F.col("to").isNull(), F.array(own)).otherwise(F.array(own, guest))).alias("in"))
    order = W.partitionBy("in.block").orderBy("in.guest", F.desc_nulls_last("doc_id"), F.xxhash64(*columns))
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT in.guest").drop("in")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, with their likeness to each other and to the next text's.

    The edit replaces the last third of a text's code points by the first as many
    of the next document (descending ``doc_id``). A null text is an empty one.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("print", order_minhash(F.col("text"))), ["text", "print"])
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 3)), left(next.text, int(n_chars div 3)))")
    rows = rows.select("doc_id", "n_chars", "print", F.col("next.print").alias("next_print"), edited.alias("edited"))
    rows = rows.withColumn("edited_print", order_minhash(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written(F.col("print")).alias("fingerprint"),
        written(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
