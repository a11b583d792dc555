"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary choices. A choice has a context tree of its own, over
the bytes before it; its prediction mixes the Krichevsky-Trofimov estimates of
all depths by how well each depth codes the training text.

The corpus is cut into blocks. A block sends out its distinct byte strings and
words with their counts; the trees are built over all of them, and each block
gets back the values of the strings it asked for. No task holds the model.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slowcall.llm.common import stored

#: Bytes of context; a context and the byte after it must fit into 63 bits beside a choice.
DEPTH = 4
#: Text that a block gathers before it closes, and that is counted at once, in bytes.
BLOCK_BYTES, CHUNK_BYTES = 18_000_000, 2_000_000

#: The bytes of a string that a block does not name when it asks: it gets all values of a beginning at once.
TAIL_BYTES = 2
_TAIL = np.dtype([("tail", "<u2"), ("value", "<f4")])

_BLOCK = (
    "block long, doc_ids array<long>, held array<boolean>, texts binary,"
    " grams array<long>, gram_counts array<long>, words array<binary>, word_counts array<long>"
)


def normalized(text: str | None) -> bytes:
    """Words with A-Z lower-cased, one space between them and a line end behind."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split()) + b"\n"


def grams(texts: list[bytes], depth: int) -> np.ndarray:
    """A number for each byte of the texts and the ``depth`` bytes before it; line ends stand before a text."""
    pad = b"\n" * depth
    data = np.frombuffer(b"".join([pad + t for t in texts]), np.uint8)
    found = np.zeros(len(data) - depth, np.int64)
    for i in range(depth + 1):
        found = found << 8 | data[i : len(found) + i]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    inside = np.ones(len(found), bool)  # strings that end in the line ends before a text are none of its bytes
    for i in range(depth):
        inside[(np.cumsum(sizes[:-1] + depth) - depth + i)] = False
    return found[inside]


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield texts[start:]


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _requests(doc_ids: list, held: list[bool], texts: list[bytes], depth: int, block: int) -> dict:
    """One block: its texts, and each distinct string and word in them with its count in training texts."""
    parts, words = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], Counter()
    for of in (False, True):
        mine = [t for t, h in zip(texts, held, strict=True) if h == of]
        for chunk in _chunks(mine):
            keys, n = np.unique(grams(chunk, depth), return_counts=True)
            parts.append((keys, n * (not of)))
            found = Counter(b"".join(chunk).split())
            words.update(found if not of else dict.fromkeys(found, 0))
        if mine:
            words[b""] += 0 if of else len(mine)  # the end of a text is a token too
    keys, counts = _merge(parts)
    return {
        "block": block, "doc_ids": doc_ids, "held": held, "texts": zstandard.compress(b"".join(texts), 1),
        "grams": keys, "gram_counts": counts, "words": list(words), "word_counts": list(words.values()),
    }


def _blocks(docs: DataFrame, held_out: Column, depth: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        ids, held, texts, size, n = [], [], [], 0, 0
        for batch in batches:
            for doc_id, out, text in zip(batch.doc_id, batch.held, batch.text, strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                held.append(bool(out))
                texts.append(normalized(text))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield pd.DataFrame([_requests(ids, held, texts, depth, first + n)])
                    ids, held, texts, size, n = [], [], [], 0, n + 1
        if ids:
            yield pd.DataFrame([_requests(ids, held, texts, depth, first + n)])

    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held"), "text")
    return stored(rows.mapInPandas(cut, _BLOCK), "blocks")  # so that a block keeps its texts and its name


def _log_gamma(x: str) -> str:
    """SQL for the logarithm of the gamma function, by Stirling's series after six steps up."""
    y = f"({x} + 6)"
    return (
        f"(({y} - 0.5D) * ln({y}) - {y} + {0.5 * math.log(2 * math.pi)}D + 1 / (12 * {y}) - 1 / (360 * pow({y}, 3))"
        f" - ln({x} * ({x} + 1) * ({x} + 2) * ({x} + 3) * ({x} + 4) * ({x} + 5)))"
    )


#: Log-probability of ``zeros`` and ``ones`` under the Krichevsky-Trofimov estimate, and its next prediction of a one.
_KT = f"{_log_gamma('(zeros + 0.5D)')} + {_log_gamma('(ones + 0.5D)')} - {math.log(math.pi)}D - {_log_gamma('(zeros + ones + 1D)')}"
_ONE = "(ones + 0.5D) / (zeros + ones + 1D)"


def _shorter(node: str, depth: int) -> str:
    """SQL for the node of the same choice with the last ``depth`` bytes of context only."""
    return f"(({node} >> 8 & {(1 << 8 * depth) - 1}L) << 8 | {node} & 255)"


def gram_scores(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(gram, value)``: log10 probability of a string's last byte after the bytes before it.

    ``counts`` has every string that is asked for, with its count ``n`` in the
    training text, which may be 0. A context that training never saw predicts
    like the longest part of it that it did see.
    """
    choices = counts.select("gram", "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i")).selectExpr(
        "gram", "n", "(gram >> 8) << 8 | shiftleft(1, i) | shiftright(gram & 255, 8 - i) AS node",
        "shiftright(gram & 255, 7 - i) & 1 AS bit",
    )
    level = choices.groupBy("node").agg(F.expr("sum(n * (1 - bit))").alias("zeros"), F.expr("sum(n * bit)").alias("ones"))
    levels = [stored(level.selectExpr("node", "zeros", "ones", f"{_KT} AS coded", "1D AS own"), "nodes")]
    for d in range(depth - 1, -1, -1):
        level = levels[-1].groupBy(F.expr(_shorter("node", d)).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("deeper")
        )
        level = level.withColumn("kt", F.expr(_KT))
        # half the weight is this depth's, the other half that of all deeper ones
        both = "greatest(kt, deeper) + ln(1 + exp(-abs(kt - deeper))) - ln(2D)"
        level = level.selectExpr("node", "zeros", "ones", f"{both} AS coded", "1 / (1 + exp(least(deeper - kt, 700D))) AS own")
        levels.append(stored(level, "nodes"))
    known = levels.pop().selectExpr("node AS above", f"own * {_ONE} AS mixed", "1 - own AS left", f"{_ONE} AS one")
    for d in range(1, depth + 1):
        level = levels.pop().withColumn("above", F.expr(_shorter("node", d - 1))).join(known, "above")
        level = level.selectExpr(
            "node", "mixed", "left", f"if(zeros + ones > 0, {_ONE}, one) AS one", "if(zeros + ones > 0, own, 1D) AS own"
        )
        known = level.selectExpr("node AS above", "mixed + left * own * one AS mixed", "left * (1 - own) AS left", "one")
    sure = known.selectExpr("above AS node", "mixed")
    value = F.sum(F.expr("log10(if(bit = 1, mixed, 1 - mixed))"))
    return choices.select("gram", "node", "bit").join(sure, "node").groupBy("gram").agg(value.alias("value"))


def _packed(scored: DataFrame) -> DataFrame:
    """``(start, tails)``: the values of all strings with one beginning, in a row or a few."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                gram = batch.gram.to_numpy()
                tails = np.empty(len(gram), _TAIL)
                tails["tail"], tails["value"] = gram & (1 << 8 * TAIL_BYTES) - 1, batch.value
                starts = gram >> 8 * TAIL_BYTES
                first = np.flatnonzero(np.append(True, starts[1:] != starts[:-1]))
                yield pd.DataFrame({"start": starts[first], "tails": [t.tobytes() for t in np.split(tails, first[1:])]})

    # a beginning has at most 256 ** TAIL_BYTES strings
    dealt = scored.repartition(F.shiftright("gram", 8 * TAIL_BYTES)).sortWithinPartitions("gram")
    return dealt.mapInPandas(pack, "start long, tails binary")


def _score(blocks: pd.DataFrame, answers: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Scores of the texts of one block from the values it asked for.

    ``known_words`` of the block's first text counts the training words that this
    block is the first to have.
    """
    row = blocks.iloc[0]
    texts = [t + b"\n" for t in zstandard.decompress(row.texts).split(b"\n")[:-1]]
    strings, told = answers[answers.word.isna()], answers[answers.word.notna()]
    tails = np.frombuffer(b"".join(strings.tails), _TAIL)
    sizes = strings.tails.map(len).to_numpy() // _TAIL.itemsize
    keys = np.repeat(strings.start.to_numpy(np.int64), sizes) << 8 * TAIL_BYTES | tails["tail"]
    order = np.argsort(keys)
    keys, values = keys[order], tails["value"][order].astype(float)
    score = []
    for chunk in _chunks(texts):
        each = values[np.searchsorted(keys, grams(chunk, depth))]
        sizes = np.fromiter(map(len, chunk), np.int64, len(chunk))
        score.append(np.add.reduceat(each, np.cumsum(sizes) - sizes))

    count: Counter = Counter()
    for text, held in zip(texts, row.held, strict=True):
        if not held:
            count.update([*text.split(), b""])
    told_words = [bytes(w) for w in told.word]
    known_words = len(count) - sum(w in count for w in told_words) + int(told["first"].sum())
    dict.update(count, zip(told_words, told.n.astype(int), strict=True))
    rows = []
    for text in texts:
        words = [*text.split(), b""]
        c = np.fromiter(map(count.__getitem__, words), np.int64, len(words))
        rows.append((len(c), int(np.count_nonzero(c)), float(np.log10(c + 0.1).sum())))
    result = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base"])
    known = np.where(np.arange(len(rows)) == 0, known_words, 0)
    return result.assign(doc_id=pd.array(row.doc_ids, "Int64"), held_out=row.held, known_words=known, score=np.concatenate(score))


def score_texts(docs: DataFrame, held_out: Column, depth: int = DEPTH) -> DataFrame:
    """Score every text with a model of those for which ``held_out`` is false (or null).

    Texts count as lower-cased words with single spaces; a null one is empty and
    consists of its end. ``score`` is the byte model's log10 probability,
    ``base_score`` that of single words by their smoothed counts, ``n_known`` the
    tokens that training saw. Dividing ``score`` by a text's bytes gives its code
    length per byte.
    """
    blocks = _blocks(docs, held_out, depth)
    counts = blocks.select(F.explode(F.arrays_zip("grams", "gram_counts")).alias("x")).groupBy("x.grams")
    counts = stored(counts.agg(F.sum("x.gram_counts").alias("n")).withColumnRenamed("grams", "gram"), "grams")
    start = f"array_distinct(transform(grams, gram -> shiftright(gram, {8 * TAIL_BYTES})))"
    asked = blocks.select("block", F.explode(F.expr(start)).alias("start"))
    of_grams = asked.join(_packed(gram_scores(counts, depth)), "start").selectExpr(
        "block AS of", "start", "tails", "CAST(NULL AS BINARY) AS word", "CAST(NULL AS LONG) AS n", "false AS first"
    )

    words = blocks.select("block", F.explode(F.arrays_zip("words", "word_counts")).alias("x"))
    everywhere = W.partitionBy("word")
    words = words.selectExpr("block", "x.words AS word", "x.word_counts AS own").withColumns(
        {"n": F.sum("own").over(everywhere), "least": F.min(F.expr("if(own > 0, block, null)")).over(everywhere)}
    )
    # a block knows the counts of words that no other block trains on
    of_words = words.where("n <> own").selectExpr(
        "block AS of", "CAST(NULL AS LONG) AS start", "CAST(NULL AS BINARY) AS tails", "word", "n",
        "coalesce(least = block, false) AS first",
    )
    texts = blocks.select("block", "doc_ids", "held", "texts")
    found = texts.groupBy("block").cogroup(of_grams.unionByName(of_words).groupBy("of")).applyInPandas(
        lambda b, a: _score(b, a, depth),
        "doc_id long, held_out boolean, n_tokens long, n_known long, known_words long, base double, score double",
    )
    found = stored(found, "scores")
    distinct = found.agg(F.coalesce(F.sum("known_words"), F.lit(0))).first()[0]
    total = found.where("NOT held_out").agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    spread = math.log10(total + 0.1 * (distinct + 1))
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * spread).alias("base_score"), "score",
    )
