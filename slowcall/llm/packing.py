"""Best-fit packing of tokenized documents into sequences, planned on counts of lengths.

Only the number of pieces of each length decides how sequences fill up. The plan
gives each length ranges of ranks with their places, and each piece takes the
place of its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slowcall.llm.common import stored

#: Parts that the pieces of one length are ranked in.
PARTS = 256
#: Token ids that a task holds before it hands them on.
MOST_HELD = 500_000
#: How byte-level vocabularies split text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, with that byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, in which a token's id is its merge rank."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


#: Runs of white space that the split pattern, which backtracks, cannot take.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2000,}")


def token_ids(vocabulary: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any length and make.

    The pattern keeps a run of white space whole, but for its last character if
    more text follows. Long runs are taken out by that rule before it is applied.
    """
    parts, at = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [vocabulary.encode_to_numpy(text[at : run.start()], allowed_special="all"), vocabulary._encode_single_piece(text[run.start() : end])]
        at = end
    return np.concatenate([*parts, vocabulary.encode_to_numpy(text[at:], allowed_special="all")])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens and an end token, cut where too long.

    Later pieces hold ``capacity`` tokens and the first one what is left over. A
    null text is an empty one, so it has its end token. ``with_ids`` adds the token
    ids of each piece as an array ``ids``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = encoding(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                ids = np.append(token_ids(vocabulary, text or ""), end_id).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, i, a, b - a, crc32(ids[a:b]), *[ids[a:b].astype(np.int32)] * with_ids))
                held += len(ids) * with_ids
                if held > MOST_HELD:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    kind = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [column.split()[0] for column in kind.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(cut, kind)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for so many pieces of each length, longest first, each in the fullest sequence that has room.

    A row ``(length, first rank, end rank, first sequence, pieces each, offset)``
    puts that many pieces of consecutive ranks into each of consecutive sequences.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    groups: dict[int, list[tuple[int, int]]] = {}  # alike sequences by free room: the first and how many
    rooms: list[int] = []
    sequences = 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in groups:
                insort(rooms, room)
            groups.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            if (at := bisect_left(rooms, length)) < len(rooms):
                room = rooms[at]
                first, n = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-(end - rank) // (capacity // length))
                sequences += n
            each = room // length
            filled = min(n, (end - rank) // each)
            if filled:
                slots.append((length, rank, rank + filled * each, first, each, capacity - room))
                rank += filled * each
                leave(room - each * length, first, filled)
            if filled < n and rank < end:
                slots.append((length, rank, end, first + filled, each, capacity - room))
                leave(room - (end - rank) * length, first + filled, 1)
                rank, filled = end, filled + 1
            leave(room, first + filled, n - filled)
    return slots


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``; pieces of a sequence follow each other without gaps.

    The plan is made on the driver from at most ``capacity`` counts. Repeated
    rows get places of their own; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))), "pieces")
    parts = stored(pieces.groupBy("length", "part").count(), "lengths")
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    names = "length long, first_rank long, end_rank long, first long, each long, used long"
    slots = spark.createDataFrame(plan_slots(counts, capacity), names)
    before = F.sum("count").over(W.partitionBy("length").orderBy("part")) - F.col("count")
    parts = parts.select("length", "part", before.alias("before"))
    place = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = pieces.join(parts, ["length", "part"]).withColumn("rank", F.col("before") + place)
    # the plan has a few ranges for each of at most `capacity` lengths
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= first_rank AND rank < end_rank")
    return placed.select(
        *[c for c in pieces.columns if c != "part"],
        F.expr("first + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("used + (rank - first_rank) % each * length").alias("offset"),
    )
