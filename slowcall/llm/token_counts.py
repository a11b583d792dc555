"""Token counts by merging the symbols of many words at once in flat arrays.

Counts equal those of the tokenizer file's own library. Each round applies the
lowest-ranked merge of every word at all its places; a merge can only make pairs
of higher rank, so rounds do what merging one pair at a time does.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowcall.llm.packing import byte_letters

#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_ODD = regex.compile(r"[\x1c-\x1f]")


class WordTokens:
    """Counts tokens of a lower-casing BPE vocabulary with word ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self.inner = np.array([vocab[letters[b]] for b in range(256)])
        self.last = np.array([vocab[letters[b] + end] for b in range(256)])
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]])
        self.width = len(vocab)
        keys = pairs[:, 0] * self.width + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]
        self.known: dict[str, int] = {}

    def surviving(self, parts: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty part once no merge applies."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        data = np.frombuffer(b"".join(parts), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(parts)), sizes)
        symbols[np.cumsum(sizes) - 1] = self.last[data[np.cumsum(sizes) - 1]]
        left, none = sizes.copy(), len(self.keys)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(np.append(rank, none), starts)
            sizes = np.diff(np.append(starts, len(owner)))
            hit = (rank == np.repeat(lowest, sizes)[:-1]) & (rank < none)
            # of touching places, as in "aaa", every other one from the left merges
            runs = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
            if not len(runs):
                break
            places = np.flatnonzero(hit)
            begun = runs[np.searchsorted(runs, places, "right") - 1]
            places = places[(places - begun) % 2 == 0]
            symbols[places] = self.merged[at[places]]
            np.subtract.at(left, owner[places], 1)
            keep = np.repeat(lowest < none, sizes)  # words without a merge are done
            keep[places + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left

    def learn(self, words: list[str]) -> None:
        """Count and remember the tokens of distinct words without white space."""
        parts, owner = [], []
        for i, word in enumerate(words):
            plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            found = self.split.findall(plain)
            parts += found
            owner += [i] * len(found)
        counts = self.surviving([p.encode() for p in parts]) if parts else np.zeros(0)
        self.known.update(zip(words, np.bincount(owner, counts, len(words)).astype(int).tolist(), strict=True))

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings inside count as one each."""
        known, found = self.known, []
        for at in range(0, len(texts), 500):
            rows = []
            for text in texts[at : at + 500]:
                special = 0
                if "<|" in text:
                    special = len(self.special.findall(text))
                    text = self.special.sub(" ", text)
                rows.append(([w for w in _SPACE.split(text) if w] if _ODD.search(text) else text.split(), special))
            new = {w for words, _ in rows for w in words if w not in known}
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = {w for words, _ in rows for w in words}
            self.learn(list(new))
            found += [sum(map(known.__getitem__, words)) + special for words, special in rows]
        return found


@cache
def word_tokens(path: str) -> WordTokens:
    """One counter for each tokenizer file in a worker process."""
    return WordTokens(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to ``docs``, replacing columns of these names.

    A null text counts as an empty one, with no bytes and no tokens.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(word_tokens(tokenizer).counts(texts.fillna("").tolist()), dtype="int64")

    found = docs.withColumn("n_tokens", F.pandas_udf(count, "long")("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.withColumns({"n_bytes": size, "over_limit": F.col("n_tokens") > limit})
