"""Rearrange texts so that a model learns to fill in their middle.

A text is cut twice between lines. A Fenwick tree over blocks of the text holds
how many lines end and how many code points begin in each block, so a cut is
found by walking down the tree and looking at a single block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in a block.
BLOCK = 4096
#: What begins the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_NEWLINE = 10


class LineIndex:
    """Where the lines of a UTF-8 text end, in bytes and in code points.

    A line ends behind its newline; what follows the last newline is a line too.
    """

    def __init__(self, text: bytes, block: int = BLOCK) -> None:
        self.block, self.size = block, len(text)
        self.bytes = np.frombuffer(text, np.uint8)
        starts = np.arange(0, self.size, block)
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if self.size:
            counts[1:, 0] = np.add.reduceat(self.bytes == _NEWLINE, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self._begins(self.bytes), starts, dtype=np.int64)
        upto = counts.cumsum(axis=0)
        self.newlines, self.chars = upto[-1].tolist()
        self.lines = self.newlines + bool(self.size and text[-1] != _NEWLINE)
        nodes = np.arange(len(upto))
        # node i covers as many blocks up to the i-th as its lowest set bit says
        self.tree = (upto - upto[nodes - (nodes & -nodes)]).tolist()

    @staticmethod
    def _begins(part: np.ndarray) -> np.ndarray:
        """Which bytes begin a code point."""
        return (part & 0xC0) != 0x80

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``line``-th line; 0 is the start of the text."""
        if line <= 0:
            return 0, 0
        if line > self.newlines:
            return self.size, self.chars
        blocks, chars, left = 0, 0, line
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if blocks + step < len(self.tree) and self.tree[blocks + step][0] < left:
                blocks += step
                left -= self.tree[blocks][0]
                chars += self.tree[blocks][1]
        start = blocks * self.block
        part = self.bytes[start : start + self.block]
        here = int(np.flatnonzero(part == _NEWLINE)[left - 1]) + 1
        return start + here, chars + int(np.count_nonzero(self._begins(part[:here])))


def _check(marks: tuple[str, str, str]) -> None:
    """Marks must be told apart wherever texts meet them: no end of one may begin another."""
    ends = {m[i:] for m in marks for i in range(1, len(m))}
    starts = {m[:i] for m in marks for i in range(1, len(m) + 1)}
    inside = any(a in b for i, a in enumerate(marks) for j, b in enumerate(marks) if i != j)
    if not all(marks) or ends & starts or inside:
        raise ValueError(f"marks overlap: {marks}")


def fill_in_middle(
    docs: DataFrame, key: Column, *, rate: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS,
    into: str = "infill",
) -> DataFrame:
    """Add a struct ``into`` of ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The cuts and the form follow from a hash of ``key``, so reruns agree: ``rate``
    percent of texts are rearranged, ``suffix_first`` percent of those with the
    suffix before the prefix (``spm``), the rest with the prefix first (``psm``).
    Empty texts and those that hold a mark stay as they are (``plain``, counts of
    code points null). A null text is an empty one, and a null ``key`` an empty
    string. Repeated rows get equal results, an empty table an empty one.
    """
    _check(marks)
    p, s, m = (mark.encode() for mark in marks)

    def arranged(text: bytes, first: int, second: int, change: bool, spm: bool) -> tuple:
        index = LineIndex(text)
        if not text or not change or p in text or s in text or m in text:
            return index.lines, "plain", None, None, text
        cuts = sorted((first % (index.lines + 1), second % (index.lines + 1)))
        (a, a_chars), (b, b_chars) = map(index.end_of, cuts)
        prefix, suffix = p + text[:a], s + text[b:]
        output = b"".join((suffix, prefix, m, text[a:b]) if spm else (prefix, suffix, m, text[a:b]))
        return index.lines, "spm" if spm else "psm", a_chars, b_chars - a_chars, output

    def arrange(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        for columns in batches:
            found = pd.DataFrame([arranged(*row) for row in zip(*columns, strict=True)], columns=names)
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.coalesce(key.cast("string"), F.lit("")), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    kind = "n long, form string, prefix_chars long, middle_chars long, output binary"
    arrange_texts = F.pandas_udf(arrange, kind).asNondeterministic()  # so that it runs once for all fields
    text = F.coalesce("text", F.lit("")).cast("binary")
    found = docs.withColumn(into, arrange_texts(text, draws[0], draws[1], draws[2] % 100 < rate, draws[3] % 100 < suffix_first))
    return found.withColumn(into, F.col(into).withField("output", F.col(into)["output"].cast("string")))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, put together again from a rearranged one."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
