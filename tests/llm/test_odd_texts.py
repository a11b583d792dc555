"""Corpus operators on texts and ids of any make, against plain versions; all data is made up for the tests."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slowcall.llm import fingerprints, packing, pii
from slowcall.session import ship_package

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def plain_spans(text):
    """Strict spans by the patterns alone."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) < 256 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        doubled = [sum(divmod(2 * d, 10)) for d in digits[1::2]]
        if 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0:
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], ["email", "ip", "card", "phone"].index(s[2])))


def test_strict_spans_equal_the_patterns_on_random_texts():
    rng, seen = np.random.default_rng(2), set()
    for letters in ("a@.b-%", "0129.", "049 -", "+15 ()-.", "a1@.+ 5-"):
        for _ in range(4000):
            text = "".join(rng.choice(list(letters), int(rng.integers(1, 40))))
            want = plain_spans(text)
            assert pii.base_spans(text) == want, text
            seen |= {kind for *_, kind in want}
    assert seen == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize("text", ["7" * 10**6, "a" * 10**6 + " x@y.org", "a" * 10**6 + "@", "call 555-123-4567; " * 30_000, "1." * 300_000])
def test_personal_data_takes_seconds_in_any_text(text, model=pii.fit_spans()):
    start = time.process_time()
    base, spans = model.spans(text)
    assert set(base) <= set(spans) and time.process_time() - start < 60


def test_long_blank_runs_have_the_tokens_of_the_library():
    library, vocabulary = Tokenizer.from_file(VOCABULARY), packing.encoding(VOCABULARY)
    for blank in (" ", "\n", " \t", "\r\n", "　 ", "\x1c"):
        run = blank * 2500
        for text in (run, f"a{run}", f"{run}b", f"a{run}7{run[:-1]}<|endoftext|>{run}\né"):
            assert packing.token_ids(vocabulary, text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(packing.token_ids(vocabulary, "a" + " " * 2_000_000 + "b")) > 2


@pytest.mark.parametrize("block", [3, 7, 1000])
def test_the_next_document_is_found_whatever_the_ids(spark, block):
    ship_package(spark)
    rng = np.random.default_rng(block)
    hashed = [int(i) for i in rng.integers(-(2**63), 2**63 - 1, 40)] + [2**63 - 1, -(2**63)]
    for ids in (hashed, [*range(40), 2**62], [5], [None], [*range(9), None]):
        docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(3)
        found = {r.doc_id: r.next.text if r.next else None for r in fingerprints.with_next(docs, ["text"], block).collect()}
        order = sorted(ids, key=lambda i: (i is None, -(i or 0)))
        assert found == {a: str(b) for a, b in zip(order, [*order[1:], order[0]], strict=True)}
    few = spark.range(0).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    assert fingerprints.with_next(few, ["text"], block).count() == 0
