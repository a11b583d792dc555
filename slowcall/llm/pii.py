"""Find and redact personal data: generators propose spans, boosted trees select them.

Spans that meet a strict format (see ``base_spans``) are always personal data.
Looser generators propose more, such as phone numbers without a country code or
secrets; trees trained on format and context decide on those.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from slowcall.llm.boosting import BoostedTrees, cutoff_for_precision

Span = tuple[int, int, str]

#: An address is a run of these letters, an @ and a domain.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
#: Only where a run of digits begins, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Order of kinds at one start.
KINDS = ("email", "ip", "card", "phone", "id", "secret")

#: Loose formats; what they find is only a candidate.
GENERATORS = (
    ("email", re.compile(r"[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-zA-Z]{2,24}){1,4}")),
    ("phone", re.compile(r"\(?\b[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}\b")),
    ("card", re.compile(r"\b[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}\b")),
    ("id", re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b|\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")),
    ("secret", re.compile(r"\b[A-Za-z0-9_/+=-]{20,}")),
)
#: What tells that a text may hold a candidate of any generator.
_HINT = re.compile(r"[0-9]{3}|@|[(\[]at[)\]]|[A-Za-z0-9_/+=-]{20}")

#: Words shortly before a span that speak for a kind, or for none.
CONTEXT = (
    r"phone|tel|call|mobile|fax|dial",
    r"card|visa|credit|payment|account",
    r"ssn|social|iban|passport|tax id|identity",
    r"token|key|secret|password|passwd|credential|bearer",
    r"mail|contact|write to|reach",
    r"order|invoice|version|page|item|total|isbn|build|commit|sha|checksum|serial|part|http|www",
)
_CONTEXT = [re.compile(rf"\b(?:{words})", re.I) for words in CONTEXT]


def luhn(digits: str) -> bool:
    """Whether the last digit of a number is its right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """The leftmost addresses that don't overlap, found from each @ so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Spans of strict format by start, then kind: leftmost matches of each kind that don't overlap.

    A match that fails its check (parts of an address over 255, a card number
    without a right check digit or of other than 14 to 19 digits, a phone number
    of other than 10 to 15) is dropped, and the search goes on behind it.
    """
    found = []
    if "@" in text:
        found += emails(text)
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[Span]:
    """Spans of loose format, which may overlap."""
    if not _HINT.search(text):
        return []
    return [(*m.span(), kind) for kind, form in GENERATORS for m in form.finditer(text)]


def _apart(text: str, candidate: Span, strict: Span) -> bool:
    """Whether a candidate is free of a strict span, or a secret in which that is a run of digits between letters."""
    (start, end, kind), (s, e, _) = candidate, strict
    if e <= start or end <= s:
        return True
    return kind == "secret" and start <= s and e <= end and (text[max(s - 1, start) : s].isalpha() or text[e : min(e + 1, end)].isalpha())


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    start, end, kind = span
    found, before = text[start:end], text[max(start - 40, 0) : start]
    digits = re.sub(r"\D", "", found)
    _, counts = np.unique(list(found), return_counts=True)
    share = counts / counts.sum()
    groups = re.findall(r"\d+", found)
    return [
        KINDS.index(kind), end - start, len(digits) / len(found), len(groups), len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0, float(-(share * np.log2(share)).sum()), luhn(digits) if digits else 0,
        sum(map(str.isupper, found)) / len(found), sum(map(str.islower, found)) / len(found),
        len(re.findall(r"[a-zA-Z]\d|\d[a-zA-Z]", found)) / len(found), found.count("-") + found.count(" "),
        found[0] == "(", bool(re.search(r"[@]|at[)\]]", found)), before[-1:].isalnum() or before[-1:] in "-./",
        text[end : end + 1].isalnum() or text[end : end + 1] in "-/", before[-1:] in "\"'=:",
        *[len(before) - m[-1] if (m := [x.start() for x in form.finditer(before)]) else 99 for form in _CONTEXT],
    ]


def _example(rng: np.random.Generator) -> tuple[str, int]:
    """A made-up text with one candidate, and whether that is personal data."""

    def some(letters: str, n: int) -> str:
        return "".join(rng.choice(list(letters), n))

    def pick(*options: str) -> str:
        return str(rng.choice(options))

    d, word = "0123456789", some("abcdefghijklmnoprstu", int(rng.integers(2, 9)))
    number = f"{some(d, 3)}{pick('-', ' ', '.')}{some(d, 3)}{pick('-', ' ', '.')}{some(d, 4)}"
    hexes, mixed = "0123456789abcdef", "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    private = [
        lambda: pick("call ", "phone: ", "Tel. ", "mobile ", word + " ") + pick(number, f"({some(d, 3)}) {some(d, 3)}-{some(d, 4)}"),
        lambda: pick("SSN ", "social security ", word + " ") + f"{some(d, 3)}-{some(d, 2)}-{some(d, 4)}",
        lambda: pick("IBAN ", "account ", word + " ") + pick("DE", "FR", "GB", "ES") + some(d, 18),
        lambda: pick("token", "api_key", "secret", "password") + pick(' = "', ": ", "=") + pick(some(hexes, 40), some(mixed, 32)),
        # longer than any checksum, so private without a telling word too
        lambda: pick("token", "api_key", "secret", word) + pick(' = "', ": ", "=", " ") + some(pick(hexes, mixed), int(rng.integers(130, 1500))),
        lambda: pick("mail ", "contact ", word + " ") + f"{word}{pick(' (at) ', ' [at] ', '(at)')}mail{pick('.', ' (dot) ')}com",
        lambda: pick("card ", "credit card ", "visa ") + " ".join(some(d, 4) for _ in range(4)),
    ]
    harmless = [
        lambda: pick("order ", "item ", "part ", "serial ") + number,
        lambda: pick("order ", "invoice ", "isbn ", word + " ") + some(d, int(rng.integers(13, 20))),
        lambda: word * 8 if len(word) > 2 else word * 15,
        lambda: pick("commit ", "sha1 ", "checksum ", word + " ") + some(hexes, 40),
        lambda: "http://www.example.com/" + "-".join([word] * 5) + some(d, 4),
        lambda: pick("=", "-", "_") * int(rng.integers(20, 60)),
        lambda: pick("page ", "total ", word + " ") + f"{some(d, 2)} {some(d, 3)} {some(d, 3)}",
        lambda: "-".join(some("abcdefghilmnoprstu", 5) for _ in range(6)),
        lambda: "-".join(some("abcdefghilmnoprstu", 5) for _ in range(int(rng.integers(20, 200)))),
        lambda: pick("=", "-", "_", word, word + "-", some("ACGT", 20)) * int(rng.integers(60, 300)),
    ]
    label = int(rng.random() < 0.5)
    options = private if label else harmless
    return f"{word} {word[::-1]}, {options[rng.integers(len(options))]()}{pick('.', ' ', ', ')}{word}", label


class Apart:
    """Spans that don't overlap each other, in order."""

    def __init__(self, spans: list[Span] = ()) -> None:
        self.spans = sorted(spans)

    def add(self, span: Span) -> None:
        insort(self.spans, span)

    def meeting(self, start: int, end: int) -> Iterator[Span]:
        """Those that overlap ``start`` to ``end``."""
        i = bisect_right(self.spans, start, key=lambda s: s[0])
        if i and self.spans[i - 1][1] > start:
            yield self.spans[i - 1]
        while i < len(self.spans) and self.spans[i][0] < end:
            yield self.spans[i]
            i += 1


@dataclass
class SpanModel:
    """Trees over candidate features, and the least probability at which a candidate is redacted."""

    trees: BoostedTrees
    cutoff: float

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Base spans, and all spans: a selected candidate joins if it overlaps none that is surer.

        Digits within a long key can pass for a card number; the whole key joins beside them.
        """
        base = base_spans(text)
        taken = list(base)
        strict = [Apart([b for b in base if b[2] == kind]) for kind in KINDS]
        proposed = [c for c in candidates(text) if all(_apart(text, c, b) for of in strict for b in of.meeting(c[0], c[1]))]
        if proposed:
            sure = self.trees.probability(np.array([features(text, c) for c in proposed], float))
            chosen = Apart()
            for i in np.argsort(-sure, kind="stable"):
                if sure[i] >= self.cutoff and not any(chosen.meeting(*proposed[i][:2])):
                    chosen.add(proposed[i])
            taken += chosen.spans
        return base, sorted(taken, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def fit_spans(examples: int = 4000, precision: float = 0.995, seed: int = 7) -> SpanModel:
    """Train on made-up examples; a fourth of them, held out, sets the cutoff for ``precision``."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for text, label in (_example(rng) for _ in range(examples)):
        for span in candidates(text):
            rows.append(features(text, span))
            labels.append(label)
    x, y = np.array(rows, float), np.array(labels)
    train = np.arange(len(y)) % 4 > 0
    trees = BoostedTrees().fit(x[train], y[train])
    return SpanModel(trees, max(cutoff_for_precision(trees.probability(x[~train]), y[~train], precision), 0.5))


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(text: Column, model: SpanModel) -> Column:
    """Struct of ``base`` and ``spans``, both as ``kind:start:end`` joined by commas in text order.

    Offsets count code points. Null and empty texts have no spans.
    """

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.spans(t or "") for t in texts]
            yield pd.DataFrame({"base": [written(b) for b, _ in found], "spans": [written(s) for _, s in found]})

    return F.pandas_udf(find, "base string, spans string").asNondeterministic()(text)


def redact(text: Column, model: SpanModel) -> Column:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; null stays null."""

    def replaced(text: str) -> str:
        parts, at = [], 0
        for start, end, kind in model.spans(text)[1]:
            if start >= at:
                parts += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: None if t is None else replaced(t))

    return F.pandas_udf(cleaned, "string")(text)
