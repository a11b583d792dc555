"""Judge URLs: host and path rules first, then boosted trees on lexical features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowcall.llm.boosting import BoostedTrees, cutoff_for_precision

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (a host and the start of a path, such as ``example.com/en/``) that fits, else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        of, _, start = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _suffix(url: str) -> str:
    return ".".join(re.sub(r"[/?#].*", "", url.partition("://")[2], flags=re.S).lower().split(".")[-2:])


def lexical(url: str) -> list[float]:
    """Length, depth, shares of characters, entropy, parameters and host shape of a URL."""
    rest = url.partition("://")[2]
    name = re.split("[/?#]", rest, maxsplit=1)[0]
    page, _, query = rest[len(name) :].partition("?")
    counts = np.array(list(Counter(url).values()), float) / max(len(url), 1)
    return [
        len(url), len(name), page.count("/"), sum(map(str.isdigit, url)) / max(len(url), 1),
        sum(map(str.isdigit, name)), -float((counts * np.log2(counts)).sum()), query.count("=") , len(query),
        name.count("."), name.count("-"), max(map(len, name.split("."))), "%" in url, url.startswith("https"), "@" in name,
    ]


@dataclass
class UrlModel:
    """Trees, the smoothed share of blocked URLs for each host suffix, and the least probability that blocks."""

    trees: BoostedTrees
    suffixes: dict[str, float]
    prior: float
    cutoff: float

    def rows(self, urls: list[str]) -> np.ndarray:
        return np.array([[*lexical(u), self.suffixes.get(_suffix(u), self.prior)] for u in urls], float)

    def blocks(self, urls: list[str]) -> np.ndarray:
        return self.trees.probability(self.rows(urls)) >= self.cutoff if urls else np.zeros(0, bool)


def fit_urls(labelled: DataFrame, sample_urls: int = 20_000, precision: float = 0.98) -> UrlModel:
    """Train on at most ``sample_urls`` distinct URLs, those with the smallest hashes.

    ``labelled`` has ``url`` and boolean ``blocked``; rows with a null are left
    out. Suffix shares come from one third of the sample, the trees from another,
    and the cutoff for ``precision`` from the last.
    """
    known = labelled.where("url is not null and blocked is not null").groupBy("url").agg(F.max("blocked").alias("blocked"))
    rows = known.orderBy(F.xxhash64("url"), "url").limit(sample_urls).toPandas()
    urls, y, part = rows.url.tolist(), rows.blocked.to_numpy(int), np.arange(len(rows)) % 3
    prior = float((y.sum() + 0.5) / (len(y) + 1))
    seen: dict[str, list[int]] = {}
    for url, label in zip(urls[::3], y[::3], strict=True):
        seen.setdefault(_suffix(url), []).append(label)
    model = UrlModel(BoostedTrees(), {s: (sum(v) + 5 * prior) / (len(v) + 5) for s, v in seen.items()}, prior, 0.5)
    x = model.rows(urls) if urls else np.zeros((0, 15))
    model.trees.fit(x[part == 1], y[part == 1])
    model.cutoff = max(cutoff_for_precision(model.trees.probability(x[part == 2]), y[part == 2], precision), 0.5)
    return model


def judge(pages: DataFrame, model: UrlModel, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing columns of these names.

    ``rules`` maps each rule to ``allow`` or ``block``. URLs that no rule fits get
    the model's verdict; a null or empty one is allowed.
    """

    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            blocked = model.blocks(urls.fillna("").tolist()) & (urls.fillna("") != "").to_numpy()
            yield pd.Series(np.where(blocked, "block", "allow"))

    verdict = F.pandas_udf(decide, "string")(F.col("url"))
    said = F.coalesce(*[F.when(F.col("rule") == rule, verdict_) for rule, verdict_ in rules.items()], F.lit(None).cast("string"))
    found = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    found = found.withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules))
    return found.withColumn("verdict", F.coalesce(said, verdict))
