"""Rearranged, clustered and contaminated rows against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slowcall.llm import clustering, contamination, infill
from slowcall.session import ship_package

KIND = "doc_id long, text string, n_words int, item string, infill int, row int, seeds string"
CLASH = (5, "clash", 1, 2, "clash")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    lines = ["", "one", "läuft über", "<P", "S>", "  ", "a b\tc\r", "日本語"]
    texts = ["\n".join(rng.choice(lines, int(rng.integers(1, 60)))) for _ in range(60)]
    texts += [None, "", "\n", "no line end", "with <M> mark\nand more\n", "<", "zeile ü\n" * 40_000, "x" * 300_000]
    made = [(i, t, *CLASH) for i, t in enumerate(texts)]
    return [*made, made[3], (None, "lost id\nsecond\n", *CLASH)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, KIND).repartition(3)


def brute_infill(doc_id, text, rate, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    digest = hashlib.sha256(("" if doc_id is None else f"k{doc_id}").encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("rate", "suffix_first"), [(100, 50), (40, 0)])
def test_middles_are_cut_at_lines_and_texts_come_back(docs, rows, rate, suffix_first):
    key = F.concat(F.lit("k"), F.col("doc_id").cast("string"))
    found = infill.fill_in_middle(docs, key, rate=rate, suffix_first=suffix_first, into="seeds").withColumn(
        "again", infill.restored(F.col("seeds.output"), F.col("seeds.form"))
    )
    got = sorted((repr(r.doc_id), *r.seeds, r.again) for r in found.collect())
    want = sorted((repr(r[0]), *brute_infill(r[0], r[1], rate, suffix_first), r[1] or "") for r in rows)
    assert got == want
    assert {g[2] for g in got} == ({"plain", "spm", "psm"} if suffix_first else {"plain", "psm"})
    assert infill.fill_in_middle(docs.limit(0), key).count() == 0


def test_line_ends_are_found_in_any_block_size():
    text = "ä\n\nbc\n" * 50 + "end"
    ends = [0, *(m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", text))]
    for block in (1, 3, 64, 4096):
        index = infill.LineIndex(text.encode(), block)
        assert [index.end_of(i) for i in range(index.lines + 1)] == [(len(text[:e].encode()), e) for e in ends]


def test_marks_that_overlap_are_refused(docs):
    with pytest.raises(ValueError, match="overlap"):
        infill.fill_in_middle(docs, F.col("doc_id"), marks=("<<", "<S>", "<M>"))


def brute_clusters(vectors, first, rounds):
    centroids = [list(c) for c in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, group in groups.items():
            centroids[i] = [sum(x) // len(group) for x in zip(*group)]
    return [nearest(v)[::-1] for v in vectors], centroids


@pytest.mark.parametrize("dims", [5, 6])
def test_clusters_equal_brute_force(spark, dims):
    ship_package(spark)
    rng = np.random.default_rng(dims)
    vectors = [(int(i), [int(x) for x in v]) for i, v in enumerate(rng.integers(-9, 9, (300, dims)))]
    vectors += [vectors[7], vectors[7], (301, vectors[8][1]), (None, [3] * dims), (2**60 + 1, [10**8] * dims)]
    df = spark.createDataFrame([*vectors, (400, None)], "vec_id long, vector array<long>").repartition(4)
    found, centroids = clustering.cluster(df, F.col("vec_id") * -1, clusters=7, rounds=3)
    rank = sorted(vectors, key=lambda r: (r[0] is not None, -(r[0] or 0)))
    want, last = brute_clusters([v for _, v in vectors], [v for _, v in rank[:7]], 3)
    assert sorted(map(repr, ((r.vec_id, r.cluster, r.distance) for r in found.collect()))) == sorted(
        repr((i, *w)) for (i, _), w in zip(vectors, want, strict=True)
    )
    assert centroids.tolist() == last


def test_unusable_vectors_and_few_or_no_vectors(spark):
    ship_package(spark)
    odd = [[1.5, -0.01], [1.5, None], [float("nan"), 0.0], [float("inf"), 0.0], [1e30, 0.0], [1.0], [], None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(odd)], "vec_id long, v array<double>")
    kept = df.select("vec_id", clustering.scaled(F.col("v"), 2).alias("vector"))
    assert [r.vector for r in kept.orderBy("vec_id").collect()] == [[96, -1]] + [None] * 7
    found, centroids = clustering.cluster(kept, F.col("vec_id"))
    assert [tuple(r) for r in found.collect()] == [(0, 0, 0)] and centroids.tolist() == [[96, -1]]
    assert clustering.cluster(kept.where("vec_id > 0"), F.col("vec_id"))[0].collect() == []


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_contamination(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        passage = words_of(body)
        size = min(len(passage), 10)
        windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted({str(i) for i in found if i is not None})


def test_contamination_equals_brute_force(spark):
    ship_package(spark)
    rng = np.random.default_rng(11)
    vocabulary = ["The", "river", "läuft", "ÜBER", "x1", "日本語", "and", "Old"]

    def some(n, kinds=8):
        return " ".join(rng.choice(vocabulary[:kinds], n))

    items = [(i, some(int(rng.integers(10, 40)))) for i in range(30)]
    items += [(40, "Only, three words!"), (41, "lonely"), (42, some(9)), (43, ""), (44, None), (None, some(12)), items[3]]
    items += [(45, "same " * 25), (46, "y" * 9 + " z")]
    texts = [some(int(rng.integers(1, 60))) for _ in range(40)]
    for _ in range(120):  # made-up texts around parts of items, as long as a passage, or a word shorter or longer
        body = words_of(items[rng.integers(30)][1])
        n = int(rng.integers(8, 13))
        at = int(rng.integers(0, max(len(body) - n, 0) + 1))
        loud = re.sub("[a-z]", lambda m: m[0].upper(), "-".join(body[at : at + n]))
        texts.append(f"{some(int(rng.integers(0, 20)))} q{rng.integers(9)} {loud} end")
    texts += [" ".join(t for _, t in items if t), "only three words", "only three", "LONELY", None, "", "!?", "same " * 5000]
    texts += ["same " * 9, "w" * 600_000 + " lonely " + items[5][1], texts[50]]
    made = [(i, t, *CLASH) for i, t in enumerate(texts)] + [(None, items[0][1], *CLASH)]
    docs = spark.createDataFrame(made, KIND).repartition(3)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination.contaminated(docs, table).collect()]
    want = [(r[0], *brute_contamination(r[1], items)) for r in made]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert sum(w[2] > 0 for w in want) > 50
    assert contamination.contaminated(docs.limit(0), table).count() == 0
    assert {r.n_hit for r in contamination.contaminated(docs, table.limit(0)).collect()} == {0}
