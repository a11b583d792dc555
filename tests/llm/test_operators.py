"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from slowcall.llm import byte_model, fingerprints, mixing, nearest, packing, pii, quality, simhash, token_counts, urls
from slowcall.session import ship_package

TOKENIZERS = os.environ["TOKENIZER_DIR"]
KIND = "doc_id long, text string, lang string, source string, n_chars long, size string, words int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: words at random, copies, a near copy, nulls, empty, odd and very long texts."""
    rng = np.random.default_rng(3)
    words = ["The", "river", "läuft", "über", "stone", "and", "old,", "bridge.", "night", "Été", "x1", "|"]
    texts = [" ".join(rng.choice(words, int(rng.integers(1, 90)))) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n\t ", "one", "don't  stop\x0b<|endoftext|>now", "word " * 30_000]
    made = [(i, t, "en", (None, "a", "b", "ü")[i % 4], None, "clash", 7) for i, t in enumerate(texts)]
    return [*made, made[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, KIND).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KIND)


def sized(text):
    return len((text or "").encode().split())


def test_grades_follow_the_ratings_and_keep_the_table(spark, docs, empty):
    good, bad = "calm river stone bridge night walk", "BUY!! NOW!! CHEAP!! $$$"
    rng = np.random.default_rng(1)
    made = [(i, " ".join(rng.choice((bad, good)[i % 2].split(), 30))) for i in range(400)]
    rated = spark.createDataFrame(made, "doc_id long, text string")
    grades = rated.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 2) AS grade")
    model = quality.fit_grades(rated, grades, sample_docs=200)
    held = quality.grade_documents(rated.where("doc_id >= 300"), model).select("doc_id", "graded.keep").collect()
    assert np.mean([r.keep == bool(r.doc_id % 2) for r in held]) > 0.95
    graded = quality.grade_documents(docs, model, into="size").collect()
    assert len(graded) == docs.count() and all(0 <= r["size"].top_probability <= 1 for r in graded)
    assert quality.grade_documents(empty, model).count() == 0
    assert np.all(np.diff(quality.fit_ordinal([], np.zeros(0, int)).thresholds) >= 0)


def brute_simhash(text):
    import xxhash

    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, rows, empty):
    prints = {r[0]: brute_simhash(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.simhash % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = np.random.default_rng(8)
    a, b, c, d, e, f = (" ".join(f"w{n}" for n in rng.integers(0, 9999, 300)) for _ in range(6))
    # made-up rows: missing ids, a row that is there twice, and an id shared by different texts
    made = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, e), (9, e), (8, e), (3, f), (4, f), (5, None), (None, "")]
    table = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in made], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, table.repartition(3), "")
    assert kept.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, a), (None, b), (7, c), (7, d), (8, e), (3, f), (5, None)])
    assert corpus_pipeline.keep_one_of_each(spark, table.limit(0), "").count() == 0


def test_near_pairs_finds_every_pair(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**63), 2**63 - 1, 60)
    near = [int(np.int64(b) ^ np.int64(sum(1 << int(i) for i in rng.choice(63, int(rng.integers(1, 6)), False)))) for b in base]
    values = sorted({*base.tolist(), *near})
    found = {tuple(sorted(p)) for p in simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "simhash long")).collect()}
    pairs = ((a, b) for i, a in enumerate(values) for b in values[i + 1 :])
    assert found == {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 3}


def by_turns(position):
    return (3, 1, 2)[position % 3]


def test_mix_meets_targets(docs, rows, empty):
    mix = mixing.mix_sources(docs, by_turns).collect()
    assert len(mix) == len(rows) and all(r.taken <= 2 * r["size"] for r in mix)
    for source in (None, "a", "b", "ü"):
        own = [r for r in mix if r.source == source]
        assert {r.source_size for r in own} == {sum(sized(r[1]) for r in rows if r[3] == source)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
    texts = mixing.mixed_documents(docs, by_turns)
    assert texts.columns == docs.columns
    assert sum(sized(r.text) for r in texts.collect()) == sum(r.taken for r in mix)
    assert mixing.mix_sources(empty, by_turns).count() == 0


def test_targets_share_what_full_sources_leave():
    assert mixing.targets({"a": 10, "b": 100, None: 90}, lambda i: 1, 1.5, 2.0) == {"a": 20.0, "b": 140.0, None: 140.0}


def test_token_counts_equal_the_library(docs, rows):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path).collect():
        text = r.text or ""
        assert (r.n_tokens, r.n_bytes) == (len(library.encode(text, add_special_tokens=False).ids), len(text.encode()))
        assert r.over_limit == (r.n_tokens > 2048)


def test_packing_keeps_every_token(docs, rows, empty):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    pieces = packing.pack(packing.token_pieces(docs, path)).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        edges = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        want.update((doc_id, i, a, b - a, crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in pieces) == want
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    total = sum(ends.values())
    assert max(ends.values()) <= 2048 and len(ends) <= -(-total // 2048) + 2
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_personal_data_is_found_and_clean_text_left_alone(spark):
    # made-up data: numbers and addresses belong to nobody
    texts = [
        "mail a.b@x.example.com, ip 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 and +1 (555) 010-9999.",
        'api token = "5c4a26e9bd0c2c2e356de5663481732ff8d0ec46" end',
        "The calm river ran for 12 days in 1999, over 3.14 miles.", "", None,
    ]
    model = pii.fit_spans()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in frame.select("doc_id", pii.find_personal_data(F.col("text"), model).alias("f"), pii.redact(F.col("text"), model).alias("clean")).collect()}
    assert found[0].f.base == "email:5:22,ip:27:37,card:59:78,phone:83:100"
    assert found[0].clean == "mail [EMAIL], ip [IP] not 10.0.0.256; card [CARD] and [PHONE]."
    assert found[1].f.base == "" and found[1].clean == 'api token = "[SECRET]" end'
    assert [found[i].clean for i in (2, 3, 4)] == texts[2:] and found[4].f.spans == ""


def test_secrets_of_any_length_are_redacted_whole():
    # made-up keys that open nothing
    rng = np.random.default_rng(4)
    hexes, mixed = "0123456789abcdef", "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    model = pii.fit_spans()
    for size in (40, 199, 201, 320, 1000, 5000):
        for letters in (hexes, mixed):
            for digits in ("", "f4111111111111111a"):  # passes for a card number
                key = "".join(rng.choice(list(letters), size)) + digits + "".join(rng.choice(list(letters), 20))
                text = f'api token = "{key}" end'
                assert (13, 13 + len(key), "secret") in model.spans(text)[1], (size, letters, digits)
    for text in ("=" * 500, "la" * 300, "calm-river-" * 40):
        assert model.spans(f"see {text} end")[1] == []


def test_scores_are_probabilities_and_counts_are_exact(spark, docs, rows, empty):
    found = byte_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    train = Counter(w for i, t, *_ in rows if i % 5 for w in [*(t or "").encode().lower().split(), b""])
    total, known = sum(train.values()), len(train)
    texts = {r[0]: [*(r[1] or "").encode().lower().split(), b""] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        words = texts[r.doc_id]
        base = sum(math.log10((train[w] + 0.1) / (total + 0.1 * (known + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(train[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert byte_model.score_texts(empty, F.lit(False)).count() == 0
    # whatever the context, the values of all 256 next bytes add up to 1
    strings = [(c << 8 | x, (x == 101) * 5) for c in (0x20746865, 0x0A0A0A0A) for x in range(256)]
    values = byte_model.gram_scores(spark.createDataFrame(strings, "gram long, n long")).collect()
    for c in (0x20746865, 0x0A0A0A0A):
        assert math.isclose(sum(10**v.value for v in values if v.gram >> 8 == c), 1, rel_tol=1e-9)


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[50:250] = vectors[7]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [float("nan")] * 8), (1100, [None] * 8)]
    frame = spark.createDataFrame(table, "vec_id long, e array<float>")
    frame = frame.select("vec_id", nearest.scaled(F.col("e")).alias("vector"))
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    want = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        want |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)}
    found = nearest.top_k(frame, F.col("vec_id") % 50 == 0, shard_rows=200, block_queries=5)
    assert {tuple(r) for r in found.collect()} == want


def test_nearest_handles_lengths_repeats_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SAMPLE", 40)
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-(2**30), 2**30, 3 if i % 9 else 4 + i % 5).tolist() for i in range(300)}
    table = [*vectors.items(), (7, [2**31] * 3), (None, [1, 2, 3]), (400, None)]
    frame = spark.createDataFrame(table, "vec_id long, vector array<long>").repartition(3)
    want = set()
    for q in range(0, 300, 20):
        scores = [(-sum(a * b for a, b in zip(v, vectors[q], strict=True)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        want |= {(q, r, i, -minus) for r, (minus, i) in enumerate(sorted(scores)[:10], 1)}
    found = nearest.top_k(frame, F.col("vec_id") % 20 == 0, shard_rows=20, block_queries=3)
    assert {tuple(r) for r in found.collect()} == want
    assert nearest.top_k(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_queries_visit_only_regions_that_reach_them(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8)) * 1000
    sent = []
    store = nearest.stored
    monkeypatch.setattr(nearest, "stored", lambda df, name: sent.append((name, store(df, name))) or sent[-1][1])
    for n in (2000, 4000):
        vectors = (centres[np.arange(n) % 40] + rng.normal(size=(n, 8))).astype(int)
        frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, vector array<long>")
        nearest.top_k(frame, F.col("vec_id") % 20 == 0, shard_rows=100)
    visits = [df.count() for name, df in sent if name == "visits"]
    assert visits[0] <= 100 * 20 / 2 and visits[1] <= 3 * visits[0]


def test_fingerprints_see_order_and_edits(spark, docs, rows):
    # ids are unique in this table but for one repeated row, which is left out here
    found = {r.doc_id: r for r in fingerprints.edit_fingerprints(docs.dropDuplicates(["doc_id"])).collect()}
    texts = [r[1] or "" for r in rows[:-1]]
    for i, text in enumerate(texts):
        after, cut = texts[i - 1], len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
        assert 0 <= found[i].near_edited <= 1
    assert found[0].fingerprint == found[40].fingerprint == found[41].fingerprint and found[41].near_next == 1
    words = [f"w{i}" for i in range(200)]
    swapped = words[100:] + words[:100]
    texts = spark.createDataFrame([(" ".join(words), " ".join(swapped), " ".join([*words[:190], "new"]))], "a string, b string, c string")
    near = texts.select(*[fingerprints.likeness(fingerprints.order_minhash(F.col("a")), fingerprints.order_minhash(F.col(x))) for x in "abc"])
    same, moved, edited = near.first()
    assert same == 1 and moved < edited


def test_edited_texts_stay_alike(spark):
    rng = np.random.default_rng(6)
    made = [(i, " ".join(f"w{n}" for n in rng.integers(0, 5000, 150))) for i in range(2000)]
    found = fingerprints.edit_fingerprints(spark.createDataFrame(made, "doc_id long, text string").repartition(8))
    unlike, unrelated = found.agg(F.count_if(F.col("near_edited") == 0), F.avg("near_next")).first()
    assert unlike == 0 and unrelated < 0.01


def test_url_rules_and_model(spark):
    made = [(f"http://{'casino-x-' if i % 4 == 0 else 'news'}{i}.example.org/en/{i}", i % 4 == 0) for i in range(600)]
    labelled = spark.createDataFrame(made, "url string, blocked boolean")
    model = urls.fit_urls(labelled)
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    cases = [
        ("http://A.Example.NET/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://a.net/x#y", "a.net", "/x", "net/", "block"), ("http://a.net?x", "a.net", "", None, "allow"),
        ("http://casino-x-9.example.org/fr/1", "casino-x-9.example.org", "/fr/1", "org/fr/", "allow"),
        ("http://casino-x-604.example.org/en/604", "casino-x-604.example.org", "/en/604", None, "block"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    found = urls.judge(spark.createDataFrame([(c[0],) for c in cases], "url string"), model, rules).collect()
    assert [tuple(r)[:4] for r in found] == [c[:4] for c in cases]
    assert [r.verdict for r in found if r.url != "http://a.net?x"] == [c[4] for c in cases if c[0] != "http://a.net?x"]
