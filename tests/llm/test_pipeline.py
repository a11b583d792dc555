"""All stages of the corpus pipeline in a row, on a small folder of tables made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_raw_documents_become_sequences_of_tokens(spark, tmp_path):
    rng = np.random.default_rng(6)
    good = "the calm river ran past an old stone bridge while people walked home at night".split()
    rows = [(i, " ".join(rng.choice(good, 80)), i) for i in range(300)]
    rows += [(i, " ".join(rng.choice(["BUY!!", "NOW!!", "$$$", "click"], 80)), i) for i in range(300, 600)]
    labels = [(i, int(i < 300), 0) for i in range(600)]
    private = "write to someone@mail.example.org about it " + " ".join(rng.choice(good, 80))
    rows += [(600, private, 0), (601, rows[0][1], 0), (602, None, 0), (603, "", 0), (604, " ".join(rng.choice(good, 30_000)), 0)]
    rows += [(None, private + " tonight", 0), (605, rows[5][1][:300] + " " * 300_000 + "7" * 100_000 + " river", 0), rows[1]]
    docs = spark.createDataFrame(
        [(i, text, "en", ("a", "b", None)[n % 3], len(text or "")) for i, text, n in rows],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    sequences = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == len(sequences[p.sequence_id]) and p.length == len(p.ids)
        sequences[p.sequence_id] += p.ids
    assert max(map(len, sequences.values())) <= 2048
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    text = library.decode([i for ids in sequences.values() for i in ids], skip_special_tokens=False)
    assert "river" in text and "[EMAIL]" in text
    assert "BUY!!" not in text and "someone@mail" not in text
    kept = {p.doc_id for p in pieces}
    assert 604 in kept and not {0, 601} <= kept and len(kept & set(range(300))) > 200
