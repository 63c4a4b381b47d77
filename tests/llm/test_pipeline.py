"""The whole corpus pipeline on a few made-up documents."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece

import corpus_pipeline

_RNG = np.random.default_rng(8)
_WORDS = ["".join(_RNG.choice(list("abcdefghij"), 6)) for _ in range(400)]


def _prose(size: int) -> str:
    return " ".join(_RNG.choice(_WORDS, size))


def test_clean_documents_come_out_as_ids(spark, tmp_path):
    shared, item = "a line that many of the documents share", _prose(30)
    good = {i: _prose(60) for i in range(120)}
    bad = {i: "!! ".join(_prose(60).upper().split()) for i in range(200, 320)}
    texts = good | bad | {400: good[7], 401: f"{_prose(50)} {item} {_prose(20)}"} | {i: f"{_prose(60)}\n{shared}" for i in (500, 501, 502)}
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in good | bad], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = good | {i: texts[i].removesuffix(f"\n{shared}") for i in (500, 501)} | {502: texts[502]}
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t) for i, t in want.items()}
