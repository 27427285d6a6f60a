"""The whole pipeline on a small corpus with odd rows."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from layerflow.llm.packing import tokenizer_file


def test_pipeline_packs_clean_documents_once(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, odd_dir)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= before, name
    hidden = {r.doc_id: r.text for r in kept.collect()}
    pieces: dict[int, list[tuple[int, bytes]]] = {}
    for r in corpus_pipeline.run(spark, odd_dir).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    assert set(pieces) == set(hidden)
    tokenizer = Tokenizer.from_str(tokenizer_file())
    for doc_id, own in pieces.items():
        ids = np.frombuffer(b"".join(part for _, part in sorted(own)), "<u4").tolist()
        assert ids == tokenizer.encode(hidden[doc_id] or "", add_special_tokens=False).ids + [0]


def test_empty_corpus(spark, odd_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
