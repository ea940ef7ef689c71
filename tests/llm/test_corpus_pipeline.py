"""Stages that turn documents into tokens."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, language, run
from rankwise.llm.byte_bpe import decoded_text
from rankwise.llm.vocabulary import BYTE_RANKS, read_byte_ranks, tokenizer_file
from tests.llm.support import documents, prose


def test_documents_without_labels_are_kept(spark):
    texts = ["the cat and the dog", "le chat", "日本", "123 !?", "", None]
    docs = documents(spark, texts, [None] * len(texts))
    kept = language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"the cat and the dog", "le chat", "日本"}


def test_all_stages_on_odd_rows(spark, scratch):
    rng = random.Random(6)
    passage = " ".join(prose(rng, 60))
    own = [" ".join(prose(rng, 80)) for _ in range(12)]
    texts = [None, "", "123 !?", own[0], own[0], own[1] + " " + passage, own[2] + " " + passage, "short one", *own[3:]]
    docs = documents(spark, texts).selectExpr("if(text = 'short one', null, doc_id) as doc_id", "text", "lang", "source", "n_chars", "1 as copy")
    docs = docs.union(docs.where("doc_id = 8"))  # a repeated row
    docs.write.parquet(f"{scratch}/full/documents.parquet")
    result = run(spark, f"{scratch}/full").select("doc_id", decoded_text(read_byte_ranks(tokenizer_file(BYTE_RANKS)))("token_ids").alias("text")).collect()
    left = {r.text.strip() for r in result}
    assert left <= {*own, "short one"} and {r.doc_id for r in result}.isdisjoint({0, 1, 2, 4})
    kept = docs
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
        if name == "repeated_passages":  # the last stage before mixing, which may leave a document out
            assert sorted(r.text.strip() for r in kept.collect()) == sorted({*own, "short one"})
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert run(spark, f"{scratch}/none").count() == 0
