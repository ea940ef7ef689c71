"""Tree-reduced byte-level BPE against encoding in one go."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rankwise.llm.byte_bpe import decode, decoded_text, encode, encode_documents, make_encoding
from rankwise.llm.vocabulary import BYTE_RANKS, read_byte_ranks, tokenizer_file
from tests.llm.support import documents


@pytest.fixture(scope="module")
def ranks():
    return read_byte_ranks(tokenizer_file(BYTE_RANKS))


def odd_texts():
    rng = random.Random(4)
    parts = ["the", "'ll", "'", "re", " ", "  ", "\n", "\n\n ", "\t", "\x1c", " ", "　", "é", "日本語", "12", "!?", "word", "\U0001f600", "́"]
    texts = ["", " ", "a", " " * 99, "x" * 300, "'" * 50, "日" * 200, " \n" * 60]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randrange(120))) for _ in range(1500)]


@pytest.mark.parametrize("leaf", [1, 2, 7, 40])
def test_every_cut_gives_the_same_tokens(ranks, leaf):
    encoding = make_encoding(ranks)
    for text in odd_texts():
        ids = encoding.encode_ordinary(text)
        assert encode(encoding, text, leaf) == ids, text
        assert decode(encoding, ids, leaf) == text.encode()


def test_documents_round_trip(spark, ranks):
    texts = [None, "<|endoftext|> is text", *odd_texts()[:50], "many words " * 20_000]
    rows = encode_documents(documents(spark, texts), ranks).select("text", "token_ids", decoded_text(ranks)("token_ids").alias("back"))
    encoding = make_encoding(ranks)
    for r in rows.collect():
        assert r.token_ids == encoding.encode_ordinary(r.text or "") and r.back == (r.text or "")
    assert encode_documents(documents(spark, texts).limit(0), ranks).where(F.size("token_ids") > 0).count() == 0
