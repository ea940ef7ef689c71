"""Unigram token counts against a unigram tokenizer that makes the tokens."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models

from rankwise.llm.token_counts import SPACE, count_tokens, read_pieces
from rankwise.llm.vocabulary import PIECE_MODEL, tokenizer_file
from tests.llm.support import documents


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(tokenizer_file(PIECE_MODEL))


def library_count(pieces, text):
    low = min(pieces.values()) - 5
    vocabulary = [("<unk>", 0.0), *pieces.items(), *((f"<0x{i:02X}>", low) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    return lambda t: len(tokenizer.encode("".join(SPACE + w for w in (t or "").split())).ids)


def test_counts_match_the_tokenizer(spark, pieces):
    rng = random.Random(2)
    letters = "aaabcdeeefghiilmnoooprsttuué ß the ing  日本語'.,-0123\n"
    texts = [None, "", "  ", "the", "\U0001f600 smile", "a" * 500, "x" * 30_000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(200)]
    count = library_count(pieces, texts)
    rows = count_tokens(documents(spark, texts), pieces).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: count(t) for i, t in enumerate(texts)}


def test_ties_take_the_longest_last_piece(spark):
    pieces = {SPACE: 0.0, "a": -1.0, "aa": -2.0, "aaa": -3.0}
    count = library_count(pieces, "")
    docs = documents(spark, ["a" * n for n in range(12)]).withColumnRenamed("lang", "N_Tokens")
    rows = count_tokens(docs, pieces)
    assert rows.columns == ["doc_id", "text", "source", "n_chars", "n_tokens"]
    assert [r.n_tokens for r in rows.orderBy("doc_id").collect()] == [count("a" * n) for n in range(12)]
    assert count_tokens(docs.limit(0), pieces).count() == 0
