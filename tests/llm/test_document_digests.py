"""Digests per document, each against a plain calculation over the same texts."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankwise.llm.byte_bpe import document_token_digests, make_encoding
from rankwise.llm.repeats import documents_without_repeats
from rankwise.llm.token_files import document_token_files
from rankwise.llm.vocabulary import BYTE_RANKS, WORD_TOKENIZER, read_byte_ranks, tokenizer_file
from tests.llm.support import documents
from tests.llm.test_repeats import brute_force, corpus

TEXTS = corpus() + ["'ll  日本語\n\n \U0001f600 12 !?"]


@pytest.fixture()
def folder(spark, scratch):
    documents(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def by_id(rows):
    return sorted(rows.collect(), key=lambda r: r.doc_id)


def little_endian(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def test_kept_words(spark, folder):
    for r, (n_words, n_removed, kept) in zip(by_id(documents_without_repeats(spark, folder)), brute_force(TEXTS, 35), strict=True):
        assert tuple(r)[1:] == (n_words, n_removed, sha256(" ".join(kept).encode()).hexdigest()), r.doc_id


def test_token_files(spark, folder):
    tokenizer, start = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)), 0
    for r, text in zip(by_id(document_token_files(spark, folder)), TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(r)[1:] == (start, len(ids), crc32(little_endian(ids))), r.doc_id
        start += len(ids)


def test_byte_tokens(spark, folder):
    encoding = make_encoding(read_byte_ranks(tokenizer_file(BYTE_RANKS)))
    for r, text in zip(by_id(document_token_digests(spark, folder)), TEXTS, strict=True):
        ids = encoding.encode_ordinary(text or "")
        assert tuple(r)[1:] == (len(ids), sha256(little_endian(ids)).hexdigest(), sha256((text or "").encode()).hexdigest()), r.doc_id
