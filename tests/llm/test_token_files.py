"""Token files: exact round trips, damage, and ids as the tokenizer makes them."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankwise.llm.id_coder import BLOCK_IDS, HEADER, LARGEST_ID, decode_ids, encode_ids
from rankwise.llm.token_files import read_token_files, write_token_files
from rankwise.llm.vocabulary import WORD_TOKENIZER, tokenizer_file
from tests.llm.support import documents
from tests.llm.test_byte_bpe import odd_texts


def test_ids_survive_coding():
    rng = np.random.default_rng(3)
    cases = [[], [0], [LARGEST_ID], [0] * 9000, rng.integers(0, LARGEST_ID + 1, 3 * BLOCK_IDS + 5), np.arange(BLOCK_IDS),
             rng.zipf(1.3, 30_000) % 49_000, np.tile(rng.integers(0, 49_000, 300), 40), [LARGEST_ID] * 5000]
    for ids in map(np.array, cases):
        assert np.array_equal(decode_ids(encode_ids(ids.astype(np.int64))), ids)
    repeated = encode_ids(np.tile(rng.integers(0, 49_000, 300), 40))
    assert len(repeated) < 12_000 * 2 / 3
    with pytest.raises(ValueError):
        encode_ids(np.array([LARGEST_ID + 1]))


def test_damage_is_found_and_blocks_stand_alone():
    ids = np.random.default_rng(5).integers(0, 49_000, 2 * BLOCK_IDS)
    data = bytearray(encode_ids(ids))
    second = HEADER.size + HEADER.unpack_from(data)[1]
    assert np.array_equal(decode_ids(bytes(data[second:])), ids[BLOCK_IDS:])
    data[second + 500] ^= 4
    with pytest.raises(ValueError, match="block 1 is damaged"):
        decode_ids(bytes(data))


def test_files_hold_the_tokenizers_ids_in_order(spark, scratch):
    path = tokenizer_file(WORD_TOKENIZER)
    texts = [None, "", *odd_texts(), "İstanbul ΣΑΣ é ́x", "word " * 50_000]
    docs = documents(spark, texts)
    write_token_files(docs, f"{scratch}/ids", path)
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, r in enumerate(read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect()):
        want = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.ids) == (i, start, want), texts[i]
        start += len(want)
    write_token_files(docs.limit(0), f"{scratch}/none", path)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
