"""Reading published tokenizer files, and the distinct words of a batch of texts.

Files are read where the job starts and travel to the tasks with the functions that use them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_byte_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ranks: one base64 text and one number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def distinct_words(texts: pa.Array, at_spaces: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct white-space separated words, the number of each word in text order, and where texts begin.

    ``at_spaces`` cuts at plain spaces only and leaves other white space inside the words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.split_pattern(texts, " ") if at_spaces else pc.utf8_split_whitespace(texts)
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty string
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))]).astype(np.int64)
    offsets = before[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)]
    encoded = words.filter(full).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False), offsets


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring offsets (0 where there are none)."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out


def in_portions(texts: Iterator[pa.Array], max_bytes: int, work) -> Iterator[pa.Array]:
    """Apply ``work`` to runs of rows of about ``max_bytes`` and return one result per batch."""
    from rankwise.llm.words import portions

    for batch in texts:
        parts = [work(part) for _, part in portions(batch, max_bytes)]
        yield pa.concat_arrays(parts) if parts else work(batch)
