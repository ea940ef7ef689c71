"""Byte-level BPE by tree reduction: texts are encoded in halves and the halves joined.

Encodings of neighbouring texts form a monoid: a join encodes anew only a window around the seam.
A white-space character after another character always begins a new piece of the
split pattern, whatever stands before or after.  The window grows from the seam to the nearest such
place on both sides; tokens beyond it cannot change.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.tables import with_results
from rankwise.llm.vocabulary import BYTE_RANKS, SPLIT_PATTERN, read_byte_ranks, tokenizer_file
from rankwise.sources.tables import read_table

LEAF_CHARS = 2048


def make_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _last_break(text: str, start: int, end: int) -> int:
    """The last place in (start, end) where a piece surely begins, else ``start``."""
    while end > start:
        end = max(text.rfind(" ", start + 1, end), text.rfind("\n", start + 1, end))
        if end < 0:
            return start
        if not text[end - 1].isspace():
            return end
    return start


def _first_break(text: str, start: int, end: int) -> int:
    """The first place in (start, end) where a piece surely begins, else ``end``."""
    at = start
    while True:
        found = [i for i in (text.find(" ", at + 1, end), text.find("\n", at + 1, end)) if i > 0]
        if not found:
            return end
        at = min(found)
        if not text[at - 1].isspace():
            return at


def encode(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``, the same as encoding it in one go."""
    def reduce(start: int, end: int) -> list[int]:
        if end - start <= leaf:
            return encoding.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        left, right = reduce(start, seam), reduce(seam, end)
        low, high = _last_break(text, start, seam), _first_break(text, seam, end)
        before = len(encoding.encode_ordinary(text[low:seam]))
        after = len(encoding.encode_ordinary(text[seam:high]))
        del left[len(left) - before:]
        left += encoding.encode_ordinary(text[low:high])
        left += right[after:]
        return left
    return reduce(0, len(text))


def decode(encoding: tiktoken.Encoding, ids: list[int], leaf: int = LEAF_CHARS) -> bytes:
    """Bytes of token ids, concatenated up the tree."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids)
    return decode(encoding, ids[:len(ids) // 2], leaf) + decode(encoding, ids[len(ids) // 2:], leaf)


def token_ids(ranks: dict[bytes, int]):
    """Column function: a text's token ids (null: none) as array<int>."""
    def encode_all(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = make_encoding(ranks)
        for batch in texts:
            rows = [np.array(encode(encoding, t.as_py() or ""), dtype=np.int32) for t in batch]
            offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], pa.int32()))
    return F.arrow_udf(encode_all, "array<int>")


def decoded_text(ranks: dict[bytes, int]):
    """Column function: the text that token ids stand for; bytes that are not UTF-8 become U+FFFD."""
    def decode_all(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = make_encoding(ranks)
        for batch in ids:
            yield pa.array([decode(encoding, row.as_py() or []).decode(errors="replace") for row in batch], pa.string())
    return F.arrow_udf(decode_all, "string")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array<int>) to ``docs``, in place of any column of that name.

    Strings that look like special tokens are ordinary text.  Null and empty texts have no ids.
    """
    packed = docs.select(F.struct("*").alias("doc"), token_ids(ranks)(F.col(text)).alias("ids"))
    return packed.select(*with_results(docs, "doc", {"token_ids": F.col("ids")}))


def _digests(ranks: dict[bytes, int]):
    def digest(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = make_encoding(ranks)
        for batch in ids:
            rows = [row.values.to_numpy() for row in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([len(row) for row in rows], pa.int64()),
                 pa.array([sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows], pa.string()),
                 pa.array([sha256(decode(encoding, row.tolist())).hexdigest() for row in rows], pa.string())],
                names=["n_tokens", "ids_sha256", "decoded_sha256"])
    return F.arrow_udf(digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    ranks = read_byte_ranks(tokenizer_file(BYTE_RANKS))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", _digests(ranks)(token_ids(ranks)(F.col("text"))).alias("d")).select("doc_id", "d.*")
