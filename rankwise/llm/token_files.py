"""Write the token ids of a corpus as compressed files in document order, and read them back.

A folder of token files is a Parquet dataset.  Each row is a run of whole documents: their ids and
sizes, the position of the run within its part, and their token ids as coded by ``id_coder``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.id_coder import decode_ids, encode_ids
from rankwise.llm.vocabulary import WORD_TOKENIZER, distinct_words, tokenizer_file
from rankwise.llm.words import portions
from rankwise.session import workspace
from rankwise.sources.tables import read_table

END_ID = 1
PORTION_BYTES = 4 << 20
WORDS_AT_ONCE = 16384
BROADCAST_PARTS = 1_000_000
SCHEMA = "part int, start long, doc_ids array<long>, sizes array<long>, ids binary"


def encode_words(tokenizer, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end_id``, and the number of ids of each text.

    For tokenizers that drop white space: every distinct word between spaces is encoded once.
    """
    words, index, offsets = distinct_words(texts, at_spaces=True)
    sizes, known = [], []
    for first in range(0, len(words), WORDS_AT_ONCE):
        part = [e.ids for e in tokenizer.encode_batch_fast(words.slice(first, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, part), np.int64, len(part)))
        known.append(np.fromiter(chain.from_iterable(part), np.int64))
    size, flat = np.concatenate([*sizes, [1]]), np.concatenate([*known, [end_id]])
    order = np.insert(index.astype(np.int64), offsets[1:], len(words))
    each = size[order]
    ends = np.cumsum(each)
    ids = flat[np.arange(ends[-1]) - np.repeat(ends - each - (np.cumsum(size) - size)[order], each)]
    last = ends[offsets[1:] + np.arange(len(texts))]
    return ids, np.diff(last, prepend=0)


def _write(tokenizer_json: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task: all cores have tasks
        tokenizer, part, start = Tokenizer.from_str(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in portions(batch.column(1), PORTION_BYTES):
                ids, sizes = encode_words(tokenizer, texts, end_id)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start": start, "doc_ids": batch.column(0).slice(first, len(texts)).to_pylist(),
                    "sizes": sizes.tolist(), "ids": encode_ids(ids)}], schema=pa.schema([
                        ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())]))
                start += len(ids)
    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, text: str = "text", id_col: str = "doc_id") -> None:
    """Write the token ids of ``docs`` to the new folder ``path`` by ascending id, null ids first.

    The tokenizer must drop white space and have at most 65,535 ids.  Null texts count as empty: they have only the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        write = _write(file.read(), end_id)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, SCHEMA).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            part, start, docs, sizes, data = (batch.column(i)[row] for i in range(5))
            ids = decode_ids(data.as_py()).astype("<u4")
            sizes = np.array(sizes.as_py(), dtype=np.int64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(sizes), pa.int32()), pa.array(ends - sizes + start.as_py()), docs.values,
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32)))],
                names=["part", "start", "doc_id", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all documents before it."""
    runs = spark.read.schema(SCHEMA).parquet(path)
    parts = runs.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"))
    if (runs.agg(F.max("part")).first()[0] or 0) < BROADCAST_PARTS:
        parts = F.broadcast(parts)
    documents = runs.mapInArrow(_read, "part int, start long, doc_id long, ids array<int>")
    return documents.join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def id_checksum():
    """Column function: CRC-32 of ids as little-endian unsigned 32-bit integers."""
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([crc32(row.values.to_numpy().astype("<u4").tobytes()) for row in ids], pa.int64())
    return F.arrow_udf(checksum, "bigint")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum."""
    path = f"{workspace(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), id_checksum()("ids").alias("ids_crc32"))
