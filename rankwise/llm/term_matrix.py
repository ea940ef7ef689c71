"""A sparse document-term matrix of a corpus, kept as shards of compressed sparse rows.

1. Each run of documents becomes a shard with a dictionary of its own, and is written.
2. The dictionaries of all shards are merged: words are dealt into buckets by hash and numbered
   there, so that a word has the same number in every shard.  A shard names a word once,
   however often it stands there, so common words make no large groups.
3. Each shard gets the numbers of its own words back.

Words are runs of characters other than ASCII white space (0x20, 0x09-0x0D), case-sensitive.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from rankwise.llm.vocabulary import distinct_words
from rankwise.llm.words import Words, portions
from rankwise.session import stored

SHARD_BYTES = 8 << 20
BUCKET_WORDS = 1 << 18


def plain_spaces(texts: pa.Array) -> pa.Array:
    """The texts (null: empty) with a plain space for each ASCII white-space character."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    data = np.frombuffer(data or b"", dtype=np.uint8)
    spaced = np.where((data >= 9) & (data <= 13), np.uint8(32), data)
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(spaced), offset=texts.offset)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _shard(number: int, rows: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One shard whose terms are numbered by its own list of words."""
    words, index, offsets = distinct_words(plain_spaces(texts), at_spaces=True)
    width = max(1, len(words))
    cells = np.repeat(np.arange(len(texts)) * width, np.diff(offsets))
    cells += index
    del index
    cells, counts = np.unique(cells, return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(texts) + 1) * width)
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), _one_list(rows), _one_list(pa.array(starts.astype(np.int32))),
         _one_list(pa.array((cells % width).astype(np.int32))), _one_list(pa.array(counts.astype(np.int32))),
         _one_list(words.cast(pa.string())), pa.array([len(words)])],
        names=["shard", "rows", "starts", "terms", "counts", "words", "n_words"])


def _local_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of each batch.  Nothing but the batch is held from one shard to the next, so a task needs memory for one at a time."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        size = pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
        for first, run in portions(batch.column("text"), ceil(size / max(1, ceil(size / SHARD_BYTES)))):
            yield _shard(shard, batch.column("row").slice(first, len(run)), run)
            pa.default_memory_pool().release_unused()
            shard += 1


def _split(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), values)


def _by_bucket(buckets: int):
    """Deal the words of each shard into buckets: one row per bucket and shard, its words joined by spaces."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch.column("shard"), batch.column("words")):
                words = words.values.cast(pa.large_string())
                edges = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
                data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
                bucket = Words(data, edges[:-1], edges[1:], np.zeros(1)).hashes() % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                names, sizes = np.unique(bucket, return_counts=True)
                joined = pc.binary_join(_split(sizes, words.take(pa.array(order))), pa.scalar(" ", words.type))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.astype(np.int64)), pa.array([shard.as_py()] * len(names), pa.int64()), _split(sizes, pa.array(order.astype(np.int32))),
                     joined.cast(pa.string())], names=["bucket", "shard", "at", "words"])
    return deal


def _numbered(buckets: int):
    """Number the words of one bucket, in order of shards, so that a repeated task gives the same numbers."""
    def number(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("shard").combine_chunks()
        words = pc.split_pattern(bucket["words"].chunk(0), " ")
        terms = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) * buckets + bucket["bucket"][0].as_py()
        return bucket.select(["shard", "at"]).append_column("terms", _split(words.value_lengths().to_numpy(), pa.array(terms)))
    return number


def _renumbered(numbers: pa.Table, shard: pa.Table) -> pa.Table:
    """A shard whose terms are numbered by the dictionary of the whole corpus."""
    at, terms = (numbers[c].combine_chunks().flatten().to_numpy() for c in ("at", "terms"))
    known = np.zeros(len(at), dtype=np.int64)
    known[at] = terms
    terms = known[shard["terms"].combine_chunks().flatten().to_numpy()]
    return shard.select(["rows", "starts", "counts"]).add_column(2, "terms", _one_list(pa.array(terms)))


def term_matrix(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Return the shards of the matrix: ``rows, starts, terms, counts``.

    Row i of a shard has the terms ``starts[i]`` up to ``starts[i + 1]``, each with its count; ``rows[i]`` holds the other
    columns of its document.  Equal words have equal numbers throughout.  Null and empty texts make rows
    without terms; repeated documents make repeated rows.  The folder ``path`` must be new: it takes
    the shards as they are before their words are numbered, and is read by the result.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))
    numbers = ArrayType(IntegerType())
    local = (StructType().add("shard", LongType()).add("rows", ArrayType(rows.schema["row"].dataType)).add("starts", numbers)
             .add("terms", numbers).add("counts", numbers).add("words", ArrayType(StringType())).add("n_words", LongType()))
    shards = stored(rows.mapInArrow(_local_shards, local), path)
    buckets = max(1, ceil((shards.agg(F.sum("n_words")).first()[0] or 0) / BUCKET_WORDS))
    words = shards.select("shard", "words").mapInArrow(_by_bucket(buckets), "bucket long, shard long, at array<int>, words string")
    numbered = words.groupBy("bucket").applyInArrow(_numbered(buckets), "shard long, at array<int>, terms array<long>")
    return numbered.groupBy("shard").cogroup(shards.drop("words", "n_words").groupBy("shard")).applyInArrow(
        _renumbered, StructType([shards.schema["rows"]]).add("starts", numbers).add("terms", ArrayType(LongType())).add("counts", numbers))


def row_sizes(matrix: DataFrame) -> DataFrame:
    """One row per document: its own columns, ``n_words`` (the row's sum) and ``n_distinct`` (its nonzero terms)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                starts, counts = (batch.column(c)[i].values.to_numpy() for c in ("starts", "counts"))
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[starts]
                yield pa.RecordBatch.from_arrays([batch.column("rows")[i].values, pa.array(np.diff(sums)), pa.array(np.diff(starts).astype(np.int64))],
                                                 names=["row", "n_words", "n_distinct"])

    row = StructType().add("row", matrix.schema["rows"].dataType.elementType).add("n_words", LongType()).add("n_distinct", LongType())
    return matrix.select("rows", "starts", "counts").mapInArrow(measure, row).select("row.*", "n_words", "n_distinct")
