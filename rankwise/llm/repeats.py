"""Find passages that stand more than once in a corpus and cut them out.

Runs of ``min_words`` words are matched across the corpus by their *anchors*: the position in a run
whose short word sequence has the smallest hash.  Runs with the same words have the same
anchor, so an anchor leads straight to the only places where a match can lie.

* All runs around one anchor form a phrase.  If every occurrence of the anchor has
  the same phrase, all of its words are repeated.
* Otherwise a repeated passage begins or ends near the anchor.  There each run is
  looked up by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwise.llm.tables import with_results
from rankwise.llm.words import RangeHash, find_words, portions
from rankwise.sources.tables import read_table

ANCHOR_WORDS = 8
PORTION_BYTES = 4 << 20
ANCHOR_BASE = 0xD1342543DE82EF95


def _anchors(codes: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Phrases of a batch of documents: text index, anchor hash, first and last run (word indexes)."""
    width = min(ANCHOR_WORDS, min_words)
    span = min_words - width + 1
    n = len(codes)
    if n < min_words:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(n - width + 1)
    grams = RangeHash(codes, ANCHOR_BASE)(at, at + width)
    # The position in the low bits makes the first of equal sequences the smallest.
    bits = np.uint64(max(1, int(n).bit_length()))
    lowest = (grams >> bits << bits) | at.astype(np.uint64)
    reach = 1
    while reach * 2 <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < span:
        lowest = np.minimum(lowest[:len(lowest) - (span - reach)], lowest[span - reach:])
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    runs = np.flatnonzero(np.arange(len(anchor)) + min_words <= offsets[text + 1])
    if not len(runs):
        return (np.zeros(0, np.int64),) * 4
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor[runs]) != 0) | (np.diff(text[runs]) != 0)]))
    last = np.concatenate([new[1:], [len(runs)]]) - 1
    return text[runs[new]], grams[anchor[runs[new]]].view(np.int64), runs[new], runs[last]


def _phrases(min_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in portions(batch.column(1), PORTION_BYTES):
                words = find_words(texts)
                codes = words.hashes()
                text, anchor, start, stop = _anchors(codes, words.offsets, min_words)
                phrase = RangeHash(codes)(start, stop + min_words).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(phrase), pa.array(keys[first + text]),
                     pa.array((start - words.offsets[text]).astype(np.int32)),
                     pa.array((stop - words.offsets[text]).astype(np.int32))],
                    names=["anchor", "phrase", "row", "start", "stop"])
    return read


def _single_runs(min_words: int):
    """Hashes of the runs near factor boundaries, one row per run."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in portions(batch.column(1), PORTION_BYTES):
                words = find_words(texts)
                bounds = batch.column(2).slice(first, len(texts))
                spans = bounds.flatten()
                start, stop = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                text = np.repeat(np.arange(len(texts)), bounds.value_lengths().to_numpy(zero_copy_only=False))
                size = stop - start + 1
                owner = np.repeat(text, size)
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
                run = at + words.offsets[owner]
                code = RangeHash(words.hashes())(run, run + min_words).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), pa.array(keys[first + owner]), pa.array(at.astype(np.int32))],
                    names=["run", "row", "start"])
    return read


def _cut(min_words: int):
    """Texts without the words that the given runs cover; other words keep the white space after them."""
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, n_words, n_removed = [], [], []
        for first, part in portions(texts, PORTION_BYTES):
            words = find_words(part)
            sizes = np.diff(words.offsets)
            n_words.append(sizes)
            for i, text in enumerate(part):
                runs = spans[first + i]
                if not runs.is_valid or not len(runs.values):
                    out.append(text.as_py())
                    n_removed.append(0)
                    continue
                depth = np.zeros(sizes[i] + 1, dtype=np.int64)
                np.add.at(depth, runs.values.field(0).to_numpy(zero_copy_only=False), 1)
                np.add.at(depth, runs.values.field(1).to_numpy(zero_copy_only=False) + min_words, -1)
                gone = np.cumsum(depth[:-1]) > 0
                n_removed.append(int(gone.sum()))
                raw = text.as_py().encode()
                begin = words.starts[words.offsets[i]:words.offsets[i + 1]]
                begin = np.append(begin - begin[0] + len(raw) - len(raw.lstrip()), len(raw))
                change = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
                kept = b"".join(raw[begin[a]:begin[b]] for a, b in zip(change[::2], change[1::2]))
                out.append(kept.decode())
        counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(counts, pa.int64()), pa.array(n_removed, pa.int64())],
            names=["text", "n_words", "n_removed"])
    return F.arrow_udf(cut, "text string, n_words bigint, n_removed bigint")


@F.arrow_udf(T.StringType())
def word_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of a text's words joined by single spaces (null: of no words)."""
    return pa.array([sha256(b" ".join((t.as_py() or "").encode().split())).hexdigest() for t in texts], pa.string())


def remove_repeated_passages(docs: DataFrame, min_words: int = 35, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Cut every run of ``min_words`` words that also starts anywhere else, in all of its places.

    Returns the rows and columns of ``docs`` with the remaining text, ``n_words`` (of the original)
    and ``n_removed``; the two replace columns of these names.  Runs are judged on the input, may
    overlap, and also count when they repeat within one document.  Null texts stay null and have no
    words; texts shorter than a run are unchanged; repeated rows repeat each other's runs.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    key = F.xxhash64(*[F.col(c) for c in docs.columns if c in (id_col, text)])
    packed = docs.select(key.alias("row"), F.struct("*").alias("doc"))
    texts = packed.select("row", F.col("doc")[text].alias("text"))
    phrases = texts.mapInArrow(_phrases(min_words), "anchor long, phrase long, row long, start int, stop int")
    repeated = (phrases.groupBy("anchor").agg(F.count("*").alias("n"), F.min("phrase").alias("lo"), F.max("phrase").alias("hi"))
                .where("n > 1").select("anchor", (F.col("lo") != F.col("hi")).alias("edge")))
    found = phrases.join(repeated, "anchor")
    spans = found.groupBy("row").agg(
        F.collect_set(F.when(~F.col("edge"), F.struct("start", "stop"))).alias("inner"),
        F.collect_set(F.when(F.col("edge"), F.struct("start", "stop"))).alias("edges"))
    runs = (packed.join(spans, "row").where(F.size("edges") > 0)
            .select("row", F.col("doc")[text].alias("text"), "edges", "doc")  # all of doc, so that the shuffle is shared
            .mapInArrow(_single_runs(min_words), "run long, row long, start int"))
    again = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    edges = (runs.join(again, "run").groupBy("row")
             .agg(F.collect_set(F.struct("start", F.col("start").alias("stop"))).alias("single")))
    cut = (packed.join(spans.select("row", "inner"), "row", "left").join(edges, "row", "left")
           .select("doc", _cut(min_words)(F.col("doc")[text], F.concat(
               F.coalesce("inner", F.array()), F.coalesce("single", F.array()))).alias("cut")))
    return cut.select(*with_results(docs, "doc", {c: F.col("cut")[c] for c in ("text", "n_words", "n_removed")}))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many stand in repeated runs of 35 words, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", word_digest(F.col("text")).alias("kept_sha256"))
