"""Language identification by unigrams of word pieces, summed over all segmentations.

Each language has a probability for every piece of a published vocabulary.  The likelihood of a word is the
sum over all ways to cut it into pieces, found by a forward pass; the likelihood of a text is
the product over its words.  Piece probabilities are fitted by expectation maximization.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.tables import settled, with_results
from rankwise.llm.vocabulary import BYTE_RANKS, distinct_words, in_portions, read_byte_ranks, sums_per_text, tokenizer_file
from rankwise.llm.words import portions
from rankwise.sources.tables import read_table

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2000
FIT_ROUNDS = 3
SMOOTHING = 0.05
PORTION_BYTES = 16 << 20
LATTICE_BYTES = 1 << 19


class Pieces:
    """A vocabulary as a tree of bytes; an edge is the number of its upper node times 256 plus its byte."""

    def __init__(self, pieces: list[bytes]):
        nodes = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = np.array([nodes[n[:-1]] << 8 | n[-1] for n in nodes if n], dtype=np.int64)
        order = np.argsort(edges)
        self.edges, self.below = edges[order], order + 1
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))
        self.size = len(pieces)


def read_pieces(path: str) -> Pieces:
    """All pieces of a file of byte ranks that can stand in a lower-case word, and every single byte."""
    letters = re.compile(rb" ?[a-z\x80-\xff]+")
    return Pieces(sorted({bytes([i]) for i in range(256)} | {p for p in read_byte_ranks(path) if letters.fullmatch(p)}))


@dataclass
class LanguageModel:
    """Probabilities of pieces (rows) by language (columns)."""

    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        logs = np.log(self.probabilities)
        return np.concatenate([np.zeros((0, len(self.languages)))] + [
            _Lattice(part, self.pieces).word_scores(logs) for _, part in portions(words, LATTICE_BYTES)])


class _Lattice:
    """All pieces in a set of words, each with a space before it.

    Places between bytes are numbered by depth, the number of bytes before them in their word, and then by word, the longest first.
    """

    def __init__(self, words: pa.Array, pieces: Pieces):
        encoded = [b" " + w.encode() for w in words.to_pylist()]
        size = np.array([len(w) for w in encoded], dtype=np.int64)
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        self.order = np.argsort(-size, kind="stable")
        length, first = size[self.order], (np.cumsum(size) - size)[self.order]
        reaching = np.searchsorted(-length, -np.arange(length[0] + 1), "right")  # words with at least so many bytes
        self.level = np.append(0, np.cumsum(reaching))
        self.whole = self.level[length] + np.arange(len(length))
        depth = np.repeat(np.arange(length[0]), reaching[1:])
        word = np.arange(len(depth)) - np.repeat(np.cumsum(reaching[1:]) - reaching[1:], reaching[1:])
        node, starts, ends, found, taken = np.zeros(len(depth), dtype=np.int64), [], [], [], 0
        while len(node):
            edge = node << 8 | data[first[word] + depth + taken]
            at = np.minimum(np.searchsorted(pieces.edges, edge), len(pieces.edges) - 1)
            on = pieces.edges[at] == edge
            node, depth, word, taken = pieces.below[at[on]], depth[on], word[on], taken + 1
            piece = pieces.piece[node]
            real = piece >= 0
            starts.append(self.level[depth[real]] + word[real])
            ends.append(self.level[depth[real] + taken] + word[real])
            found.append(piece[real])
            more = depth + taken < length[word]
            node, depth, word = node[more], depth[more], word[more]
        end = np.concatenate(ends)
        by_end = np.argsort(end, kind="stable")
        self.start, self.end, self.piece = np.concatenate(starts)[by_end], end[by_end], np.concatenate(found)[by_end]
        self.arriving = np.searchsorted(self.end, np.arange(self.level[-1] + 1))

    def _steps(self) -> Iterator[tuple[slice, slice]]:
        """For each depth from 1 its places and the pieces that end there."""
        for low, high in zip(self.level[1:-1], self.level[2:]):
            yield slice(low, high), slice(self.arriving[low], self.arriving[high])

    def forward(self, logs: np.ndarray) -> np.ndarray:
        """Logarithm of the sum over all segmentations up to each place; single bytes are pieces, so every place is reached."""
        sums = np.zeros((self.level[-1], logs.shape[1]))
        for places, here in self._steps():
            sums[places] = np.logaddexp.reduceat(sums[self.start[here]] + logs[self.piece[here]], self.arriving[places] - here.start, axis=0)
        return sums

    def word_scores(self, logs: np.ndarray) -> np.ndarray:
        scores = np.empty((len(self.order), logs.shape[1]))
        scores[self.order] = self.forward(logs)[self.whole]
        return scores

    def expected(self, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, when word i stands counts[i] times (one column per language)."""
        sums, passing = self.forward(logs), np.zeros((self.level[-1], logs.shape[1]))
        passing[self.whole] = counts[self.order]
        uses = np.exp(sums[self.start] + logs[self.piece] - sums[self.end])  # the share of each piece in what reaches its end
        for _, here in reversed(list(self._steps())):
            uses[here] *= passing[self.end[here]]
            passing[self.start[here]] += uses[here]  # pieces with the same end have different starts
        return np.stack([np.bincount(self.piece, column, len(logs)) for column in uses.T], axis=1)


def _letters(text: str):
    """Lower-case words of letters and marks; everything else separates them."""
    return F.trim(F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{M}]+", " "))


def fit_languages(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang", id_col: str = "doc_id",
                  docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit piece probabilities to a sample of about ``docs_per_language`` labelled documents per language.

    Rows without language or text are left out.  The sample depends only on ids and the number of documents.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(id_col).alias("draw")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = read_pieces(vocabulary)
    if not languages:
        return LanguageModel([], pieces, np.zeros((pieces.size, 0)))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, docs_per_language / sizes[name]))])
    sample = labelled.where(F.pmod("draw", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    words = settled(sample.select("lang", F.explode(F.split(_letters("text"), " ")).alias("word")).where("word != ''")
                    .groupBy("word", "lang").count())
    probabilities = np.full((pieces.size, len(languages)), 1 / pieces.size)
    for _ in range(FIT_ROUNDS):
        uses = np.full(probabilities.shape, SMOOTHING)
        for r in words.mapInArrow(_uses(languages, pieces, probabilities), "lang int, piece int, n double").groupBy(
                "lang", "piece").agg(F.sum("n").alias("n")).collect():
            uses[r.piece, r.lang] += r.n
        probabilities = uses / uses.sum(axis=0)
    return LanguageModel(languages, pieces, probabilities)


def _uses(languages: list[str], pieces: Pieces, probabilities: np.ndarray):
    """Expected piece counts of (word, lang, count) rows, summed per batch."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log(probabilities)
        for batch in batches:
            spoken = np.array([languages.index(x) for x in batch.column(1).to_pylist()], dtype=np.int64)
            counts = np.zeros((len(batch), len(languages)))
            counts[np.arange(len(batch)), spoken] = batch.column(2).to_numpy()
            uses = np.zeros(probabilities.shape)
            for first, words in portions(batch.column(0), LATTICE_BYTES):
                uses += _Lattice(words, pieces).expected(logs, counts[first:first + len(words)])
            piece, of = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(of.astype(np.int32)), pa.array(piece.astype(np.int32)), pa.array(uses[piece, of])],
                                             names=["lang", "piece", "n"])
    return read


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, in place of any columns of these names.

    The score is the probability of the language given the whole text, all languages being equally likely beforehand;
    ties go to the first in alphabetical order.  Texts that are null or have no letter get ``und`` with score 0.
    """
    names = np.array(model.languages or [UNDETERMINED], dtype=object)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def judge(part: pa.Array) -> pa.Array:
            words, index, offsets = distinct_words(part)
            known = np.diff(offsets) > 0 if model.languages else np.zeros(len(part), dtype=bool)
            if not known.any():
                return _judged([UNDETERMINED] * len(part), np.zeros(len(part)))
            total = sums_per_text(model.word_scores(words)[index], offsets)
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return _judged(np.where(known, names[best], UNDETERMINED).tolist(), np.where(known, score, 0.0))
        return in_portions(texts, PORTION_BYTES, judge)

    spoken = F.when(F.col(text).rlike(r"\p{L}"), _letters(text))  # marks alone say nothing
    packed = docs.select(F.struct("*").alias("doc"), F.arrow_udf(predict, "lang_pred string, score double")(spoken).alias("said"))
    return packed.select(*with_results(docs, "doc", {c: F.col("said")[c] for c in ("lang_pred", "score")}))


def _judged(names: list[str], scores: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from fitting: a quarter of all ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()), tokenizer_file(BYTE_RANKS))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
