"""Count the tokens that a unigram tokenizer would make of each text, without making them.

An Aho-Corasick automaton lists every vocabulary piece in a word.  For each position
the best score so far and its number of pieces are kept, nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.tables import with_results
from rankwise.llm.vocabulary import PIECE_MODEL, distinct_words, in_portions, sums_per_text, tokenizer_file
from rankwise.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
PORTION_BYTES = 16 << 20


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with unigram scores: log-probabilities by Zipf's law of their order.

    Scores are multiples of 1/1024, so that sums are exact and ties are true ties.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = [p for p in map(model.id_to_piece, normal) if SPACE not in p[1:]]
    total = log(sum(1 / (n + 2) for n in range(len(pieces))))
    return {p: round(1024 * (-log(n + 2) - total)) / 1024 for n, p in enumerate(pieces)}


class PieceCounter:
    """Number of pieces in the best segmentation of a word.

    Of equally good segmentations, the one whose last piece is longer wins, at every position.
    A character without a piece costs the lowest score less 10 and counts one token per UTF-8 byte.
    """

    def __init__(self, pieces: dict[str, float]):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._known = {p for p in pieces if len(p) == 1}
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY

    def __call__(self, word: str) -> int:
        text = SPACE + word
        best, count = [0.0], [0]
        matches = self._automaton.iter(text)
        end, found = next(matches, (len(text), None))
        for at, char in enumerate(text):
            top, pieces = None, 0
            while end == at:  # the longest match at an end comes first
                length, score = found
                score += best[at + 1 - length]
                if top is None or score > top:
                    top, pieces = score, count[at + 1 - length] + 1
                end, found = next(matches, (len(text), None))
            if char not in self._known and (top is None or best[at] + self._unknown > top):
                top, pieces = best[at] + self._unknown, count[at] + len(char.encode())
            best.append(top)
            count.append(pieces)
        return count[-1]


def count_tokens(docs: DataFrame, pieces: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) to ``docs``, in place of any column of that name.

    Words are separated by white space and start with a space mark; no piece reaches over two words,
    so every distinct word of a batch is segmented once.  Null and empty texts have 0 tokens.
    """
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(pieces)

        def count(part: pa.Array) -> pa.Array:
            words, index, offsets = distinct_words(part)
            sizes = np.fromiter((counter(w) for w in words.to_pylist()), dtype=np.int64, count=len(words))
            return pa.array(sums_per_text(sizes[index], offsets), pa.int64())
        return in_portions(texts, PORTION_BYTES, count)

    packed = docs.select(F.struct("*").alias("doc"), F.arrow_udf(counts, "bigint")(F.col(text)).alias("n"))
    return packed.select(*with_results(docs, "doc", {"n_tokens": F.col("n")}))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token counts of all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return count_tokens(docs, read_pieces(tokenizer_file(PIECE_MODEL))).select("doc_id", "source", "n_tokens")
