"""Find stretches of text that repeat with a period, and cut them down to one period.

A *run* is a stretch of words with smallest period q (words q apart are the same) that has at least 24 words
and three periods, and that no neighbouring word extends.  Runs are found by internal pattern matching:

1. Blocks of 1, 2, 4, ... words get names: equal blocks of one document have equal names.  The names sort the
   positions of the corpus so that equal blocks stand side by side, as in a suffix array.
2. A run of period q from L up to 2L holds a block that begins at a multiple of L, and the same block q words on.
   So every such block asks for its occurrences in the next window, with a wavelet tree over the sorted positions.
3. The occurrences in a window make an arithmetic progression.  Its ends are candidate periods, and so
   are the distances between the edges of the two stretches that repeat with the progression's step.
4. Each candidate is extended both ways as far as words q apart are the same.

Everything is exact: names are compared, never hashes.  All documents of a few megabytes are handled at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.tables import with_results
from rankwise.llm.term_matrix import plain_spaces
from rankwise.llm.vocabulary import distinct_words, in_portions

LEAST_WORDS = 24
LEAST_PERIODS = 3
PORTION_BYTES = 4 << 20
_FIRST_LEVEL = 3  # blocks of 8 words: every run of 24 words holds one that begins at a multiple of 8, and its next copy
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Positions:
    """A wavelet tree: counts and orders the values in any slice of a list."""

    def __init__(self, values: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            high = (values >> bit) & 1 == 1
            self._levels.append((bit, np.concatenate([[0], np.cumsum(~high)])))
            values = np.concatenate([values[~high], values[high]])

    def below(self, first: np.ndarray, last: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of [first, last) are below ``limit``."""
        count = np.zeros(len(first), dtype=np.int64)
        for bit, low in self._levels:
            high, left, right = (limit >> bit) & 1 == 1, low[first], low[last]
            count += np.where(high, right - left, 0)
            first = np.where(high, low[-1] + first - left, left)
            last = np.where(high, low[-1] + last - right, right)
        return count

    def nth(self, first: np.ndarray, last: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value of [first, last) that has ``n`` smaller ones beside it."""
        value = np.zeros(len(first), dtype=np.int64)
        for bit, low in self._levels:
            left, right = low[first], low[last]
            high = n >= right - left
            value += np.where(high, 1 << bit, 0)
            n = np.where(high, n - (right - left), n)
            first = np.where(high, low[-1] + first - left, left)
            last = np.where(high, low[-1] + last - right, right)
        return value


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and size of the group of equal keys around each place of a sorted list."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(keys)))
    return np.repeat(first, size), np.repeat(size, size)


class _Blocks:
    """Names of all blocks of 1, 2, 4, ... words, and where copies of a block stand.

    A name is the first place that the copies of the block take in the list of sorted positions.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = np.argsort(words, kind="stable")
        first, size = _groups(words[order])
        places, many = np.arange(n), size > 1
        name = np.full(n + 1, -1, dtype=np.int64)
        name[order] = first
        self.names, asking = [name.astype(np.int32)], []
        kept = np.zeros(0, np.int64)
        while many.any():
            places, length = places[many], 1 << (len(self.names) - 1)
            own = order[places]
            if len(self.names) - 1 >= _FIRST_LEVEL:
                if not asking:
                    kept = places
                at = own % length == 0
                asking.append((own[at], name[own[at]], size[many][at], np.full(at.sum(), length)))
            after = own + length
            key = name[own] * (2 * n + length) + np.where(after < n, name[np.minimum(after, n)], after)
            turn = np.argsort(key, kind="stable")
            order[places] = own[turn]
            first, size = _groups(key[turn])
            many = size > 1
            name[order[places]] = places[first]
            self.names.append(name.astype(np.int32))
        self.positions = _Positions(order[kept], n.bit_length())
        start, first, size, length = (np.concatenate(x) for x in zip(*asking)) if asking else [np.zeros(0, np.int64)] * 4
        first = np.searchsorted(kept, first)
        self.asking = start, first, first + size, length

    def same_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on are the same as those from ``b`` on."""
        done = np.zeros(len(a), dtype=np.int64)
        for level, name in reversed(list(enumerate(self.names))):
            done += np.where(name[a + done] == name[b + done], 1 << level, 0)
        return done

    def same_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` are the same as those before ``b``; ``a`` is smaller."""
        done = np.zeros(len(a), dtype=np.int64)
        for level, name in reversed(list(enumerate(self.names))):
            step = done + (1 << level)
            done = np.where((a >= step) & (name[np.maximum(a - step, 0)] == name[np.maximum(b - step, 0)]), step, done)
        return done

    def periodic(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the stretch around ``at`` in which words ``period`` apart are the same begins and ends."""
        return at - self.same_before(at, at + period), at + period + self.same_after(at, at + period)


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in a list of word numbers, by start, then period.

    Documents are told apart by having no number in common.
    """
    blocks = _Blocks(words)
    start, first, last, length = blocks.asking
    short = length == 1 << _FIRST_LEVEL  # the shortest blocks also look for periods below their own length
    at, first, last = (np.concatenate([x, x[short]]) for x in (start, first, last))
    near = np.concatenate([start + length, start[short] + 1])
    far = np.concatenate([start + 2 * length, start[short] + length[short]])
    before, until = (blocks.positions.below(first, last, np.minimum(x, len(words))) for x in (near, far))
    some = until > before
    at, first, last, before, until = (x[some] for x in (at, first, last, before, until))
    nearest, farthest = blocks.positions.nth(first, last, before), blocks.positions.nth(first, last, until - 1)
    row = until - before > 2
    step = blocks.positions.nth(first[row], last[row], before[row] + 1) - nearest[row]
    edges, next_edges = blocks.periodic(at[row], step), blocks.periodic(nearest[row], step)
    at, period = (np.concatenate(x) for x in ((at, at, at[row], at[row]), (
        nearest - at, farthest - at, next_edges[0] - edges[0], next_edges[1] - edges[1])))
    fits = (period > 0) & (at + period < len(words))
    at, period = np.unique(np.stack([at[fits], period[fits]]), axis=1)
    begin, end = blocks.periodic(at, period)
    long = end - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    runs = np.stack([begin, end, period])[:, long]
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], dtype=bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)  # multiples of the period span the same words
    begin, end, period = runs[:, new]
    order = np.lexsort([period, begin])
    return begin[order], end[order], period[order]


def _collapsed(texts: pa.Array) -> pa.Array:
    """Runs of each text, and the text without what repeats in them."""
    words, index, offsets = distinct_words(plain_spaces(texts), at_spaces=True)
    owner = np.repeat(np.arange(len(texts)) * max(1, len(words)), np.diff(offsets))
    begin, end, period = find_runs(owner + index)
    edges = np.zeros(len(index) + 1, dtype=np.int64)
    np.add.at(edges, begin + period, 1)
    np.add.at(edges, end, -1)
    kept = np.cumsum(edges[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
    left = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.take(pa.array(index[kept])))
    of = np.searchsorted(offsets, begin, "right") - 1
    found = pa.StructArray.from_arrays([pa.array(x) for x in (begin - offsets[of], end - begin, period)], fields=list(_RUN))
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)), found)
    return pa.StructArray.from_arrays([runs, pc.binary_join(left, pa.scalar(" ", words.type)).cast(pa.string())], names=["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``, in place of any columns of these names.

    ``runs`` lists ``start, length, period`` of every run by start, then period, in words counted from 0.  ``collapsed`` has the
    words of the text, joined by one space, without those that a run holds after its first period.
    Null and empty texts have no runs and an empty ``collapsed``.  A text is handled in one piece, however long it is.
    """
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_portions(texts, PORTION_BYTES, _collapsed)

    found = F.arrow_udf(find, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    packed = docs.select(F.struct("*").alias("doc"), found(F.col(text)).alias("found"))
    return packed.select(*with_results(docs, "doc", {c: F.col("found")[c] for c in ("runs", "collapsed")}))


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, the first of equals; null if there is none."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document of ``doc_id, text``: the number of runs, the most repeated one, and checksums of all runs and of the collapsed text."""
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return (collapse_runs(docs.select("doc_id", "text"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), most_repeated(F.col("runs")).alias("best"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
