"""Group documents whose word shingles are nearly the same, by a chosen-path similarity join.

Each document carries a fixed number of minwise tokens.  A tree sorts documents into nodes: at a
node every document moves on to the child named by one of its tokens, and sometimes to a second
one, so that two documents of the wanted similarity are expected to share a child however deep
the tree gets.  Nodes that are small are compared pair by pair, larger ones branch again.
Several independent trees bring the share of similar pairs that never meet close to zero.

Tokens only propose groups.  Within a proposed group, links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.components import connected_components
from rankwise.llm.tables import settled, with_results
from rankwise.llm.words import RangeHash, find_words, mix, portions
from rankwise.sources.tables import read_table

TOKENS = 64
TREES = 12
DEPTH = 6
SMALL_NODE = 64
CELL_SHINGLES = 1_000_000
PORTION_BYTES = 4 << 20
_TOKEN_SEEDS = np.random.default_rng(11).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each text's begin."""
    words = find_words(texts, lower=True)
    offsets = words.offsets
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.arange(len(text))
    at = at[(at + width <= offsets[text + 1]) | (at == offsets[text])]
    values = RangeHash(words.hashes())(at, np.minimum(at + width, offsets[text[at] + 1]))
    bounds = np.searchsorted(text[at], np.arange(len(texts) + 1))
    for first, last in zip(bounds[:-1], bounds[1:]):
        values[first:last].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _describe(width: int):
    """Set size, a key that equal sets share, and the minwise tokens (32 bits each) of every text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column(2), PORTION_BYTES):
                values, bounds = shingle_sets(texts, width)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                key = np.zeros(len(texts), dtype=np.uint64)
                tokens = np.zeros((len(texts), TOKENS), dtype=np.uint32)
                if len(full):
                    key[full] = mix(np.add.reduceat(mix(values), bounds[full]) + size[full].astype(np.uint64))
                    for i, seed in enumerate(_TOKEN_SEEDS):
                        ranked = ((values * seed) >> np.uint64(32)).astype(np.uint32)
                        tokens[full, i] = np.minimum.reduceat(ranked, bounds[full])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, len(texts)) for i in (0, 1)), pa.array(size, pa.int64()),
                     pa.array(key.view(np.int64)), _binary(tokens)],
                    names=["row", "doc_id", "n_shingles", "key", "tokens"])
    return describe


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    fixed = pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])
    return fixed.cast(pa.binary())


def _matrix(column: pa.Array, kind: type, width: int = TOKENS) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), width)


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Children of (node, key, tokens): one per document, and a second one at a quarter of the nodes."""
    for batch in batches:
        node = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        key, tokens = batch.column(1).to_numpy(zero_copy_only=False), _matrix(batch.column(2), np.uint32)
        for turn in (0, 1):
            draw = mix(node + np.uint64(turn + 1))
            rows = np.flatnonzero(draw >> np.uint64(62) == 0) if turn else np.arange(len(node))
            place = (draw[rows] % np.uint64(TOKENS)).astype(np.int64)
            named = (np.uint64(turn * TOKENS) + place.astype(np.uint64) << np.uint64(32)) | tokens[rows, place]
            yield pa.RecordBatch.from_arrays([pa.array(mix(node[rows] ^ mix(named)).view(np.int64)), pa.array(key[rows])],
                                             names=["node", "key"])


class _Groups:
    """Disjoint sets of the integers below ``n``."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def _compare_tokens(least: int):
    """Compare all documents of each small node on a byte of every token; rows are sorted by node."""
    def compare(node: np.ndarray, key: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        groups, links = _Groups(len(node)), []
        rows = np.arange(len(node))
        for step in range(1, len(node)):
            rows = rows[rows + step < len(node)]
            rows = rows[node[rows] == node[rows + step]]
            if not len(rows):
                break
            alike = rows[(tokens[rows] == tokens[rows + step]).sum(axis=1) >= least]
            links += [(i, i + step) for i in alike.tolist() if groups.join(i, i + step)]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(key[a]), pa.array(key[b])], names=["a", "b"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            part = [batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False),
                    _matrix(batch.column(2), np.uint8)]
            part = [np.concatenate(x) for x in zip(held, part)] if held else part
            whole = int(np.searchsorted(part[0], part[0][-1])) if len(part[0]) else 0
            held = [x[whole:] for x in part]
            yield compare(*(x[:whole] for x in part))
        if held:
            yield compare(*held)
    return read


def _proposals(sets: DataFrame, similarity: float, trees: int) -> DataFrame:
    """Links between set keys that the trees propose; enough to connect all that may be similar."""
    least = ceil(TOKENS * similarity - 4 * sqrt(TOKENS * similarity * (1 - similarity)))
    roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees))).alias("node")
    parents = sets.select(roots, "key", "tokens")
    small, links = None, None
    for level in range(DEPTH):
        children = parents.mapInArrow(_branch, "node long, key long")
        sizes = children.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        members = settled(children.join(sizes, "node"))
        part = members.where(F.col("n") <= SMALL_NODE).select("node", "key")
        small = part if small is None else small.union(part)
        large = members.where(F.col("n") > SMALL_NODE).select("node", "key")
        if large.isEmpty():
            break
        parents = large.join(sets.select("key", "tokens"), "key").select("node", "key", "tokens")
    else:
        # Documents that still agree after so many tokens are mostly copies: propose them as one group.
        first = large.groupBy("node").agg(F.min("key").alias("b"))
        links = large.join(first, "node").select(F.col("key").alias("a"), "b")
    bytes_of_tokens = sets.select("key", F.col("sketch"))
    close = (small.join(bytes_of_tokens, "key").select("node", "key", "sketch")
             .repartition("node").sortWithinPartitions("node").mapInArrow(_compare_tokens(least), "a long, b long"))
    return close if links is None else close.union(links)


def _confirm(width: int, similarity: float):
    """Links within one cell: enough pairs at or over ``similarity`` to connect all such pairs.

    Documents that already share a label, or that a link has connected, are not compared.
    """
    share = Fraction(str(similarity))

    def group(keys, labels, ids, bounds) -> Iterator[tuple[int, int]]:
        size = np.diff(bounds)
        groups, first = _Groups(len(keys)), {}
        for i, label in enumerate(labels):
            groups.join(i, first.setdefault(label, i))
        seen = np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=bool)
        for i in range(len(keys) - 1):
            end = int(np.searchsorted(size, size[i] * share.denominator // share.numerator, "right"))
            root = groups.find(i)
            others = [j for j in range(i + 1, end) if groups.find(j) != root]
            if not others:
                continue
            own = ids[bounds[i]:bounds[i + 1]]
            seen[own] = True
            if len(others) * 4 > end - i:
                common = np.add.reduceat(seen[ids[bounds[i + 1]:bounds[end]]], bounds[i + 1:end] - bounds[i + 1], dtype=np.int64)
                common = common[np.array(others) - i - 1]
            else:
                common = np.array([np.count_nonzero(seen[ids[bounds[j]:bounds[j + 1]]]) for j in others])
            seen[own] = False
            union = size[i] + size[others] - common
            for j in np.array(others)[common * share.denominator >= union * share.numerator].tolist():
                if groups.join(i, j):
                    yield keys[i], keys[j]

    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, labels, parts = (table[c].to_numpy() for c in ("key", "label", "part"))
        values, bounds = shingle_sets(table["text"].combine_chunks() if table["text"].num_chunks > 1 else table["text"].chunk(0), width)
        size = np.diff(bounds)
        order = np.lexsort((size, parts))
        edges = np.flatnonzero(np.concatenate([[True], np.diff(parts[order]) != 0, [True]]))
        links = []
        for first, last in zip(edges[:-1], edges[1:]):
            rows = order[first:last]
            ids = np.unique(np.concatenate([values[bounds[r]:bounds[r + 1]] for r in rows]), return_inverse=True)[1]
            links += group(keys[rows].tolist(), labels[rows].tolist(), ids, np.concatenate([[0], np.cumsum(size[rows])]))
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return confirm


def _links(texts: DataFrame, sets: DataFrame, width: int, similarity: float, trees: int, cell_shingles: int) -> DataFrame:
    """Confirmed links between set keys."""
    proposed = connected_components(_proposals(sets, similarity, trees)).withColumnsRenamed({"node": "key", "component": "part"})
    members = settled(proposed.join(sets.select("key", "row", "n_shingles"), "key"))
    parts = members.groupBy("part").agg(F.sum("n_shingles").alias("weight")).select(
        "part", F.ceil(F.col("weight") / cell_shingles).alias("cells"))
    bins = ceil((members.agg(F.sum("n_shingles")).first()[0] or 0) / cell_shingles * 2) + 1
    # Small groups share a cell; a large one is dealt over several, each with the group's first member.
    home = F.pmod(F.xxhash64("key"), F.col("cells"))
    placed = members.join(parts, "part").withColumn("block", F.explode(
        F.when(F.col("key") == F.col("part"), F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).otherwise(F.array(home))))
    cell = F.when(F.col("cells") == 1, F.pmod(F.xxhash64("part"), F.lit(bins))).otherwise(F.xxhash64("part", "block"))
    placed = placed.select("row", "key", "part", F.col("key").alias("label"), cell.alias("cell"))
    confirm = _confirm(width, similarity)
    links = settled(_in_cells(placed, texts, confirm))
    large = members.join(parts.where("cells > 1"), "part")
    if large.isEmpty():
        return links
    # Members of a large group outside its largest confirmed component meet every block of the group.
    labels = connected_components(links.union(members.select("key", "key")))
    large = large.join(labels.select(F.col("node").alias("key"), F.col("component").alias("label")), "key")
    main = (large.groupBy("part", "label").agg(F.count("*").alias("n")).groupBy("part")
            .agg(F.max_by("label", F.struct("n", "label")).alias("main")))
    large = settled(large.join(main, "part").withColumn("block", home))
    rest = large.where("label != main")
    turns = rest.groupBy("part").agg(F.ceil(F.sum("n_shingles") / cell_shingles).alias("turns"))
    rest = rest.join(turns, "part").select(
        "row", "key", "part", "label", F.pmod(F.xxhash64(F.lit(1), "key"), F.col("turns")).alias("turn"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("block"))
    every = large.join(turns, "part").select(
        "row", "key", "part", "label", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"), "block")
    grid = rest.union(every).distinct().select("row", "key", "part", "label", F.xxhash64("part", "block", "turn").alias("cell"))
    return links.union(_in_cells(grid, texts, confirm))


def _in_cells(placed: DataFrame, texts: DataFrame, confirm) -> DataFrame:
    rows = placed.join(texts, "row").select("cell", "part", "key", "label", "text")
    return rows.groupBy("cell").applyInArrow(confirm, "a long, b long")


def _grouped(docs: DataFrame, width: int, similarity: float, trees: int, cell_shingles: int,
             text: str, id_col: str) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, first_row`` for each document."""
    texts = docs.select(F.xxhash64(id_col, text).alias("row"), F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = settled(texts.mapInArrow(
        _describe(width), f"row long, doc_id {id_type}, n_shingles long, key long, tokens binary"))
    sets = settled(described.where("n_shingles > 0").groupBy("key").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.max(F.struct("n_shingles", "tokens")).alias("set"))
        .select("key", "first", F.col("first.row").alias("row"), "set.n_shingles", "set.tokens", _low_bytes("set.tokens").alias("sketch")))
    links = _links(texts.select("row", "text"), sets, width, similarity, trees, cell_shingles)
    labels = connected_components(links).withColumnRenamed("node", "key")
    grouped = sets.select("key", "first").join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = grouped.groupBy("component").agg(F.min("first").alias("head"))
    heads = grouped.select("key", "component").join(first, "component").select("key", "head")
    own = F.struct("doc_id", "row")
    return described.select("row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key")).join(
        heads, "key", "left").withColumn("head", F.coalesce("head", own)).select(
        "row", "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id"), F.col("head.row").alias("first_row"))


def _low_bytes(tokens: str):
    """The lowest byte of each 32-bit token."""
    return F.unhex(F.regexp_replace(F.hex(tokens), "(..)......", "$1"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8, trees: int = TREES,
                          cell_shingles: int = CELL_SHINGLES, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case; a document's set
    holds its distinct sequences of ``width`` words (all of its words, if fewer).  Documents are
    linked when their sets' Jaccard similarity is at least ``similarity``; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document with that id.  Null and empty
    texts have no shingles and are linked with nothing; equal sets are always linked.  Sets are
    known by 64-bit hashes.
    """
    rows = _grouped(docs, width, similarity, trees, cell_shingles, text, id_col)
    return rows.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, text: str = "text",
                         id_col: str = "doc_id") -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id, with all of its columns.

    Rows without words are all kept, but for exact repeats of id and text.
    """
    rows = _grouped(docs, width, similarity, TREES, CELL_SHINGLES, text, id_col)
    kept = rows.where("row = first_row").select("row").distinct()
    packed = docs.select(F.xxhash64(id_col, text).alias("row"), F.struct("*").alias("doc"))
    return packed.join(kept, "row").dropDuplicates(["row"]).select(*with_results(docs, "doc", {}))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by sequences of two words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=2)
