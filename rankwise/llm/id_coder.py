"""An adaptive range coder for token ids that works on many blocks at once.

Every block starts with an empty model and can be read by itself.  Within a block, three
predictions are weighed by how often each was right so far:

* order 2: the id that last followed the same two ids,
* order 1: the id that last followed the same id,
* order 0: the sizes of ids so far; an id's lower bits are taken to be even.

Blocks are coded side by side: step n handles the n-th id of all blocks with numpy.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

BLOCK_IDS = 2048
LARGEST_ID = 65_534
SLOTS = 2048
TOP, BOTTOM, WORD = np.uint64(1 << 24), np.uint64(1 << 16), np.uint64(0xFFFFFFFF)
BYTE = np.uint64(8)
HEADER = struct.Struct("<III")  # ids, bytes, checksum of the ids


class _Counts:
    """Adaptive frequencies of a few symbols, one table per block and context."""

    def __init__(self, tables: int, start: list[int], gain: int):
        self.counts, self.gain = np.tile(np.array(start, dtype=np.uint64), (tables, 1)), np.uint64(gain)

    def ranges(self, tables: np.ndarray) -> np.ndarray:
        """Upper ends of the symbols' shares; the last is the total."""
        return np.cumsum(self.counts[tables], axis=1)

    def learn(self, tables: np.ndarray, symbols: np.ndarray, totals: np.ndarray) -> None:
        self.counts[tables, symbols] += self.gain
        full = tables[totals > 8000]
        if len(full):
            self.counts[full] = (self.counts[full] >> np.uint64(1)) | np.uint64(1)


class _Model:
    """What each block has seen so far."""

    def __init__(self, blocks: int):
        self.after_one = np.zeros((blocks, SLOTS), dtype=np.int32)
        self.after_two = np.zeros((blocks, SLOTS), dtype=np.int32)
        self.last = np.zeros((2, blocks), dtype=np.int64)
        self.orders = _Counts(2 * blocks, [2, 2, 4], 24)
        self.sizes = _Counts(blocks, [1] * 16, 24)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids foreseen by order 2 and order 1, and the table that weighs the orders."""
        one, two = self.last[0, rows], self.last[1, rows]
        self.slot_one, self.slot_two = one * 40503 % 65537 % SLOTS, (one * 40503 + two * 30011) % 65537 % SLOTS
        by_two, by_one = self.after_two[rows, self.slot_two], self.after_one[rows, self.slot_one]
        return by_two, by_one, 2 * rows + (by_two == by_one)

    def learn(self, rows: np.ndarray, ids: np.ndarray) -> None:
        self.after_one[rows, self.slot_one] = self.after_two[rows, self.slot_two] = ids
        self.last[1, rows], self.last[0, rows] = self.last[0, rows], ids


class _Coder:
    """Range coder state of all blocks; ``code`` is set when reading."""

    def __init__(self, blocks: int, data: np.ndarray):
        self.low = np.zeros(blocks, dtype=np.uint64)
        self.range = np.full(blocks, WORD)
        self.at = np.zeros(blocks, dtype=np.int64)
        self.data, self.code = data, None

    def start_reading(self) -> None:
        self.code = np.zeros_like(self.low)
        for _ in range(4):
            self._take(np.arange(len(self.low)))

    def _take(self, rows: np.ndarray) -> None:
        self.code[rows] = ((self.code[rows] << BYTE) & WORD) | self.data[rows, self.at[rows]]
        self.at[rows] += 1

    def value(self, rows: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Where in 0 .. total - 1 the next symbol of each block lies."""
        return np.minimum((self.code[rows] - self.low[rows]) // (self.range[rows] // totals), totals - np.uint64(1))

    def narrow(self, rows: np.ndarray, first: np.ndarray, share: np.ndarray, totals: np.ndarray) -> None:
        """Code the symbol with ``share`` of the total after ``first``, then move settled bytes out."""
        part = self.range[rows] // totals
        low, width = self.low[rows] + part * first, part * share
        self.low[rows], self.range[rows] = low, width
        while True:
            settled = (low ^ (low + width)) < TOP
            move = np.flatnonzero(settled | (width < BOTTOM))
            if not len(move):
                return
            rows, low, width = rows[move], low[move], np.where(settled[move], width[move], (~low[move] + np.uint64(1)) & (BOTTOM - np.uint64(1)))
            if self.code is None:
                self.data[rows, self.at[rows]] = low >> np.uint64(24)
                self.at[rows] += 1
            else:
                self._take(rows)
            low, width = (low << BYTE) & WORD, width << BYTE
            self.low[rows], self.range[rows] = low, width


def _share(ends: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    each = np.arange(len(symbols))
    first = np.where(symbols > 0, ends[each, symbols - 1], np.uint64(0))
    return first, ends[each, symbols] - first


def _run(coder: _Coder, ids: np.ndarray, sizes: np.ndarray) -> None:
    """Write ``ids`` (one row per block, longest first), or fill them in when the coder is reading."""
    model, reading = _Model(len(sizes)), coder.code is not None
    for step in range(int(sizes[0]) if len(sizes) else 0):
        rows = np.arange(np.searchsorted(-sizes, -step, "left"))
        by_two, by_one, table = model.predict(rows)
        ends = model.orders.ranges(table)
        if reading:
            order = (coder.value(rows, ends[:, -1])[:, None] >= ends).sum(axis=1)
            found = np.where(order == 0, by_two, by_one).astype(np.int64)
        else:
            found = ids[rows, step]
            order = np.where(found == by_two, 0, np.where(found == by_one, 1, 2))
        coder.narrow(rows, *_share(ends, order), ends[:, -1])
        model.orders.learn(table, order, ends[:, -1])
        new = np.flatnonzero(order == 2)
        if len(new):
            ends = model.sizes.ranges(new)
            size = ((coder.value(new, ends[:, -1])[:, None] >= ends).sum(axis=1) if reading
                    else np.frexp((found[new] + 1).astype(float))[1] - 1)
            coder.narrow(new, *_share(ends, size), ends[:, -1])
            model.sizes.learn(new, size, ends[:, -1])
            span = np.uint64(1) << size.astype(np.uint64)
            rest = coder.value(new, span) if reading else (found[new] + 1).astype(np.uint64) - span
            coder.narrow(new, rest, np.ones_like(rest), span)
            found[new] = (rest + span).astype(np.int64) - 1
        if reading:
            ids[rows, step] = found
        model.learn(rows, found)


def encode_ids(ids: np.ndarray) -> bytes:
    """Code ids (0 to 65,534) in blocks, each with its number of ids, number of bytes and checksum."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= LARGEST_ID:
        raise ValueError(f"ids must be between 0 and {LARGEST_ID}")
    blocks = -(-len(ids) // BLOCK_IDS)
    sizes = np.minimum(BLOCK_IDS, len(ids) - np.arange(blocks) * BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, dtype=np.int64)
    padded[:len(ids)] = ids
    coder = _Coder(blocks, np.zeros((blocks, BLOCK_IDS * 6 + 16), dtype=np.uint8))
    _run(coder, padded.reshape(blocks, BLOCK_IDS), sizes)
    out = []
    for i, size in enumerate(sizes.tolist()):
        body = coder.data[i, :coder.at[i]].tobytes() + int(coder.low[i]).to_bytes(4, "big")
        out += [HEADER.pack(size, len(body), crc32(padded[i * BLOCK_IDS:i * BLOCK_IDS + size].astype("<u4").tobytes())), body]
    return b"".join(out)


def decode_ids(data: bytes) -> np.ndarray:
    """Ids of coded blocks; raises ValueError if a checksum does not fit."""
    at, headers, bodies = 0, [], []
    while at < len(data):
        headers.append(HEADER.unpack_from(data, at))
        at += HEADER.size + headers[-1][1]
        bodies.append(data[at - headers[-1][1]:at])
    coded = np.zeros((len(bodies), max(map(len, bodies), default=0) + 8), dtype=np.uint8)
    for row, body in zip(coded, bodies):
        row[:len(body)] = np.frombuffer(body, dtype=np.uint8)
    sizes = np.array([h[0] for h in headers], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    ids = np.zeros((len(sizes), int(sizes.max()) if len(sizes) else 0), dtype=np.int64)
    coder = _Coder(len(sizes), coded[order])
    coder.start_reading()
    _run(coder, ids, sizes[order])
    rows = [None] * len(sizes)
    for place, i in enumerate(order):
        rows[i] = ids[place, :sizes[i]].astype(np.uint32)
        if crc32(rows[i].astype("<u4").tobytes()) != headers[i][2]:
            raise ValueError(f"block {i} is damaged")
    return np.concatenate(rows) if rows else np.zeros(0, np.uint32)
