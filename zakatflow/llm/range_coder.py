"""Adaptive range coding of token ids in blocks that stand alone.

A block's ids are laid out as lanes of neighbouring ids that are coded side by
side with numpy. Every id is predicted by three orders at once: its frequency in
the block so far (order 0), the id last seen after the id before it (order 1) and
after the two before it (order 2). The three are mixed with weights learnt from how
often each was right at its present confidence. Encoder and decoder make the same
predictions from the same past; every block starts from nothing.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids that a lane codes one after the other.
STEPS = 256
#: Bits of the order-0 frequencies, of the mixing weights, and of the order-2 table's index.
FREQUENCY_BITS, WEIGHT_BITS, TABLE_BITS = 18, 10, 18
SURE = 3
U = np.uint64
HEADER = "<4sIIII"
MAGIC = b"TIB1"
#: By 16 * trust in order 1 + 4 * trust in order 2 + (order 1 right) + 2 * (order 2 right): how each trust
#: changes, and whether its guess gives way to the id that came.
CASES = np.arange(4 * (SURE + 1) ** 2)
LEVELS, RIGHT = (CASES >> 4, CASES >> 2 & SURE), (CASES & 1, CASES >> 1 & 1)
CHANGES = [np.where(right, np.minimum(level + 1, SURE), np.maximum(level - 1, 0)) - level for level, right in zip(LEVELS, RIGHT)]
KINDS = np.array([[1, 0, 0], [1, 1, 0], [1, 0, 1], [1, 0, 1]])  # by the last two: seen, only order 1 right, order 2 right
GIVES_WAY = [(level == 0) & (right == 0) for level, right in zip(LEVELS, RIGHT)]


class Predictor:
    """What the ids so far say about the next id of every lane."""

    def __init__(self, vocabulary: int) -> None:
        self.counts = np.zeros(vocabulary, np.int64)
        self.fresh: list[np.ndarray] = []
        # Each entry is (SURE + 1) * the guessed id + the trust in it.
        self.tables = [np.zeros(vocabulary, np.int64), np.zeros(1 << TABLE_BITS, np.int64)]
        self.judged = np.full((3, (SURE + 1) ** 2), [[16], [1], [1]], np.float64)  # seen, order 1 right, order 2 right
        self.step = 0
        self._refit()

    def _refit(self) -> None:
        """Order-0 frequencies of at least 1 that add up to a power of two."""
        if self.fresh:
            self.counts += np.bincount(np.concatenate(self.fresh), minlength=len(self.counts))
            self.fresh.clear()
        spare, total = (1 << FREQUENCY_BITS) - len(self.counts), max(int(self.counts.sum()), 1)
        self.frequency = 1 + (self.counts * spare / total).astype(np.int64)
        self.frequency[int(self.counts.argmax())] += (1 << FREQUENCY_BITS) - int(self.frequency.sum())
        self.below = np.concatenate([[0], np.cumsum(self.frequency)])
        self.at = None

    def predict(self, last: np.ndarray, before: np.ndarray) -> None:
        """Set the guesses of orders 1 and 2 and the weight of every order."""
        self.keys = last, (last * 40503 + before * 30011) & ((1 << TABLE_BITS) - 1)
        self.entries = [table[key] for table, key in zip(self.tables, self.keys)]
        self.guesses = [entry >> 2 for entry in self.entries]
        self.context = (self.entries[0] & SURE) * (SURE + 1) + (self.entries[1] & SURE)
        room = (1 << WEIGHT_BITS) - 8
        first, second = (self.judged[1:] / self.judged[0] * (room / 2)).astype(np.int64) * 2
        second = np.minimum(second, room)
        first = np.minimum(first, room - second)
        self.weights = [(first << FREQUENCY_BITS)[self.context], (second << FREQUENCY_BITS)[self.context]]
        self.rest = ((1 << WEIGHT_BITS) - first - second)[self.context]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids in the mixed distribution."""
        start, width = self.rest * self.below[ids], self.rest * self.frequency[ids]
        self.hits = [guess == ids for guess in self.guesses]
        for guess, hit, weight in zip(self.guesses, self.hits, self.weights):
            start += (ids > guess) * weight
            width += hit * weight
        return start, width

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the values."""
        if self.at is None:
            self.at = np.repeat(np.arange(len(self.frequency), dtype=np.int32), self.frequency)
        # Take out the weight that each guess adds to its interval; what is left lies in order 0.
        (first, second), (weight, other) = self.guesses, self.weights
        for start, extra in ((self.rest * self.below[first] + (second < first) * other, weight), (self.rest * self.below[second], other)):
            value = np.maximum(np.minimum(value, start), value - extra)
        return self.at[(value / self.rest).astype(np.int64)].astype(np.int64)  # exact: both are far below 2**53

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids whose intervals were asked for last."""
        self.fresh.append(ids)
        case = self.context * 4 + self.hits[0] + 2 * self.hits[1]
        self.judged += (np.bincount(case, minlength=len(CASES)).reshape(-1, 4) @ KINDS).T
        new = ids * (SURE + 1)
        for table, key, entry, change, gives_way in zip(self.tables, self.keys, self.entries, CHANGES, GIVES_WAY):
            table[key] = np.where(gives_way[case], new, entry + change[case])
        self.step += 1
        if self.step < 8 or self.step % 16 == 0:
            self._refit()


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """A block for ids below ``vocabulary`` (at most 2**17): header, words per lane, words."""
    lanes = max(1, -(-len(ids) // STEPS))
    table = np.zeros(lanes * STEPS, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, STEPS).T)
    model, each = Predictor(vocabulary), np.arange(lanes)
    low, span = np.zeros(lanes, U), np.full(lanes, ~U(0))
    words, used = np.zeros((2 * STEPS + 5, lanes), np.int32), np.ones(lanes, np.int64)  # word 0 takes no carry
    last = before = np.zeros(lanes, np.int64)

    def emit(who: np.ndarray) -> None:
        out = low[who]
        words[used[who], who] = out >> U(48)
        low[who] = out << U(16)
        used[who] += 1

    for now in table if len(ids) else ():
        model.predict(last, before)
        start, width = model.interval(now)
        unit = span >> U(FREQUENCY_BITS + WEIGHT_BITS)
        moved = low + unit * start.astype(U)
        carry = np.flatnonzero(moved < low)
        words[used[carry] - 1, carry] += 1
        low, span = moved, unit * width.astype(U)
        who = np.flatnonzero(span < U(1 << 48))
        while len(who):
            emit(who)
            span[who] = left = span[who] << U(16)
            who = who[left < U(1 << 48)]
        model.learn(now)
        last, before = now, last
    for _ in range(4):
        emit(each)
    words = words[: used.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> 16
    words, places = (words & 0xFFFF).astype("<u2").T, np.arange(len(words))
    body = used.astype("<u2").tobytes() + words[(places > 0) & (places < used[:, None])].tobytes()
    return struct.pack(HEADER, MAGIC, len(ids), vocabulary, zlib.crc32(np.asarray(ids, "<u4").tobytes()), zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block, as unsigned 32-bit integers. Raises ValueError if a checksum is wrong."""
    magic, n, vocabulary, ids_sum, body_sum = struct.unpack_from(HEADER, block)
    body = block[struct.calcsize(HEADER) :]
    if magic != MAGIC or zlib.crc32(body) != body_sum:
        raise ValueError("damaged block of token ids")
    lanes = max(1, -(-n // STEPS))
    used = np.frombuffer(body, "<u2", lanes).astype(np.int64) - 1
    words = np.concatenate([np.frombuffer(body, "<u2", offset=2 * lanes), np.zeros(4, "<u2")]).astype(U)
    at = np.cumsum(used) - used
    code = np.zeros(lanes, U)
    for i in range(4):
        code = code << U(16) | words[at + i]
    at += 4
    span, model = np.full(lanes, ~U(0)), Predictor(vocabulary)
    last = before = np.zeros(lanes, np.int64)
    table = np.zeros((STEPS, lanes), np.int64)
    for now in range(STEPS if n else 0):
        model.predict(last, before)
        unit = span >> U(FREQUENCY_BITS + WEIGHT_BITS)
        ids = model.find((code // unit).astype(np.int64))
        start, width = model.interval(ids)
        code, span = code - unit * start.astype(U), unit * width.astype(U)
        who = np.flatnonzero(span < U(1 << 48))
        while len(who):
            code[who] = code[who] << U(16) | words[at[who]]
            at[who] += 1
            span[who] = left = span[who] << U(16)
            who = who[left < U(1 << 48)]
        model.learn(ids)
        last, before, table[now] = ids, last, ids
    ids = table.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != ids_sum:
        raise ValueError("token ids differ from those that were written")
    return ids
