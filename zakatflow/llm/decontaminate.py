"""Removal of benchmark items from training texts.

The words of all items form one generalised suffix automaton. A text's words are
streamed through it; the automaton's state gives, at every word, the longest run
of words up to there that some item also has. Wherever that run reaches a window's
length, its words are hit, and the state knows the items that hold the window.
Items shorter than a window count as one window of their own length.

The automaton grows with the benchmark, never with the texts. Items are dealt into
automata of bounded size, and every text passes all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, text_or_empty

#: A word is a run of ASCII letters, digits and anything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
#: Most item words in one automaton, and most bytes of items that are sent to the executors.
AUTOMATON_WORDS = 1 << 20
BENCHMARK_BYTES = 256 << 20


class Automaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ids = [item for item, _ in items]
        ends: list[set[int]] = [set()]
        short: dict[int, set[int]] = {}
        for number, (_, words) in enumerate(items):
            last = 0
            for word in words:
                last = self._extend(last, word, ends)
                ends[last].add(number)
            if 0 < len(words) < window:
                short.setdefault(last, set()).add(number)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):  # what ends here also ends in every suffix
            if self.link[state] > 0:
                ends[self.link[state]] |= ends[state]
        # For a state, the windows that end there: their length, and the items that hold them.
        self.windows: list[tuple[tuple[int, frozenset[int]], ...]] = [()] * len(self.next)
        for state in order:
            own = [(self.length[state], frozenset(short[state]))] if state in short else []
            if self.length[self.link[state]] < window <= self.length[state]:
                own.append((window, frozenset(ends[state])))
            self.windows[state] = (*self.windows[self.link[state]], *own)

    def _extend(self, last: int, word: bytes, ends: list[set[int]]) -> int:
        def add(length: int, moves: dict, link: int, held: set) -> int:
            self.next.append(moves)
            self.length.append(length)
            self.link.append(link)
            ends.append(held)
            return len(self.next) - 1

        def split(state: int, old: int) -> int:
            if self.length[old] == self.length[state] + 1:
                return old
            copy = add(self.length[state] + 1, dict(self.next[old]), self.link[old], set())
            self.link[old] = copy
            while state >= 0 and self.next[state].get(word) == old:
                self.next[state][word] = copy
                state = self.link[state]
            return copy

        if word in self.next[last]:
            return split(last, self.next[last][word])
        new, state = add(self.length[last] + 1, {}, 0, set()), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = split(state, self.next[state][word])
        return new

    def stream(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged ranges of hit words, and the items whose windows occur."""
        moves, link, length, windows = self.next, self.link, self.length, self.windows
        state = matched = 0
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for i, word in enumerate(words):
            to = moves[state].get(word)
            if to is None:
                while to is None and state:
                    state = link[state]
                    matched = length[state]
                    to = moves[state].get(word)
                if to is None:
                    continue
            state = to
            matched += 1
            for size, held in windows[state]:
                if matched >= size:
                    items |= held
                    start = i + 1 - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
        return spans, {self.ids[x] for x in items}


def _automata(items: list[tuple[int, bytes]], window: int) -> list[Automaton]:
    """Automata that together hold all items, each of bounded size."""
    groups, held = [[]], 0
    for item, text in items:
        words = WORD.findall(text.lower())
        if groups[-1] and held + len(words) > AUTOMATON_WORDS:
            groups.append([])
            held = 0
        groups[-1].append((item, words))
        held += len(words)
    return [Automaton(group, window) for group in groups if group]


def _items(docs: DataFrame, benchmark: DataFrame) -> Broadcast:
    """The items of ``benchmark`` as (item_id, UTF-8 text), on every executor."""
    known = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; pass it in parts of up to {BENCHMARK_BYTES}")
    return docs.sparkSession.sparkContext.broadcast([(r[0], r[1].encode()) for r in known.collect()])


def _hits(text: bytes, automata: list[Automaton]) -> dict:
    """What ``benchmark_hits`` says of one text."""
    words = WORD.findall(text.lower())
    items: set[int] = set()
    spans: list[tuple[int, int]] = []
    for automaton in automata:
        ranges, more = automaton.stream(words)
        items |= more
        spans += ranges
    merged: list[list[int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    places = [m.span() for m in WORD.finditer(text.lower())] if merged else []
    return {
        "n_words": len(words), "n_hit": sum(b - a for a, b in merged), "items": sorted(items, key=str),
        "spans": [{"start": places[a][0], "end": places[b - 1][1]} for a, b in merged],
    }


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", out_col: str = "hits", window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct ``out_col`` (n_words, n_hit, items, spans).

    ``items`` are the ids of the items with a window in the text, in order as strings;
    ``spans`` the UTF-8 byte ranges of the hit passages. ``benchmark``: (item_id, text);
    its items without words match nothing, rows with the same id count as one item. A
    null text has no words. An existing ``out_col`` is replaced; other columns and
    repeated rows stay as they are.
    """
    held = _items(docs, benchmark)

    @F.arrow_udf("n_words long, n_hit long, items array<long>, spans array<struct<start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = _automata(held.value, window)
        for batch in batches:
            yield pa.array([_hits(text, automata) for text in as_bytes(batch)], kind)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(span))])
    return docs.withColumn(out_col, scan(text_or_empty(text_col)))


def contaminated(hits: str = "hits"):
    """Whether a text is hit in at least a twentieth of its words."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without contaminated rows; passages hit in the other rows are cut out of their texts."""
    held = _items(docs, benchmark)

    @F.arrow_udf("n_words long, n_hit long, kept string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = _automata(held.value, window)
        for batch in batches:
            found = []
            for text in as_bytes(batch):
                hits = _hits(text, automata)
                parts, at = [], 0
                for x in hits["spans"]:
                    parts.append(text[at : x["start"]])
                    at = x["end"]
                # Most texts have no hits and needn't travel back.
                found.append({"n_words": hits["n_words"], "n_hit": hits["n_hit"], "kept": b"".join([*parts, text[at:]]).decode() if parts else None})
            yield pa.array(found, kind)

    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("kept", pa.string())])
    # Spark would scan every text once for the filter and again for the result if it took the function for a deterministic one.
    found = docs.withColumn("_hits", clean.asNondeterministic()(text_or_empty(text_col))).where(~contaminated("_hits"))
    return found.withColumn(text_col, F.coalesce("_hits.kept", text_col)).select(*docs.columns)
