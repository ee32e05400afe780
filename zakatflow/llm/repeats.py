"""Passages that repeat anywhere in a corpus, removed byte for byte.

A byte goes if a string of ``LENGTH`` bytes over it also starts earlier in the
corpus. Comparing every such string would take many times the corpus, so the texts
are parsed first. Minima of a rolling hash are triggers: every string of ``LENGTH``
bytes belongs to the trigger that is least within it, and the strings of one trigger
form a phrase. The same content always parses the same way, so a long repeat turns
into phrases that are equal as a whole.

* The dictionary holds each distinct phrase once, where it stands first in corpus
  order. All other phrases are repeats and need no closer look.
* Only phrases with equal triggers can share strings. Where the dictionary holds
  several, as at the ends of repeats, their suffixes are cut to ``LENGTH`` bytes and
  sorted: of equal ones, all but the first in corpus order are repeats too. The
  phrases travel as text, which takes a fraction of the hashes of all their strings.
  Only where very many share a trigger do single strings travel, to different blocks.

Both sorts run in blocks dealt by hash. What a task already knows to be a repeat is
sent along only as a place, to any block, so no block fills with copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import store
from .shingles import Rolling, U, mix
from .text import as_bytes, text_or_empty

LENGTH = 100
#: Bytes under the rolling hash, and strings that are parsed at a time.
TRIGGER = 40
PARSED = 1 << 20
#: Entries that a task holds before it deals them out, whatever the length of its texts.
HELD = 1 << 20
#: Phrases whose text is cut out at a time, and most phrases of one trigger that are sent to one block.
PHRASES, CROWDED = 1 << 14, 1 << 12
#: Blocks that a partition holds; one at a time is sorted.
BLOCKS_EACH = 4
#: Bits of the filter of wanted documents: 2 MB at any size of the corpus.
FILTER_BITS = 24
#: A run of ``count`` strings from ``start``; ``known``: its earlier copy was seen by the same task.
ENTRY = np.dtype([("key", "<u8"), ("trigger", "<u4"), ("doc", "<i8"), ("tie", "<i4"), ("start", "<u4"), ("count", "<u2"), ("known", "u1")])
RUN = np.dtype([("start", "<u4"), ("count", "<u4")])
#: A phrase whose strings must be compared; its trigger is 0 if more than ``CROWDED`` phrases share it.
PHRASE = np.dtype([("start", "<u4"), ("count", "<u4"), ("trigger", "<u4")])


def parse(text: np.ndarray, rolling: Rolling) -> tuple[np.ndarray, ...]:
    """The phrases of up to ``PARSED`` strings: start, count of strings, hash of the phrase, hash of its trigger."""
    rolling.read(text)
    grams = rolling.every(TRIGGER)
    least = grams & U(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=U)  # the first of equal ones
    size, span = LENGTH - TRIGGER + 1, 1
    while 2 * span <= size:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < size:
        least = np.minimum(least[: len(least) - (size - span)], least[size - span :])
    trigger = (least & U(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(trigger, prepend=-1))
    count = np.diff(start, append=len(trigger))
    key = rolling.hashes(start, start + count + LENGTH - 1) + count.astype(U)
    return start, count, key, grams[trigger[start]]


def _known(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For rows sorted by ``order``: whether the row before has the same key."""
    found = np.zeros(len(rows), bool)
    found[order[1:]] = rows["key"][order[1:]] == rows["key"][order[:-1]]
    return found


def _pack(rows: np.ndarray) -> bytes:
    """Entries byte by byte: first bytes of all, then second ones. Places in order then compress to little more than their keys."""
    return rows.view(np.uint8).reshape(len(rows), ENTRY.itemsize).T.tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(ENTRY.itemsize, -1).T).view(ENTRY)[:, 0]


def _deal(rows: np.ndarray, by: str, blocks: int) -> Iterator[pa.RecordBatch]:
    """Entries dealt by hash; repeats among them by their place."""
    if not len(rows):
        return
    rows["known"] |= _known(rows, np.lexsort((rows["start"], rows["tie"], rows["doc"], rows["key"])))
    block = np.where(rows["known"] > 0, rows["start"].astype(U) + rows["doc"].view(U), rows[by].astype(U))
    block = (mix(block) % U(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    names, starts = np.unique(block[order], return_index=True)
    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([_pack(x) for x in np.split(rows[order], starts[1:])], pa.binary())], ["block", "entries"])


def _deal_all(found: Iterator[np.ndarray], by: str, blocks: int) -> Iterator[pa.RecordBatch]:
    """All entries, dealt whenever ``HELD`` of them have come together."""
    held, count = [], 0
    for rows in found:
        held.append(rows)
        count += len(rows)
        if count >= HELD:
            yield from _deal(np.concatenate(held), by, blocks)
            held, count = [], 0
    if held:
        yield from _deal(np.concatenate(held), by, blocks)


def _windows(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Parts of ``data``, one after the other."""
    return data[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())]


def _deal_phrases(found: Iterator[tuple[np.ndarray, np.ndarray]], blocks: int) -> Iterator[pa.RecordBatch]:
    """Phrases dealt by trigger, each with its text, whenever ``PHRASES`` of them have come together."""

    def deal(rows: np.ndarray, text: np.ndarray) -> pa.RecordBatch:
        block = (mix(rows["trigger"].astype(U)) % U(blocks)).astype(np.int32)
        order = np.lexsort((rows["trigger"], block))
        length = rows["count"].astype(np.int64) + LENGTH - 1
        text = _windows(text, (np.cumsum(length) - length)[order], length[order])
        names, starts = np.unique(block[order], return_index=True)
        packed = [_pack(x) for x in np.split(rows[order], starts[1:])]
        texts = [x.tobytes() for x in np.split(text, np.cumsum(length[order])[starts[1:] - 1])]
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(packed, pa.binary()), pa.array(texts, pa.binary())], ["block", "entries", "text"])

    held, count = [], 0
    for rows, text in found:
        held.append((rows, text))
        count += len(rows)
        if count >= PHRASES:
            yield deal(*map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield deal(*map(np.concatenate, zip(*held)))


def _strings(rows: np.ndarray, text: np.ndarray, rolling: Rolling) -> np.ndarray:
    """An entry for every string of the phrases ``rows``; ``text`` holds the text of each in turn."""
    rolling.read(text)
    count = rows["count"].astype(np.int64)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1), count) + within
    found = np.repeat(rows, count)
    found["key"], found["count"] = rolling.hashes(at, at + LENGTH), 1
    found["start"] += within.astype(np.uint32)
    return found


def _runs(rows: np.ndarray, kind: np.dtype = RUN) -> dict[tuple[int, int], bytes]:
    """The runs of entries by document."""
    if not len(rows):
        return {}
    rows = rows[np.lexsort((rows["start"], rows["tie"], rows["doc"]))]
    runs = np.zeros(len(rows), kind)
    for name in kind.names:
        runs[name] = rows[name]
    new = np.flatnonzero((np.diff(rows["doc"], prepend=rows["doc"][0] - 1) != 0) | (np.diff(rows["tie"], prepend=rows["tie"][0]) != 0))
    return {(int(rows["doc"][a]), int(rows["tie"][a])): x.tobytes() for a, x in zip(new, np.split(runs, new[1:]))}


def _sort_blocks(dealt: DataFrame, blocks: int, phrases: bool) -> DataFrame:
    """(doc, tie, repeats, unsure): runs that repeat earlier ones, and first phrases whose trigger others share.

    Not for ``phrases``, entries are single strings, or phrases with their text, and none is unsure.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        rolling = Rolling()
        for batch in batches:
            texts = [None] * batch.num_rows if phrases else batch["text"]
            for block, packed, text in zip(batch["block"].to_pylist(), batch["entries"], texts):
                rows = _unpack(packed)
                yield block, _strings(rows, np.frombuffer(text.as_buffer(), np.uint8), rolling) if text is not None and text.is_valid else rows

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Several blocks may share a partition; one at a time is held.
        for _, same in groupby(read(batches), lambda piece: piece[0]):
            yield from sort_one([x for _, x in same])

    def sort_one(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(held)
        fresh = rows[rows["known"] == 0]
        later = _known(fresh, np.lexsort((fresh["start"], fresh["tie"], fresh["doc"], fresh["key"])))
        repeats = _runs(np.concatenate([rows[rows["known"] > 0], fresh[later]]))
        first = fresh[~later & phrases]
        _, group, size = np.unique(first["trigger"], return_inverse=True, return_counts=True)
        first["trigger"][size[group] > CROWDED] = 0
        unsure = _runs(first[size[group] > 1], PHRASE)
        docs = list({**repeats, **unsure})
        for i in range(0, len(docs), 4096):
            some = docs[i : i + 4096]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in some], pa.int64()), pa.array([x[1] for x in some], pa.int32()), *(pa.array([of.get(x) for x in some], pa.binary()) for of in (repeats, unsure))],
                ["doc", "tie", "repeats", "unsure"],
            )

    return dealt.repartition(blocks, "block").sortWithinPartitions("block").mapInArrow(sort, "doc long, tie int, repeats binary, unsure binary")


def _having(texts: DataFrame, found: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The texts whose runs ``column`` of ``found`` holds, and perhaps a few more; the runs by text."""
    runs = found.where(F.col(column).isNotNull()).groupBy("doc", "tie").agg(F.collect_list(column).alias("runs"))
    place = F.col("tie").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bits = runs.select(place.alias("p")).groupBy(F.shiftright("p", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, p & 31)"))).collect()
    filled = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    for word, value in bits:
        filled[word] = value
    held = texts.sparkSession.sparkContext.broadcast(filled)

    @F.arrow_udf("boolean")
    def wanted(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((held.value[at >> 5] >> (at & 31) & 1).astype(bool))

    return texts.withColumn("wanted", wanted(place)), runs


def repeated_spans(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The texts as (doc, tie, text), and their repeated runs as (doc, tie, repeats)."""
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = text_or_empty(text_col)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(doc.alias("doc"), F.shiftright(F.xxhash64(text), 32).cast("int").alias("tie"), text.alias("text"), "doc_id")

    def entries(doc: int, tie: int, start: np.ndarray, count, key: np.ndarray, trigger) -> np.ndarray:
        rows = np.zeros(len(start), ENTRY)
        for name, value in zip(ENTRY.names, (key, trigger, doc, tie, start, count)):
            rows[name] = value
        return rows

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rolling = Rolling()
        for batch in batches:
            for doc, tie, text in zip(batch["doc"].to_pylist(), batch["tie"].to_pylist(), as_bytes(batch["text"])):
                data = np.frombuffer(text, np.uint8)
                for at in range(0, len(data) - LENGTH + 1, PARSED):
                    start, count, key, trigger = parse(data[at : at + PARSED + LENGTH - 1], rolling)
                    yield entries(doc, tie, start + at, count, key, trigger >> U(32))

    def windows(rows: list[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for doc, tie, data, found in rows:
            found = found[found["trigger"] > 0]
            for some in (found[i : i + PHRASES] for i in range(0, len(found), PHRASES)):
                text = _windows(data, some["start"].astype(np.int64), some["count"].astype(np.int64) + LENGTH - 1)
                yield entries(doc, tie, some["start"], some["count"], 0, some["trigger"]), text

    def suffixes(rows: list[tuple]) -> Iterator[np.ndarray]:
        rolling = Rolling()
        for doc, tie, data, found in rows:
            if not len(found := found[found["trigger"] == 0]):
                continue
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, found["start"], 1)
            np.add.at(change, found["start"] + found["count"], -1)
            places = np.flatnonzero(np.cumsum(change))
            for at in range(0, len(data) - LENGTH + 1, PARSED):
                some = places[np.searchsorted(places, at) : np.searchsorted(places, at + PARSED)]
                if len(some):
                    rolling.read(data[at : at + PARSED + LENGTH - 1])
                    yield entries(doc, tie, some, 1, rolling.hashes(some - at, some - at + LENGTH), 0)

    def deal_unsure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(text, np.uint8) for text in as_bytes(batch["text"])]
            found = [np.frombuffer(b"".join(runs), PHRASE) for runs in batch["runs"].to_pylist()]
            rows = list(zip(batch["doc"].to_pylist(), batch["tie"].to_pylist(), texts, found))
            yield from _deal_phrases(windows(rows), blocks * BLOCKS_EACH)
            for single in _deal_all(suffixes(rows), "key", blocks * BLOCKS_EACH):
                yield single.append_column("text", pa.nulls(single.num_rows, pa.binary()))

    columns = texts.select("doc", "tie", "text")
    whole = store(_sort_blocks(columns.mapInArrow(lambda x: _deal_all(phrases(x), "trigger", blocks * BLOCKS_EACH), "block int, entries binary"), blocks, True), "repeats")
    marked, runs = _having(columns, whole, "unsure")
    cut = marked.where("wanted").join(runs, ["doc", "tie"]).select("doc", "tie", "text", "runs").mapInArrow(deal_unsure, "block int, entries binary, text binary")
    ends = store(_sort_blocks(cut, blocks, False).select("doc", "tie", "repeats"), "repeats")
    return texts, whole.select("doc", "tie", "repeats").union(ends).where("repeats IS NOT NULL")


def remove_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row: what is left of the text when repeats are gone.

    Texts are compared as UTF-8 bytes; ``kept`` is binary, as a cut may fall inside a
    character. Corpus order is by doc_id, null first; rows with the same id follow a
    hash of their texts, and rows equal in id and text count as one document. Null
    and short texts have no repeats. Other columns are left out.
    """
    texts, repeats = repeated_spans(docs, text_col)
    marked, runs = _having(texts, repeats, "repeats")

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = []
            for text, runs in zip(as_bytes(texts), found.to_pylist()):
                change = np.zeros(len(text) + 1, np.int64)
                for run in (np.frombuffer(x, RUN) for x in runs or ()):
                    np.add.at(change, run["start"], 1)
                    np.add.at(change, run["start"] + run["count"] + LENGTH - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append({"n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), "kept": kept})
            yield pa.array(rows, kind)

    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    whole = marked.where("NOT wanted").select("doc_id", n_bytes, F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    rest = marked.where("wanted").join(runs, ["doc", "tie"], "left").select("doc_id", n_bytes, cut("text", "runs").alias("x"))
    return whole.union(rest.select("doc_id", "n_bytes", "x.*"))
