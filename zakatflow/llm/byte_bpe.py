"""Byte-level BPE: texts to token ids and back.

A text of up to ``chunk`` characters is encoded whole. Longer texts are cut into
overlapping chunks that different tasks pre-tokenise and encode on their own. In
each overlap the two scans soon put a pre-token boundary at the same place; from
there on they agree, so the chunks are stitched at the first boundary both have.
Ids travel as one binary value per text, unsigned 32-bit little-endian. Decoding
looks every id up and joins the raw bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import in_parts, text_or_empty

#: How the rank files expect texts to be split before the merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 9
#: A match is certain only if it ends this far before the end of its chunk: "'ll" may still be cut there.
TRUSTED = 3


def read_ranks(blob: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, blob.splitlines())}


def load_encoding(blob: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(blob), special_tokens={})


def cut_chunks(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, int, str]]:
    """(start, start of the next chunk or -1, text of the chunk with its overlap).

    An overlap is stretched until a word ends in it, where every scan has a boundary.
    """
    import regex

    start = 0
    while True:
        then = start + chunk
        edge = regex.search(r"\S(?=\s)", text, pos=then) if then < len(text) else None
        if not edge or edge.end() + TRUSTED >= len(text):
            yield start, -1, text[start:]
            return
        yield start, then, text[start : max(then + overlap, edge.end() + TRUSTED + 1)]
        start = then


def encode_chunk(encoding, start: int, then: int, text: str, overlap: int) -> dict:
    """Ids of a chunk, with each boundary in its first and last overlap and the ids before it."""
    import regex

    ids: list[int] = []
    at, before, known = [], [], {}
    for match in regex.finditer(PATTERN, text):
        at.append(start + match.start())
        before.append(len(ids))
        token = match.group()
        if token not in known:
            known[token] = encoding.encode_ordinary(token)
        ids += known[token]
    places = np.array(at, np.int64)
    certain = places <= start + len(text) - TRUSTED
    shared = (places >= then) & certain if then >= 0 else np.zeros(len(at), bool)
    reach = start + max(overlap, 0)
    first = int(np.searchsorted(places, reach, "right")) if start else 0
    # The overlap may have been stretched: keep the boundaries up to the first word end behind it as well.
    if start:
        edge = regex.search(r"\S(?=\s)", text)
        first = max(first, int(np.searchsorted(places, start + (edge.end() if edge else len(text)), "right")))
    return {
        "ids": np.array(ids, "<u4").tobytes(),
        "head_at": at[:first], "head_ids": before[:first],
        "tail_at": places[shared].tolist(), "tail_ids": np.array(before, np.int64)[shared].tolist(),
    }


def stitch(chunks: list[dict]) -> bytes:
    """Ids of a text from its encoded chunks in order, joined at the first boundary that neighbours share."""
    parts, begin = [], 0
    for this, following in zip(chunks, chunks[1:]):
        head = dict(zip(following["head_at"], following["head_ids"]))
        meet, end = next((p, n) for p, n in zip(this["tail_at"], this["tail_ids"]) if p in head)
        parts.append(this["ids"][4 * begin : 4 * end])
        begin = head[meet]
    return b"".join([*parts, chunks[-1]["ids"][4 * begin :]])


def _encode_long(texts: DataFrame, ranks, chunk: int, overlap: int) -> DataFrame:
    """(_key, _ids) for the distinct long texts in (_key, _text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["_key"].to_pylist(), batch["_text"]):
                rows = [(key, *x) for x in cut_chunks(text.as_py(), chunk, overlap)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["_key", "start", "then", "piece"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                done = encode_chunk(encoding, row["start"], row["then"], row["piece"], overlap)
                yield pa.RecordBatch.from_pylist([{"_key": row["_key"], "start": row["start"], **done}], schema=encoded)

    encoded = pa.schema([("_key", pa.string()), ("start", pa.int64()), ("ids", pa.binary()), *((x, pa.list_(pa.int64())) for x in ("head_at", "head_ids", "tail_at", "tail_ids"))])

    def join(table: pa.Table) -> pa.Table:
        chunks = table.sort_by("start").to_pylist()
        return pa.table({"_key": [chunks[0]["_key"]], "_ids": pa.array([stitch(chunks)], pa.binary())})

    pieces = texts.dropDuplicates(["_key"]).mapInArrow(cut, "_key string, start long, then long, piece string")
    done = pieces.repartition("_key", "start").mapInArrow(
        encode, "_key string, start long, ids binary, head_at array<long>, head_ids array<long>, tail_at array<long>, tail_ids array<long>"
    )
    return done.groupBy("_key").applyInArrow(join, "_key string, _ids binary")


def encode(docs: DataFrame, ranks_file: str, text_col: str = "text", out_col: str = "token_ids", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the ids of each whole text in ``out_col`` (binary, see ``ids_of``).

    Null and empty texts give an empty value. An existing ``out_col`` is replaced;
    other columns and repeated rows stay as they are. Special strings are plain text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    @F.arrow_udf("binary")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            yield in_parts(batch, lambda x: np.asarray(encoding.encode_to_numpy(x, disallowed_special=()), "<u4").tobytes(), pa.binary())

    text, columns = text_or_empty(text_col), [c for c in docs.columns if c != out_col]
    short = docs.where(F.length(text) <= chunk).withColumn(out_col, whole(text)).select(*columns, out_col)
    long = docs.where(F.length(text) > chunk).withColumn("_key", F.sha2(text_col, 256))
    ids = _encode_long(long.select("_key", F.col(text_col).alias("_text")), ranks, chunk, overlap)
    return short.unionByName(long.join(ids, "_key").withColumn(out_col, F.col("_ids")).select(*columns, out_col))


def decode(docs: DataFrame, ranks_file: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for in ``out_col`` (binary); null ids stay null."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    @F.arrow_udf("binary")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_rank = {rank: token for token, rank in read_ranks(ranks.value).items()}
        for batch in batches:
            yield in_parts(batch, lambda x: None if x is None else b"".join(map(by_rank.__getitem__, np.frombuffer(x, "<u4").tolist())), pa.binary())

    return docs.withColumn(out_col, join(F.col(ids_col)))


def ids_of(value: bytes) -> list[int]:
    """A value of the ids column as a list of ids."""
    return np.frombuffer(value, "<u4").tolist()
