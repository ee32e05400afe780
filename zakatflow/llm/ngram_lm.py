"""Perplexity of texts under a word bigram model with interpolated modified Kneser-Ney smoothing.

Spark counts the bigrams of the training texts: every task sums those of its own
texts, and blocks dealt by the first word add them up. A block becomes files of
sorted hashes with their counts in a folder that all workers see. Scoring reads no
tables of n-grams: workers map the files into memory and look up the sorted hashes
of a batch, so pages are shared and only what is asked for is read.

The last word of every text is followed by an end, and its first word by a start
that is never scored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_folder
from .components import store
from .shingles import BATCH_BYTES, FACTORS, U, Words, mix
from .text import as_bytes, byte_groups, text_or_empty

#: Hashes of the start and the end of a text; no word hashes to them but by chance.
START, END = U(0x5354415254), U(0x454E44)
WORD = np.dtype([("count", "<i8"), ("before", "<i8")])
CONTEXT = np.dtype([("total", "<i8"), ("once", "<i4"), ("twice", "<i4"), ("more", "<i4")])


def bigrams_of(texts: list[bytes], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second words of all bigrams, and the number of each text's bigrams."""
    hashes, counts = words.read(texts)
    ends = np.cumsum(counts)
    return np.insert(hashes, ends - counts, START), np.insert(hashes, ends, END), counts + 1


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for a bigram."""
    return mix(first * U(FACTORS[0]) + mix(second * U(FACTORS[1])))


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values)


def discounts(n: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, from how many n-grams occur once to four times."""
    if not all(n):
        return np.array([0, 0.5, 0.5, 0.5])  # too few n-grams to estimate from
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), found))])


def _write(folder: str, name: str, *arrays: np.ndarray) -> str:
    """Write arrays one after the other to a new file, under a name of this attempt."""
    from uuid import uuid4

    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{name}-{uuid4().hex}"
    with store.open_output_stream(f"{path}/{name}") as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).data.cast("B") if array.size else b"")
    return name


def _map(folder: str, name: str, size: int, *kinds: np.dtype) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory; files of remote stores are first copied to a nameless local one."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    if not size:
        return [np.zeros(0, k) for k in kinds]
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(f"{path}/{name}", np.uint8, "r")
    else:
        from shutil import copyfileobj
        from tempfile import TemporaryFile

        with TemporaryFile() as held, store.open_input_stream(f"{path}/{name}") as source:
            copyfileobj(source, held, 1 << 20)
            held.flush()
            data = np.memmap(held, np.uint8, "r")
    ends = np.cumsum([size * np.dtype(k).itemsize for k in kinds])
    return [data[b - size * np.dtype(k).itemsize : b].view(k) for k, b in zip(kinds, ends)]


@dataclass(frozen=True)
class BigramModel:
    """Where the counts lie, and what holds for all of them."""

    folder: str
    pairs: list[tuple[int, str, int, str, int]]  # block, file and size of bigrams, of contexts
    words: list[tuple[int, str, int]]
    blocks: int
    tokens: int
    vocabulary: int
    bigrams: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_spare: float


def train(docs: DataFrame, text_col: str = "text") -> BigramModel:
    """Count the bigrams of all texts; a null text is empty, repeated rows count each time."""
    spark = docs.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_folder(spark, "bigram_model")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Words()
        for batch in batches:
            texts = as_bytes(batch["text"])
            for a, b in byte_groups(texts, BATCH_BYTES):
                first, second, _ = bigrams_of(texts[a:b], reader)
                order = np.lexsort((second, first))
                first, second = first[order], second[order]
                new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
                times = np.diff(new, append=len(first)).astype("<u4")
                first, second = first[new], second[new]
                block = mix(first) % U(blocks)
                for name in np.unique(block).tolist():
                    some = block == name
                    # Words are sent once and then referred to by their place.
                    words, place = np.unique(second[some], return_inverse=True)
                    starts, runs = np.unique(first[some], return_counts=True)
                    place = place.astype("<u2" if len(words) <= 1 << 16 else "<u4")
                    yield pa.RecordBatch.from_arrays([pa.array([name], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (starts, runs.astype("<u4"), words, place, times[some]))], ["block", "firsts", "runs", "words", "places", "times"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                firsts, runs, words, times = (np.frombuffer(row[x], k) for x, k in (("firsts", U), ("runs", "<u4"), ("words", U), ("times", "<u4")))
                places = np.frombuffer(row["places"], "<u2" if len(row["places"]) == 2 * len(times) else "<u4")
                held.setdefault(row["block"], []).append((np.repeat(firsts, runs), words[places], times))
        for block, parts in held.items():
            first, second, times = map(np.concatenate, zip(*parts))
            order = np.argsort(keys := joined(first, second))
            new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
            keys, first, second, times = keys[order][new], first[order][new], second[order][new], np.add.reduceat(times[order].astype(np.int64), new)
            context, *sums = summed(first, times, times == 1, times == 2, times > 2) if len(first) else (first,)
            table = np.zeros(len(context), CONTEXT)
            for name, value in zip(CONTEXT.names, sums):
                table[name] = value
            names = _write(folder, "pairs", keys, times.astype("<u4")), _write(folder, "contexts", context, table)
            words, uses, before = summed(second, times, np.ones(len(second), np.int64))
            often = [int((times == k).sum()) for k in (1, 2, 3, 4)]
            info = {"block": block, "pairs": names[0], "n_pairs": len(keys), "contexts": names[1], "n_contexts": len(context), "often": often}
            home = mix(words) % U(blocks)
            for other in np.unique(home).tolist():
                some = home == other
                yield pa.RecordBatch.from_pylist([{"home": other, "words": words[some].tobytes(), "uses": uses[some].astype("<u4" if uses.max() < 1 << 32 else "<u8").tobytes(), "before": before[some].astype("<u4").tobytes()}], schema=kinds)
            yield pa.RecordBatch.from_pylist([{"home": -1, "info": info}], schema=kinds)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], U)
                uses = np.frombuffer(row["uses"], "<u4" if len(row["uses"]) == 4 * len(words) else "<u8").astype(np.int64)
                held.setdefault(row["home"], []).append((words, uses, np.frombuffer(row["before"], "<u4").astype(np.int64)))
        for home, parts in held.items():
            words, uses, before = summed(*map(np.concatenate, zip(*parts)))
            table = np.zeros(len(words), WORD)
            table["count"], table["before"] = uses, before
            often = [int((before == k).sum()) for k in (1, 2, 3, 4)]
            yield pa.RecordBatch.from_pylist([{"block": home, "words": _write(folder, "words", words, table), "n": len(words), "tokens": int(uses.sum()), "bigrams": int(before.sum()), "often": often}], schema=word_kinds)

    often = ("often", pa.list_(pa.int64()))
    info_kind = pa.struct([("block", pa.int32()), ("pairs", pa.string()), ("n_pairs", pa.int64()), ("contexts", pa.string()), ("n_contexts", pa.int64()), often])
    kinds = pa.schema([("home", pa.int32()), ("words", pa.binary()), ("uses", pa.binary()), ("before", pa.binary()), ("info", info_kind)])
    word_kinds = pa.schema([("block", pa.int32()), ("words", pa.string()), ("n", pa.int64()), ("tokens", pa.int64()), ("bigrams", pa.int64()), often])

    texts = docs.select(text_or_empty(text_col).alias("text"))
    dealt = texts.mapInArrow(count, "block int, firsts binary, runs binary, words binary, places binary, times binary").repartition(blocks, "block")
    info = "struct<block: int, pairs: string, n_pairs: long, contexts: string, n_contexts: long, often: array<long>>"
    counted = store(dealt.mapInArrow(add, f"home int, words binary, uses binary, before binary, info {info}"), "bigram_model")
    pairs = [r[0] for r in counted.where("home < 0").select("info").collect()]  # a row a block
    spread = counted.where("home >= 0").select("home", "words", "uses", "before").repartition(blocks, "home")
    words = spread.mapInArrow(gather, "block int, words string, n long, tokens long, bigrams long, often array<long>").collect()
    total = lambda rows: [sum(r["often"][k] for r in rows) for k in range(4)]
    vocabulary, bigrams = sum(r["n"] for r in words), sum(r["bigrams"] for r in words)
    n = total(words)
    cut = discounts(n)
    spare = cut[1] * n[0] + cut[2] * n[1] + cut[3] * (vocabulary - n[0] - n[1])
    return BigramModel(
        folder, [(r["block"], r["pairs"], r["n_pairs"], r["contexts"], r["n_contexts"]) for r in pairs], [(r["block"], r["words"], r["n"]) for r in words],
        blocks, sum(r["tokens"] for r in words), vocabulary, bigrams, discounts(total(pairs)), cut, spare / bigrams if bigrams else 1.0,
    )


def look_up(files: dict[int, list[np.ndarray]], block: np.ndarray, keys: np.ndarray, kind) -> np.ndarray:
    """The values of the keys in their blocks' sorted arrays; zeros for unknown keys."""
    found = np.zeros(len(keys), kind)
    order = np.lexsort((keys, block))
    names, starts = np.unique(block[order], return_index=True)
    for name, some in zip(names.tolist(), np.split(order, starts[1:])):
        if name in files and len(files[name][0]):
            known, values = files[name]
            at = np.minimum(np.searchsorted(known, keys[some]), len(known) - 1)
            hit = known[at] == keys[some]
            found[some[hit]] = values[at[hit]]
    return found


def score(docs: DataFrame, model: BigramModel, text_col: str = "text", out_col: str = "lm") -> DataFrame:
    """``docs`` with a struct ``out_col``: n_tokens, n_known, base_score and score.

    Scores are log10 probabilities of the whole text with its end: ``score`` under the
    bigram model, ``base_score`` under word frequencies with one added to each count.
    Perplexity is ``10 ** (-score / n_tokens)``. A null text is empty. An existing
    ``out_col`` is replaced; other columns and repeated rows stay as they are.
    """
    held = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m, reader = SimpleNamespace(**held.value), Words()
        pairs = {b: _map(m.folder, name, n, U, np.dtype("<u4")) for b, name, n, _, _ in m.pairs}
        contexts = {b: _map(m.folder, name, n, U, CONTEXT) for b, _, _, name, n in m.pairs}
        words = {b: _map(m.folder, name, n, U, WORD) for b, name, n in m.words}
        for batch in batches:
            texts, parts = as_bytes(batch), []
            for a, b in byte_groups(texts, BATCH_BYTES):
                first, second, sizes = bigrams_of(texts[a:b], reader)
                known, place = np.unique(np.concatenate([first, second]), return_inverse=True)
                home = mix(known) % U(m.blocks)
                word, context = look_up(words, home, known, WORD), look_up(contexts, home, known, CONTEXT)
                lower = (word["before"] - m.word_discounts[np.minimum(word["before"], 3)]) / max(m.bigrams, 1) + m.word_spare / (m.vocabulary + 1)
                spare = context["once"] * m.pair_discounts[1] + context["twice"] * m.pair_discounts[2] + context["more"] * m.pair_discounts[3]
                total = np.maximum(context["total"], 1)
                back = np.where(context["total"] > 0, spare / total, 1.0)
                v, w = place[: len(first)], place[len(first) :]
                times = look_up(pairs, home[v], joined(first, second), np.int64)
                chance = (times - m.pair_discounts[np.minimum(times, 3)]) / total[v] + back[v] * lower[w]
                base = np.log10((word["count"] + 1) / (m.tokens + m.vocabulary + 1))
                starts = np.cumsum(sizes) - sizes
                parts.append([sizes, *(np.add.reduceat(x, starts) for x in ((word["count"] > 0)[w].astype(np.int64), base[w], np.log10(chance)))])
            columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, k) for k in (int, int, float, float)]
            yield pa.StructArray.from_arrays([pa.array(x) for x in columns], ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn(out_col, judge(text_or_empty(text_col)))
