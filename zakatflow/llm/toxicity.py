"""Toxicity of whole texts, from a bag of subword embeddings.

A word is the average of vectors of its character n-grams, so a misspelling that no
label ever showed still lies near the word that it hides. A passage is the average of
its words, and a linear softmax over it gives the probability. Embeddings and softmax
are trained together, in numpy, on a bounded sample of labelled texts. A text is as
toxic as its worst passage: insults in a long text aren't averaged away.

The two layers are linear, so a trained model folds into one weight an n-gram.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, byte_groups, text_or_empty
from .token_counts import slices

#: Character n-grams of a word with its ends marked, and the vectors that they share by hash.
GRAMS = (4, 5, 6)
BUCKETS = 1 << 17
WIDTH = 8
#: Words of a passage; the next one starts half-way.
PASSAGE = 64
#: Labelled texts of either class that are learned from, and passages of each.
SAMPLE_ROWS = 1500
SAMPLE_PASSAGES = 32
#: Steps of training; after every few, the worst passage of each text is chosen again.
STEPS, CHOOSE = 150, 10
RATE, DECAY = 0.1, 1e-5
#: Odd factor that spreads hashes over all bits.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words whose weight a task remembers, and bytes of text that are cut into words together.
REMEMBERED = 1 << 18
BATCH_BYTES = 1 << 19


def grams_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all words, and the place of the word that each belongs to."""
    marked = ["<" + word.strip(string.punctuation) + ">" for word in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    # The whole word counts as one more n-gram.
    whole = np.add.reduceat((letters + np.uint64(1)) * MIX ** np.minimum(left, 60).astype(np.uint64), np.cumsum(sizes) - sizes)
    found, owners = [(whole * MIX >> np.uint64(40)).astype(np.int64) % BUCKETS], [np.arange(len(words))]
    value = np.zeros(len(letters), np.uint64)
    for n in range(1, GRAMS[-1] + 1):
        value = value[: len(letters) - n + 1] * np.uint64(0x100000001B3) ^ letters[n - 1 :]
        if n in GRAMS:
            whole = left[: len(value)] >= n
            mixed = (value[whole] + np.uint64(n)) * MIX
            found.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
            owners.append(owner[: len(value)][whole])
    return np.concatenate(found), np.concatenate(owners)


def word_weights(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The average weight of every word's n-grams."""
    grams, owners = grams_of(words)
    return np.bincount(owners, weights[grams], len(words)) / np.bincount(owners, minlength=len(words))


def passages(n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the passages of a text: all of PASSAGE words, but for a shorter text."""
    begins = np.arange(0, max(n_words - PASSAGE // 2, 1), PASSAGE // 2)
    begins = np.minimum(begins, max(n_words - PASSAGE, 0))
    return begins, np.minimum(begins + PASSAGE, n_words)


def learn(texts: list[list[list[str]]], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """(weight of every n-gram, bias) from texts, each a list of passages, and their labels.

    Labels of one class only teach no more than how frequent they are.
    """
    if len(set(toxic.tolist())) < 2:
        return np.zeros(BUCKETS), float(np.log((toxic.sum() + 1) / ((toxic == 0).sum() + 1)))
    random = np.random.default_rng(11)
    words = sorted({"", *(word for text in texts for passage in text for word in passage)})
    place = {word: i for i, word in enumerate(words)}
    grams, owners = grams_of(words)
    order = np.argsort(owners, kind="stable")
    grams, ends = grams[order], np.searchsorted(owners[order], np.arange(len(words) + 1))
    owner_text = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    held = [np.array([place[word] for word in passage or [""]], np.int64) for text in texts for passage in text]
    starts = np.cumsum([0, *map(len, held)])[:-1]
    flat = np.concatenate(held)
    sizes = np.array([len(x) for x in held])
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    classes, bias = np.zeros((2, WIDTH)), np.zeros(2)
    classes[1] = random.uniform(-1, 1, WIDTH)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, classes, bias)]
    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((toxic == 0).sum(), 1))
    for step in range(STEPS):
        logits_of = vectors @ classes.T
        if step % CHOOSE == 0:
            weight = logits_of[:, 1] - logits_of[:, 0]
            each = np.add.reduceat(weight[grams], ends[:-1]) / np.diff(ends)
            scores = np.add.reduceat(each[flat], starts) / sizes
            # At first any passage, then the worst of each text.
            worth = random.random(len(scores)) if step == 0 else scores
            by_worth = np.lexsort((-worth, owner_text))
            chosen = by_worth[np.flatnonzero(np.diff(owner_text[by_worth], prepend=-1))]
            lines = np.concatenate([held[i] for i in chosen])
            line = np.repeat(np.arange(len(chosen)), sizes[chosen])
            counts = np.diff(ends)[lines]
            from_gram = np.repeat(ends[:-1][lines] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            gram, row = grams[from_gram], np.repeat(line, counts)
            part = np.repeat(1 / counts / sizes[chosen][line], counts)
        logits = np.column_stack([np.bincount(row, part * logits_of[gram, c], len(chosen)) for c in (0, 1)]) + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        wrong = (chance - np.eye(2)[toxic]) * share[:, None]
        spread = np.column_stack([np.bincount(gram, part * wrong[row, c], BUCKETS) for c in (0, 1)])
        slopes = [spread @ classes + DECAY * vectors, spread.T @ vectors, wrong.sum(axis=0)]
        for x, slope, (mean, square) in zip((vectors, classes, bias), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x -= RATE * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-8)
    logits_of = vectors @ classes.T
    return logits_of[:, 1] - logits_of[:, 0], float(bias[1] - bias[0])


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for every n-gram bucket, and what a text without words scores."""

    weights: np.ndarray
    bias: float


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the texts of ``docs`` whose id has a label of 0 or 1 in ``labels``.

    Up to SAMPLE_ROWS different texts of either class take part: those with the smallest
    hashes, so copies count once and the choice doesn't depend on how rows are dealt. Only
    ids and hashes are joined with the labels. Null texts and labels are left out; copies
    with different labels count as toxic.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    keys = texts.select("id", "key").join(labelled, "id").groupBy("key").agg(F.max("toxic").alias("toxic"))
    chosen = [keys.where(F.col("toxic") == c).orderBy("key").limit(SAMPLE_ROWS) for c in (0, 1)]
    sample = texts.select("key", "text").join(F.broadcast(chosen[0].union(chosen[1])), "key").dropDuplicates(["key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, toxic, text in zip(*(batch[name].to_pylist() for name in ("key", "toxic", "text"))):
                words = text.lower().split()
                begins, ends = passages(len(words))
                some = np.unique(np.linspace(0, len(begins) - 1, SAMPLE_PASSAGES).astype(int))
                yield pa.RecordBatch.from_pylist([{"key": key, "toxic": toxic, "passages": [" ".join(words[begins[i] : ends[i]]) for i in some]}], schema=kinds)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted((row["key"], row["toxic"], row["passages"]) for batch in batches for row in batch.to_pylist())
        weights, bias = learn([[x.split() for x in found] for _, _, found in held], np.array([toxic for _, toxic, _ in held], int))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()], pa.binary()), pa.array([bias])], ["weights", "bias"])

    kinds = pa.schema([("key", pa.int64()), ("toxic", pa.int32()), ("passages", pa.list_(pa.string()))])
    cut_up = sample.mapInArrow(cut, "key long, toxic int, passages array<string>").repartition(1)
    model = cut_up.mapInArrow(fit, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(model["weights"], "<f4").astype(float), model["bias"])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the probability in ``out_col`` that a text's worst passage is toxic.

    Null and empty texts score what the model expects of a text without words. An existing
    ``out_col`` is replaced; other columns and repeated rows stay as they are.
    """
    held = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (weights, bias), known = held.value, {}
        for batch in batches:
            texts, found = as_bytes(batch), []
            for a, b in byte_groups(texts, BATCH_BYTES):
                parts = [[] for _ in range(a, b)]
                for i, text in enumerate(texts[a:b]):
                    for piece in slices(text, BATCH_BYTES):
                        words = piece.decode().lower().split()
                        new = list(set(words).difference(known))
                        if new:
                            if len(known) > REMEMBERED:
                                known, new = {}, list(set(words))
                            known.update(zip(new, word_weights(new, weights).tolist()))
                        parts[i].append(np.fromiter(map(known.__getitem__, words), float, len(words)))
                for part in parts:
                    upto = np.append(0, np.cumsum(np.concatenate(part)))
                    begins, ends = passages(len(upto) - 1)
                    found.append(((upto[ends] - upto[begins]) / np.maximum(ends - begins, 1)).max() + bias)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(found, float), -500, 500))))

    return docs.withColumn(out_col, judge(text_or_empty(text_col)))
