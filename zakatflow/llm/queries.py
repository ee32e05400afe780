"""The text operators with production parameters, over the tables of a folder.

Every query returns digests and counts, so that results of two runs, or of two
versions of a tokenizer or rule, can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder
from . import byte_bpe, chat, decontaminate, hard_negatives, jaccard_join, ngram_lm, quality, repeats, secrets, token_archive, toxicity, whitening
from .text import text_or_empty
from .token_counts import token_counts

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Tokens of a training window; longer documents are reported.
CONTEXT_TOKENS = 2048
#: Id that ends every document in the token archive.
END_ID = 2
#: Documents whose id has this remainder of its CRC-32 are kept from the language model's training.
FOLDS, HELD_OUT = 7, 2
#: The same for the toxicity model, and the score from which a text counts as toxic.
LABEL_FOLDS, LABELS_HELD_OUT = 3, 1
TOXIC_FROM = 0.7


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training window."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.octet_length(text_or_empty("text")).cast("long"))
    return token_counts(sized, vocabulary(WORD_VOCABULARY)).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of what they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    ids = byte_bpe.encode(docs, vocabulary(BYTE_RANKS)).select("doc_id", "token_ids")
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    decoded = byte_bpe.decode(ids, vocabulary(BYTE_RANKS))
    return decoded.select("doc_id", n_tokens, F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts of the strong kinds, and all spans as kind:start:end."""
    found = secrets.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strong = F.filter("secrets", lambda s: s["kind"].isin(*secrets.STRONG))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, then read back: digests of its turns and of the text trained on."""
    return chat.read_back(chat.format_conversations(conversations))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items concerned."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    hits = decontaminate.benchmark_hits(docs, read(spark, folder, "benchmark"))
    items = F.col("hits.items")
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items.cast("array<string>"), ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it breaks a basic rule, and whether the cascade keeps it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    order = quality.order_rules(docs)
    text = text_or_empty("text")
    worded = docs.withColumn("_words", quality.words_of(text))
    measured = worded.select("doc_id", *[value.alias(name) for name, value in quality.measures(text, F.col("_words")).items()])
    found = {name: F.col(name) for name in measured.columns}
    basic = [rule.rejects(found) for rule in quality.RULES if rule.name in ("too_few_words", "repeated_phrases")]
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (basic[0] | basic[1]).alias("base_failed"),
        quality.first_rejection(order, found).isNull().alias("kept"),
    )


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token archive of all documents to a new folder, and read back each document's place and checksum."""
    path = fresh_folder(spark, "token_archive")
    token_archive.write_archive(read(spark, folder, "documents").select("doc_id", "text"), vocabulary(WORD_VOCABULARY), path, END_ID)
    return token_archive.checksums(token_archive.read_archive(spark, path))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the group of near copies that it belongs to."""
    return jaccard_join.near_copies(read(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat earlier passages of the corpus, and a digest of what is left."""
    kept = repeats.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of the documents outside the held-out fold."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == HELD_OUT
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = ngram_lm.train(docs.where("NOT held_out"))
    scored = ngram_lm.score(docs, model)
    return scored.select("doc_id", "held_out", "lm.n_tokens", "lm.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score")


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document to be toxic, learned from the labels outside the held-out fold."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % LABEL_FOLDS == LABELS_HELD_OUT
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the 32 leading components, in standard deviations, and how exact they are."""
    x = whitening.quantised("embedding", 64, 1_000_000)
    rows = read(spark, folder, "embeddings").select("vec_id", x.alias("x")).where("x IS NOT NULL")
    model = whitening.fit(rows, "x", components=32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(value / model.trace)) for value in model.values])
    placed = whitening.whiten(rows, model, "x").select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("place", "whitened"))
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh gets a wrong label first, as noisy labels do."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, folder, "embeddings").select("vec_id", label.alias("label"), whitening.quantised("embedding", 256).alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)
