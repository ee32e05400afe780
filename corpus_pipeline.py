"""Clean a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet and read
again, so a lost executor never costs more than the stage at hand. All but the last
return the columns of ``documents``; the last returns every document's token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zakatflow.llm import byte_bpe, decontaminate, jaccard_join, quality, secrets
from zakatflow.llm.components import store
from zakatflow.llm.queries import BYTE_RANKS, read, vocabulary


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated, without the benchmark passages in them."""
    return sized(decontaminate.remove_benchmark(docs, read(spark, sf_dir, "benchmark")))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return sized(secrets.redact(docs))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their byte-level token ids."""
    return byte_bpe.encode(docs, vocabulary(BYTE_RANKS))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_scan),
    ("byte-level token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
