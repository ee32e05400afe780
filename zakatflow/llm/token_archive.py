"""Token ids of all documents, packed into compressed blocks in order of document id.

Documents are range partitioned and sorted by id, so the blocks, read in order of
(part, block), hold one long stream of ids. A block holds whole documents and stands
alone (see ``range_coder``); blocks are rows of Parquet files, so any store that
Spark can write will do. A part's position in the stream follows from the sizes of
the parts before it: one row a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import small_batches
from .range_coder import decode_block, encode_block
from .text import text_or_empty
from .word_ids import WordIds

#: Ids after which a block is closed, at the next end of a document.
BLOCK_IDS = 1 << 19
BLOCKS = "part int, block int, start_in_part long, doc_ids array<long>, sizes array<long>, payload binary"


def write_archive(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, text_col: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, to the new folder ``path``.

    Null texts are empty. Null ids come first; rows with equal ids follow each other in
    order of a hash of their texts, each with its own entry.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": Path(tokenizer_file).read_text(encoding="utf-8")})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds.of_worker(shared.value)
        vocabulary = encoder.tokenizer.get_vocab_size()
        doc_ids, sizes, ids, held, before, block, part = [], [], [], 0, 0, 0, 0

        def close() -> pa.RecordBatch:
            row = {"part": part, "block": block, "start_in_part": before, "doc_ids": doc_ids, "sizes": sizes, "payload": encode_block(np.concatenate(ids), vocabulary)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            part = batch["part"][0].as_py() if batch.num_rows else part
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder.each(batch["text"])):
                doc_ids.append(doc_id)
                sizes.append(len(found) + 1)
                ids += [found, end]
                held += sizes[-1]
                if held >= BLOCK_IDS:
                    yield close()
                    doc_ids, sizes, ids, held, before, block = [], [], [], 0, before + held, block + 1
        if ids:
            yield close()

    end = np.array([end_id], np.uint32)
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start_in_part", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("payload", pa.binary())])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    blocks = ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(pack, BLOCKS)
    with small_batches(docs.sparkSession):
        blocks.write.option("compression", "none").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of an archive: doc_id, start in the whole stream, n_tokens and ids (binary, 32-bit little-endian)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_block(row["payload"])
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                values = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                places = pa.array(starts + row["start"], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), places, pa.array(row["sizes"], pa.int64()), pa.array(values, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row a part, however many documents: small enough for one task and for every executor.
    begins = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("begin"))
    placed = blocks.join(F.broadcast(begins), "part").select((F.col("begin") + F.col("start_in_part")).alias("start"), "doc_ids", "sizes", "payload")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def checksums(documents: DataFrame) -> DataFrame:
    """``documents`` of an archive with the CRC-32 of each one's ids in place of the ids."""
    return documents.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
