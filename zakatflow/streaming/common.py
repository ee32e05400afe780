"""Shared pieces of the streaming jobs: table streams, per-batch outputs and
the folders that hold their state.

Every micro-batch writes its outputs to a folder of its own attempt, then a commit
record that names the attempt, both as :mod:`zakatflow.sources.versions` does for
ledgers. Files of an attempt that died are never read, and a batch replayed after a
restart is skipped if it has a record. The record also holds the few values that
the next batch starts from. Spark's checkpoint under ``<folder>/checkpoint`` records
which input has been committed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ALL_SCHEMAS
from ..session import job_folder
from ..sources import versions
from ..sources.tables import file_system, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream with its declared schema.

    A table stored as the single file ``root/name.parquet`` is read from its
    folder with a file-name filter; a table stored as a folder, ``root/name.parquet``
    or ``root/name``, is read as that folder, so new files dropped into it arrive as
    new micro-batches.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(spark, root, name)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


# Version of the state and output layout; a new layout starts in a new folder.
STATE_LAYOUT = "v6"


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """The job's folder for one input source, under the shared checkpoint root."""
    key = hashlib.sha1(file_system(spark, source)[1].toString().encode()).hexdigest()[:16]
    return job_folder(spark, job, STATE_LAYOUT, key)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def committed(spark: SparkSession, folder: str, before: int | None = None) -> list[dict]:
    """The commit records of all batches, or of those ``before`` one, oldest first."""
    return [versions.manifest(spark, folder, n) for n in versions.numbers(spark, folder) if before is None or n < before]


def last_committed(spark: SparkSession, folder: str, before: int | None = None) -> dict | None:
    """The commit record of the latest batch, or of the latest ``before`` one."""
    found = [n for n in versions.numbers(spark, folder) if before is None or n < before]
    return versions.manifest(spark, folder, found[-1]) if found else None


def outputs(spark: SparkSession, records: list[dict], name: str, schema) -> DataFrame:
    """The rows of output ``name`` that the batches of ``records`` committed."""
    if not records:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[r["tables"][name] for r in records])


def run_available(stream: DataFrame, folder: str, handle) -> None:
    """Process everything available now through ``handle(batch_df, batch_id)``, but for batches committed before."""

    def once(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in versions.numbers(batch.sparkSession, folder):
            handle(batch, batch_id)

    q = (
        stream.writeStream.foreachBatch(once)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
