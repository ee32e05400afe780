"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution (runtime broadcast
# decisions from measured sizes, partition coalescing, skew-join splitting),
# ANSI semantics, and one session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "zakatflow", shuffle_partitions: int = 8, **extra) -> SparkSession:
    """A session for local runs: the recommended settings and no web UI."""
    b = SparkSession.builder.master(master).appName(app)
    conf = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.ui.enabled": "false"}
    conf.update(extra)
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory, and to a new temporary
    folder where one process runs everything. Raises on a cluster when neither is
    set: a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="zakatflow-")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for one job's state or output."""
    return os.path.join(checkpoint_root(spark), "zakatflow", *parts)


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``job``."""
    return job_folder(spark, job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: its rows stay as they are from then on."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(job: Callable, items: Iterable, at_once: int = 4) -> list:
    """``job`` of every item, up to ``at_once`` of them at the same time: stages of small jobs leave cores idle."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(job, items))
