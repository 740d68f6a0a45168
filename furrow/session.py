"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# State store that keeps streaming aggregation state on local disk instead of
# the JVM heap, so running counts over large key spaces fit.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Up to this many folders of a watched tree, or files of a micro-batch, are
# listed in the driver, which keeps the names of all landed files anyway.
# Spark's default is 32; beyond it a job lists them, and the status of every
# file comes back in task results, for the whole tree again at each start. A
# store that takes long to answer for one file is better off with the default.
WATCH_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}


def build_session(app_name: str = "furrow", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, the RocksDB state store and the web UI off.

    ``master`` and ``shuffle_partitions`` are left to the cluster's defaults
    unless given.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    for key, value in WATCH_CONF.items():
        b = b.config(key, value)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


@contextmanager
def watching(spark: SparkSession) -> Iterator[None]:
    """Give a session made elsewhere the settings for watching folders while streams run in it."""
    before = {key: spark.conf.get(key, None) for key in WATCH_CONF}
    for key, value in WATCH_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Where the
    session names none, a ``_furrow`` folder under the SQL warehouse is used,
    which is shared storage on a cluster as well.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_furrow"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by plain Python."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "watching", "checkpoint_root", "scratch_path", "local_path"]
