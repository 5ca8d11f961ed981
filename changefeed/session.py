"""Spark session settings and the shared working folder.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach. That folder is the cluster's ``spark.checkpoint.dir``; this module
reads it from the session and never invents one on a cluster. Only a local
session (tests, a laptop) with no setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def session_builder(app_name: str = "changefeed", master: str | None = None,
                    shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A builder with the settings every job here relies on.

    UTC session time zone (all timestamps are UTC), adaptive execution with
    partition coalescing and skew-join splitting, RocksDB for streaming
    state, and no web UI.

    The cache of compiled generated code is raised from 100 classes: one
    per-key scan plan generates well over a hundred classes (projections,
    orderings, whole-stage code), so with the default every query of a
    long-lived session evicts the previous ones and each executor compiles
    them again on the next run, which costs more CPU than the work itself.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(*STATE_STORE)
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and intermediate tables.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a new temporary folder, which is then recorded in the session so
    later calls agree; a cluster session without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="changefeed-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def _hadoop_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a plain path or a URI of any store Spark reads) is a
    folder; false when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which readers see whole or not at all."""
    target, fs = _hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    # Names that start with an underscore are hidden from Spark's readers.
    draft, _ = _hadoop_path(spark, os.path.join(os.path.dirname(path), f"_{uuid.uuid4().hex}"))
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, target):
        raise FileExistsError(path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that this run wrote its final name, which must be free."""
    (old, fs), (new, _) = _hadoop_path(spark, source), _hadoop_path(spark, target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(target)


# Bytes that a Python worker gets at once. Short rows still come by the
# thousands, and long texts do not pile up in its memory.
BATCH_BYTES = 4 << 20
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ready the session for functions over texts in Python workers: bound
    what they get at once, and send them this package, once per application."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="changefeed-"), "changefeed"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
