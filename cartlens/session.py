"""Session helpers: a tuned local session for tests and scripts, and the
shared folders that jobs use for checkpoints and written tables."""

from __future__ import annotations

import gc
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "cartlens.store.dir"


def build_session(master: str | None = None, app_name: str = "cartlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session's context.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session,
    whose tasks share the machine's disk, gets a temporary folder when none is
    named; elsewhere a missing setting is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="cartlens-checkpoints-")
    context.setCheckpointDir(folder)
    return folder


def is_local(spark: SparkSession) -> bool:
    """Whether tasks run inside the driver's own process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def store_root(spark: SparkSession) -> str:
    """Root folder for tables and models written by the jobs.

    ``cartlens.store.dir`` wins; otherwise the session's warehouse folder,
    which on a cluster is shared storage by configuration.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cartlens"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the store for one run of ``job``."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the steps that reuse it.

    The rows go to the shared checkpoint folder, so they survive the loss of
    executors.  With ``spark.cleaner.referenceTracking.cleanCheckpoints`` on,
    Spark removes the files once nothing refers to the frame any more.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def unused_shuffles_removed(spark: SparkSession, seconds: float = 15) -> Iterator[None]:
    """While the block runs, let Spark remove the shuffle files that nothing refers to any more.

    Spark removes them once the driver's JVM has collected the objects that
    own them.  A driver with free memory may not do so for a long time, while
    an iterative fit fills the executors' disks.
    """
    jvm, done = spark.sparkContext._jvm, threading.Event()

    def collect() -> None:
        gc.collect()  # frames that only Python still holds
        jvm.System.gc()
        while not done.wait(seconds):
            jvm.System.gc()
        gc.collect()
        jvm.System.gc()
        # Events of the last jobs may still have held some of their shuffles.
        time.sleep(1)
        jvm.System.gc()

    thread = threading.Thread(target=collect, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()
