"""Spark session settings and shared scratch locations.

Jobs never pick machine-local folders on their own: intermediate tables and streaming
checkpoints live under the cluster's shared ``spark.checkpoint.dir``. Only when that setting is
absent (a laptop or a test) is a private temporary folder chosen and registered.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice, skew-join
# splitting, rebalanced writes), zstd Parquet and UTC timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "locuslake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    In local mode a private temporary folder is registered when none is set; on a cluster the
    setting is required, since a folder on the driver's disk is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    private = tempfile.mkdtemp(prefix="locuslake-ckpt-")
    sc.setCheckpointDir(private)
    return private


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder (not created here)."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread_tasks(spark: SparkSession) -> int:
    """Tasks for work on many files or folders: several for each core, however many files there are."""
    return 8 * spark.sparkContext.defaultParallelism


_LISTING = threading.RLock()


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """While a reader is being created: list folders in groups, not each in a task of its own.

    A lake has a folder for every chromosome of every dataset. Starting a task for one, and sending its
    result to the driver, costs far more than listing it. The setting belongs to the session, so threads
    that share one take turns.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _LISTING:
        before = spark.conf.get(setting)
        spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
        try:
            yield
        finally:
            spark.conf.set(setting, before)


def store_rows(rows: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back: computed once for several
    uses, without holding executor memory, and safe when executors are lost."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
