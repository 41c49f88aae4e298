"""Writing the lake: chromosome partitions and flat dataset objects, and reading them back.

Partitions are written by Spark's partitioned Parquet writer under ``<folder>/chr=<N>/dataset=<d>/``, flat
objects under ``<folder>/dataset=<d>/``. A write replaces exactly the objects that its rows belong to and
leaves all others alone (dynamic partition overwrite). To keep existing partitions, callers remove their
rows first.

The rows are rebalanced on the partition columns before the write: adaptive execution splits a
large object over several tasks (several files in one folder) and merges small ones, so a
dataset holding a large share of the rows does not end up in one task. The commit moves files into place
one by one; :mod:`locuslake.plans.ledger` tells what a stopped run left behind.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from locuslake.session import grouped_listing
from locuslake.sources.lake import FLAT_READ_SCHEMA, PARTITION_READ_SCHEMA, classify_paths


# For lakes on a mounted folder (``file:``); other stores are not affected. Hadoop's default writes a checksum
# file beside each file and starts four processes to set the permissions of the two, which takes far longer than
# writing a small partition. Parquet keeps checksums of its own inside the file.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true",
                     "parquet.page.write-checksum.enabled": "true"}


def _replace_objects(rows: DataFrame, folder: str, *columns: str) -> None:
    (rows.hint("rebalance", *columns).write.partitionBy(*columns).option("compression", "zstd").options(**PLAIN_LOCAL_FILES)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder))


def write_partitions(rows: DataFrame, folder: str) -> None:
    """Write canonical rows with ``dataset`` as Parquet partitioned by ``chr`` and ``dataset``."""
    _replace_objects(rows.where(F.col("chr").isNotNull()), folder, "chr", "dataset")


def write_flat(rows: DataFrame, folder: str) -> None:
    """Write one flat object per dataset: the files under ``<folder>/dataset=<d>/``."""
    _replace_objects(rows, folder, "dataset")


def write_objects(rows: DataFrame, folder: str) -> None:
    """Write lake rows with their object's ``path``, one folder per object, with all columns as they are."""
    _replace_objects(rows, folder, "path")


def snapshot_inventory(spark: SparkSession, objects: DataFrame, lake_base: str,
                       roots: dict[str, str] | None = None) -> DataFrame:
    """Fix the classified lake listing before a job writes, as a table under ``<lake_base>/_listing/``.

    A listing read from storage is lazy, and the job's own writes would change it under the job.
    The snapshot holds one row per object with its classification, so later plans read plain
    columns instead of re-evaluating the key patterns, and it stays small next to the data. An
    inventory that is already a snapshot (it has a ``layout`` column) is returned as it is.
    """
    if "layout" in objects.columns:
        return objects
    target = f"{lake_base.rstrip('/')}/_listing/{uuid.uuid4().hex[:12]}"
    classify_paths(objects.select("path", "size", "modified"), roots).write.parquet(target)
    return spark.read.parquet(target)


def store_small_table(spark: SparkSession, df: DataFrame, lake_base: str, label: str) -> DataFrame:
    """Write a small per-dataset table under ``<lake_base>/_status/`` and read it back.

    Used for results that several later steps need (validation failures), so that the raw rows
    behind them are scanned once and the table survives the loss of an executor.
    """
    target = f"{lake_base.rstrip('/')}/_status/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(target)
    return spark.read.parquet(target)


def _read(spark: SparkSession, folder: str, pattern: str, schema: StructType) -> DataFrame:
    try:
        with grouped_listing(spark):
            return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/{pattern}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the partitions under ``folder``, with ``chr`` and ``dataset`` from the folder names."""
    return _read(spark, folder, "chr=*", PARTITION_READ_SCHEMA)


def read_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the flat dataset objects under ``folder``, with ``dataset`` from the folder names."""
    return _read(spark, folder, "dataset=*", FLAT_READ_SCHEMA)
