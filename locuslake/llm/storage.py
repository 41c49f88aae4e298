"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.session import scratch_path


def written(table: DataFrame, label: str) -> DataFrame:
    """The table read back from shared storage: computed once, safe when executors are lost, and of
    a size that the planner knows when it chooses a join."""
    path = scratch_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def numbered(table: DataFrame, label: str) -> DataFrame:
    """The table with a number for each ``row``, stored together.

    Spark may split the files of a table differently each time it reads them, for instance after an
    executor is lost, so numbers made by separate reads do not belong to the same rows.
    """
    return written(table.select(F.monotonically_increasing_id().alias("row"), *[F.col(f"`{c}`") for c in table.columns]), label)
