"""Read the project's input tables from a folder of Parquet tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locuslake.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` read with the table's declared schema (no inference)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, d).decode_stats``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
