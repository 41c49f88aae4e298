"""Lookups stored in buckets of their join key, for loads that join them again and again.

The annotation and the variant mapping change with a provider's release, while every load joins them. Stored
once in buckets, a lookup is read as it lies, and a join shuffles only the other side. The result is an
ordinary DataFrame that takes the place of the raw lookup in every load and harmonisation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKETS = 1024


def table_name(path: str) -> str:
    """The name under which the session's catalog knows the lookup stored at ``path``."""
    return f"lookup_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


def store_lookup(lookup: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write a lookup to the new folder ``path`` in ``buckets`` files by ``key`` and return it as stored.

    The number of buckets is that of the tasks of a join, so it should be no less than
    ``spark.sql.shuffle.partitions``. Null keys and repeated keys are kept.
    """
    (lookup.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table_name(path)))
    return lookup.sparkSession.table(table_name(path))


def open_lookup(spark: SparkSession, schema: StructType, key: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """A lookup that :func:`store_lookup` wrote, in this session or an earlier one, with the same key and buckets."""
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (path '{location}') "
                  f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS")
    return spark.table(name)
