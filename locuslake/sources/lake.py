"""The lake: its inventory (object listing), its classification and its rows.

Objects are addressed by keys relative to the lake base. Two layouts are understood under each
provider root:

* the per-object layout of the original lake: ``<root>/<dataset>.parquet`` (flat) and
  ``<root>/chr<N>/<dataset>.parquet`` (partition);
* the layout Spark writes for this library: ``<root>/dataset=<d>/part-*.parquet`` (flat) and
  ``<root>/chr=<N>/dataset=<d>/part-*.parquet`` (partition).

Everything else (folder markers, ``chrNone/`` files, ``.tmp`` leftovers, stray text files) is
``other``. Classification is a pure column expression over the key, so it runs inside the scan's
whole-stage code and needs no join. ``key`` is the logical object key: for files written by
Spark it names the partition (``<root>/chr<N>/<dataset>.parquet``) that the part files make up.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from locuslake.functions.naming import flat_key, hive_unescape, partition_key
from locuslake.schema import (
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    DEFAULT_ROOTS,
    LAKE_OBJECTS_SCHEMA,
    LAKE_ROWS_SCHEMA,
)
from locuslake.session import grouped_listing

INVENTORY_COLUMNS = ["path", "provider", "layout", "dataset", "chr"]

_REF_PARTITION = r"^chr([0-9]+)/[^/]*\.parquet$"
_HIVE_PARTITION = r"^chr=([0-9]+)/dataset=([^/]+)/[^/]+\.parquet$"
_HIVE_FLAT = r"^dataset=([^/]+)/[^/]+\.parquet$"


def _provider_and_rest(path: Column, roots: dict[str, str]) -> tuple[Column, Column]:
    provider = F.lit(None).cast("string")
    rest = F.lit(None).cast("string")
    # Longer roots are applied last, so that a root nested in another wins.
    for name, root in sorted(roots.items(), key=lambda kv: len(kv[1])):
        prefix = root.rstrip("/") + "/"
        hit = path.startswith(prefix)
        provider = F.when(hit, F.lit(name)).otherwise(provider)
        rest = F.when(hit, F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(rest)
    return provider, rest


def classify_paths(df: DataFrame, roots: dict[str, str] | None = None, path_col: str = "path") -> DataFrame:
    """Add ``provider``, ``layout`` (flat / partition / other), ``dataset``, ``chr`` and ``key``.

    Intermediate values are separate columns so that each pattern is evaluated once per key.
    """
    roots = roots or DEFAULT_ROOTS
    provider, rest = _provider_and_rest(F.col(path_col), roots)
    c = F.col
    staged = (
        df.withColumn("provider", provider)
        .withColumn("_rest", rest)
        .withColumn("_ref_flat", ~c("_rest").contains("/") & c("_rest").endswith(".parquet"))
        .withColumn("_ref_part", F.regexp_extract(c("_rest"), _REF_PARTITION, 1))
        .withColumn("_hive_part", F.regexp_extract(c("_rest"), _HIVE_PARTITION, 1))
        .withColumn("_hive_flat", F.regexp_extract(c("_rest"), _HIVE_FLAT, 1))
    )
    ref_part, hive_part, hive_flat = (c("_ref_part") != ""), (c("_hive_part") != ""), (c("_hive_flat") != "")
    layout = (
        F.when(c("provider").isNull(), F.lit("other"))
        .when(c("_ref_flat") | hive_flat, F.lit("flat"))
        .when(ref_part | hive_part, F.lit("partition"))
        .otherwise(F.lit("other"))
    )
    dataset = (
        F.when(c("_ref_flat") | ref_part, F.substring_index(F.substring_index(c("_rest"), "/", -1), ".parquet", 1))
        .when(hive_part, hive_unescape(F.regexp_extract(c("_rest"), _HIVE_PARTITION, 2)))
        .when(hive_flat, hive_unescape(c("_hive_flat")))
    )
    chr_text = F.when(ref_part, c("_ref_part")).when(hive_part, c("_hive_part"))
    classified = (
        staged.withColumn("layout", layout)
        .withColumn("dataset", F.when(c("layout") != "other", dataset))
        .withColumn("chr", F.when(c("layout") == "partition", chr_text.try_cast("int")))
    )
    root_of = F.create_map(*[x for kv in roots.items() for x in (F.lit(kv[0]), F.lit(kv[1].rstrip("/")))])
    key = (
        F.when(c("layout") == "partition",
               F.concat(root_of[c("provider")], F.lit("/chr"), c("chr").cast("string"), F.lit("/"),
                        c("dataset"), F.lit(".parquet")))
        .when(c("layout") == "flat", F.concat(root_of[c("provider")], F.lit("/"), c("dataset"), F.lit(".parquet")))
        .otherwise(F.col(path_col))
    )
    return classified.withColumn("key", key).drop("_rest", "_ref_flat", "_ref_part", "_hive_part", "_hive_flat")


def scan_inventory(objects: DataFrame, roots: dict[str, str] | None = None) -> DataFrame:
    """One row per listed object: ``path, provider, layout, dataset, chr``."""
    return classify_paths(objects.select("path"), roots).select(*INVENTORY_COLUMNS)


def list_lake(spark: SparkSession, base: str) -> DataFrame:
    """Listing of a lake folder as ``(path, size, modified)`` with keys relative to ``base``.

    File contents are not read. Spark's listing already hides ``_``- and ``.``-prefixed entries
    (commit staging, ``_SUCCESS``, checksum files). An absent base gives an empty listing.
    """
    base_norm = re.sub(r"^file:(//)?", "", base.rstrip("/"))
    try:
        with grouped_listing(spark):
            files = (
                spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
                .select("path", "length", "modificationTime")
            )
    except AnalysisException:
        return spark.createDataFrame([], LAKE_OBJECTS_SCHEMA)
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(base_norm) + "/", "")
    return files.select(
        rel.alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp").alias("modified"),
    )


def read_lake(rows: DataFrame, roots: dict[str, str] | None = None,
              chromosomes: list[int] | None = None) -> DataFrame:
    """Lake rows in the canonical schema, with provider, dataset and layout from the object key.

    ``rows`` holds ``path`` plus the canonical columns (``lake_rows``, or :func:`read_lake_files`).
    Rows of objects classed ``other`` are left out. With ``chromosomes`` the result is exactly
    the rows of the partition objects of those chromosomes; on a lake written by this library the
    filter is on the ``chr=`` folders, so the other folders are not read.
    """
    df = classify_paths(rows.withColumnRenamed("chr", "_row_chr"), roots).where(F.col("layout") != "other")
    if chromosomes is not None:
        df = df.where((F.col("layout") == "partition") & F.col("chr").isin(list(chromosomes)))
    return df.select(
        "provider", "dataset", "layout",
        *[(F.col("_row_chr") if c == "chr" else F.col(c)).alias(c) for c in CANONICAL_COLUMNS],
    )


def lake_current_view(rows: DataFrame, objects: DataFrame | None = None,
                      roots: dict[str, str] | None = None) -> DataFrame:
    """One row set per dataset: its flat object's rows if it has one, else its partitions' rows.

    Whether a dataset has a flat object is decided on the inventory (``objects``) when given,
    else on the rows themselves. The rows are scanned once: each is kept or dropped after a left
    join with the (small) set of datasets that have a flat object.
    """
    lake = read_lake(rows, roots)
    if objects is not None:
        flat = scan_inventory(objects, roots).where(F.col("layout") == "flat")
    else:
        flat = lake.where(F.col("layout") == "flat")
    flat_sets = flat.select("provider", "dataset").distinct().withColumn("_has_flat", F.lit(True))
    keep = (F.col("layout") == "flat") | F.col("_has_flat").isNull()
    return lake.join(flat_sets, ["provider", "dataset"], "left").where(keep).drop("layout", "_has_flat")


def read_lake_files(spark: SparkSession, base: str, roots: dict[str, str] | None = None,
                    retired: DataFrame | None = None, flat_only: bool = False) -> DataFrame:
    """Rows of all Parquet objects of the lake under ``base`` as ``(path, canonical columns)``.

    ``path`` is the logical object key, so the result can stand wherever ``lake_rows`` does.
    Partitions are read through Spark's partition discovery on ``chr=``/``dataset=`` folders, so
    a filter on ``chr`` prunes whole folders. Objects named after their dataset (``x.parquet``,
    ``chr1/x.parquet``) may differ in schema: whole numbers of any width are read as long ones, and
    columns that a file lacks are null. ``retired`` lists objects (path) to leave out. With ``flat_only``
    no partition is listed or opened.
    """
    roots = roots or DEFAULT_ROOTS
    parts = []
    for root in roots.values():
        folder = f"{base.rstrip('/')}/{root}"
        flat = [("dataset=*", FLAT_READ_SCHEMA, flat_key(root, F.col("dataset"))), ("*.parquet", NAMED_READ_SCHEMA, None)]
        partitions = [("chr=*", PARTITION_READ_SCHEMA, partition_key(root, F.col("chr"), F.col("dataset"))),
                      ("chr[0-9]*/*.parquet", NAMED_READ_SCHEMA, None)]
        for pattern, schema, key in flat if flat_only else flat + partitions:
            try:
                with grouped_listing(spark):
                    df = spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/{pattern}")
            except AnalysisException:
                continue
            file = _listed_path(F.col("_metadata.file_path"), root)
            if key is None:
                key = file
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CANONICAL_SCHEMA.fields]
            parts.append(df.select(file.alias("_file"), key.alias("path"), *columns))
    if not parts:
        return spark.createDataFrame([], LAKE_ROWS_SCHEMA)
    rows = reduce(DataFrame.unionByName, parts)
    if retired is not None:
        rows = rows.join(retired.select(F.col("path").alias("_file")), "_file", "left_anti")
    return rows.where("path <> ''").select("path", *CANONICAL_COLUMNS)


def _listed_path(file: Column, root: str) -> Column:
    """The object's path as the lake's listing names it, from the URI of its file."""
    place = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(place, f"/({re.escape(root.rstrip('/'))}/(?:chr[^/]*/)?[^/]+(?:/[^/]+)?)$", 1)


# Partition files carry no chr or dataset column; Spark takes both from the folder names.
PARTITION_READ_SCHEMA = StructType(
    [f for f in CANONICAL_SCHEMA.fields if f.name != "chr"]
    + [StructField("chr", IntegerType(), True), StructField("dataset", StringType(), True)]
)
FLAT_READ_SCHEMA = StructType([*CANONICAL_SCHEMA.fields, StructField("dataset", StringType(), True)])
# Files written by others store whole numbers in 32 or 64 bits.
NAMED_READ_SCHEMA = StructType([StructField(f.name, LongType() if f.name == "chr" else f.dataType, True) for f in CANONICAL_SCHEMA.fields])
