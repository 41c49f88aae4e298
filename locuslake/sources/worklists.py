"""Work lists: which datasets each provider's load covers, and where their files are.

Each provider lists its files differently (a deCODE CSV manifest, a FinnGen TSV manifest, an
export of the UKB file catalog). They are normalised to one shape,
``(provider, dataset, file_name, source, ordinal)``: ``dataset`` is the lake's storage key,
``file_name`` the provenance written into the rows, ``source`` where the file comes from and
``ordinal`` the line order of the list. List columns are renamed on read so that they cannot
clash with data columns of the same name under Spark's case-insensitive resolution
(the catalog's ``id``/``name`` against UKB's ``ID`` and deCODE's ``Name``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from locuslake.functions.naming import finngen_dataset, gz_file_name, ukb_dataset
from locuslake.schema import (
    DECODE_MANIFEST_SCHEMA,
    DEFAULT_UKB_PARENT,
    FINNGEN_MANIFEST_SCHEMA,
    UKB_CATALOG_SCHEMA,
)

WORK_COLUMNS = ["provider", "dataset", "file_name", "source", "ordinal"]


def _read_by_header(spark: SparkSession, path: str, sep: str, schema: StructType, needed: tuple[str, ...]) -> DataFrame:
    """A delimited file with its columns bound by header name, in the types of ``schema``.

    The order of the columns and further columns do not matter. Declared columns that the file lacks
    are null, ``line_no`` is then the position in the file, and a missing ``needed`` one is an error.
    """
    lines = spark.read.option("header", True).option("sep", sep).csv(path)
    missing = [name for name in needed if name not in lines.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    def column(name: str) -> Column:
        if name in lines.columns:
            return F.col(f"`{name}`")
        return F.monotonically_increasing_id() if name == "line_no" else F.lit(None)

    return lines.select(*[column(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_decode_manifest(spark: SparkSession, path: str) -> DataFrame:
    """deCODE manifest CSV with at least ``urls`` and ``filename``."""
    return _read_by_header(spark, path, ",", DECODE_MANIFEST_SCHEMA, ("urls", "filename"))


def read_finngen_manifest(spark: SparkSession, path: str) -> DataFrame:
    """FinnGen manifest TSV with at least ``path_https``."""
    return _read_by_header(spark, path, "\t", FINNGEN_MANIFEST_SCHEMA, ("path_https",))


def decode_work_list(manifest: DataFrame) -> DataFrame:
    """deCODE work items: lines with a file name; dataset = file_name = filename, ordinal = line_no."""
    return (
        manifest.where(F.col("filename").isNotNull())
        .select(F.lit("decode").alias("provider"), F.col("filename").alias("dataset"),
                F.col("filename").alias("file_name"), F.col("urls").alias("source"),
                F.col("line_no").alias("ordinal"))
        .distinct()
    )


def finngen_work_list(manifest: DataFrame, limit: int | None = None) -> DataFrame:
    """FinnGen work items: lines whose URL ends in ``.gz``; dataset = file name without ``.gz``.

    ``limit`` keeps the first lines by ``line_no`` before any other rule, as a trial run does.
    """
    lines = manifest.select("line_no", "path_https")
    if limit is not None:
        lines = lines.orderBy("line_no").limit(limit)
    file_name = gz_file_name(F.col("path_https"))
    return (
        lines.withColumn("_file", file_name)
        .where(F.col("_file").isNotNull())
        .select(F.lit("finngen").alias("provider"), finngen_dataset(F.col("_file")).alias("dataset"),
                finngen_dataset(F.col("_file")).alias("file_name"), F.col("path_https").alias("source"),
                F.col("line_no").alias("ordinal"))
        .distinct()
    )


def ukb_entries(catalog: DataFrame, parent: str = DEFAULT_UKB_PARENT) -> DataFrame:
    """Catalog entries of one folder, with columns renamed to ``entry_*``."""
    return catalog.where(F.col("parentId") == parent).select(
        F.col("id").alias("entry_id"),
        F.col("name").alias("entry_name"),
        F.col("versionNumber").alias("entry_version"),
        F.col("modifiedOn").alias("entry_modified"),
    )


def ukb_work_list(catalog: DataFrame, parent: str = DEFAULT_UKB_PARENT) -> DataFrame:
    """UKB work items: catalog entries of ``parent``; dataset = name without ``.tar``, lower-cased."""
    return (
        ukb_entries(catalog, parent)
        .select(
            F.lit("ukb").alias("provider"),
            ukb_dataset(F.col("entry_name")).alias("dataset"),
            F.col("entry_name").alias("file_name"),
            F.col("entry_id").alias("source"),
            F.lit(None).cast("bigint").alias("ordinal"),
        )
        .distinct()
    )


def all_work_lists(decode_manifest: DataFrame, finngen_manifest: DataFrame, ukb_catalog: DataFrame,
                   parent: str = DEFAULT_UKB_PARENT) -> DataFrame:
    """The three work lists in one table, one row per work item, identical items once."""
    return (
        decode_work_list(decode_manifest)
        .unionByName(finngen_work_list(finngen_manifest))
        .unionByName(ukb_work_list(ukb_catalog, parent))
    )


def work_items(work: DataFrame) -> DataFrame:
    """Distinct ``(provider, dataset, file_name, source)``: repeated list lines count once."""
    return work.select("provider", "dataset", "file_name", "source").distinct()


def name_collisions(work: DataFrame) -> DataFrame:
    """Datasets named by two or more distinct sources; a load must fail them, not write twice."""
    return (
        work.groupBy("provider", "dataset")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"))
        .where(F.size("sources") >= 2)
        .select("provider", "dataset", F.size("sources").cast("bigint").alias("n_sources"), "sources")
    )
