"""Lake bookkeeping: which datasets and partitions exist, which are complete, pending or stale.

Everything here works on the inventory (one row per listed object, classified by
:func:`lake_inventory`) and, where row counts matter, on lake rows. All
results are grouped aggregates and joins on ``(provider, dataset[, chr])``; arrays collected per
dataset hold at most one entry per chromosome value, so their size does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.naming import ukb_dataset
from locuslake.schema import EXPECTED_CHROMOSOMES
from locuslake.sources.lake import classify_paths

DS = ["provider", "dataset"]


def lake_inventory(objects: DataFrame, roots: dict[str, str] | None = None) -> DataFrame:
    """Listed objects (``path, size, modified``) with their classification and logical key."""
    return classify_paths(objects, roots)


def _expected_array(expected) -> F.Column:
    return F.array(*[F.lit(int(c)) for c in sorted(set(expected))])


def partition_completeness(inventory: DataFrame, expected=EXPECTED_CHROMOSOMES) -> DataFrame:
    """Per dataset with partitions: present and missing chromosomes, and whether it is complete.

    Partitions outside ``expected`` count as present but never complete a dataset.
    """
    present = (
        inventory.where(F.col("layout") == "partition")
        .groupBy(*DS)
        .agg(F.array_sort(F.collect_set("chr")).alias("present"))
    )
    missing = F.array_sort(F.array_except(_expected_array(expected), F.col("present")))
    return present.select(*DS, "present", missing.alias("missing")).withColumn(
        "complete", F.size("missing") == 0
    )


def done_datasets(inventory: DataFrame, expected=EXPECTED_CHROMOSOMES) -> DataFrame:
    """``(provider, dataset)`` that a load skips: a flat object exists, or every expected partition."""
    flat = inventory.where(F.col("layout") == "flat").select(*DS)
    complete = partition_completeness(inventory, expected).where("complete").select(*DS)
    return flat.unionByName(complete).distinct()


def existing_partitions(inventory: DataFrame) -> DataFrame:
    """Distinct ``(provider, dataset, chr)`` that have a partition object."""
    return inventory.where(F.col("layout") == "partition").select(*DS, "chr").distinct()


def lake_dataset_status(work: DataFrame, inventory: DataFrame, expected=EXPECTED_CHROMOSOMES) -> DataFrame:
    """State of every work-list dataset: complete, flat_partial, flat, partial or missing."""
    datasets = work.select(*DS).distinct()
    flat = inventory.where(F.col("layout") == "flat").select(*DS).distinct().withColumn("has_flat", F.lit(True))
    parts = (
        inventory.where(F.col("layout") == "partition").groupBy(*DS)
        .agg(F.countDistinct("chr").alias("n_partitions"))
    )
    complete = partition_completeness(inventory, expected).select(*DS, "complete")
    df = (
        datasets.join(flat, DS, "left").join(parts, DS, "left").join(complete, DS, "left")
        .select(
            *DS,
            F.coalesce("has_flat", F.lit(False)).alias("has_flat"),
            F.coalesce("n_partitions", F.lit(0)).cast("bigint").alias("n_partitions"),
            F.coalesce("complete", F.lit(False)).alias("_complete"),
        )
    )
    state = (
        F.when(F.col("_complete"), "complete")
        .when(F.col("has_flat") & (F.col("n_partitions") > 0), "flat_partial")
        .when(F.col("has_flat"), "flat")
        .when(F.col("n_partitions") > 0, "partial")
        .otherwise("missing")
    )
    return df.select(*DS, "has_flat", "n_partitions", state.alias("state"))


def pending_datasets(status: DataFrame) -> DataFrame:
    """Work-list datasets a load must still do: neither flat nor complete."""
    return status.where(F.col("state").isin("partial", "missing")).select(*DS, "state")


def missing_partitions(harmonised: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(provider, dataset, chr)`` that harmonised rows would fill but the lake does not hold."""
    counts = (
        harmonised.where(F.col("chr").isNotNull())
        .groupBy(*DS, "chr").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.join(existing_partitions(inventory), [*DS, "chr"], "left_anti").select(*DS, "chr", "n_rows")


def objects_by_key(inventory: DataFrame, layout: str) -> DataFrame:
    """Logical objects of one layout: ``(path, provider, dataset, chr, size)``, one row per key.

    Files Spark wrote for one partition share a key; their sizes add up.
    """
    return (
        inventory.where(F.col("layout") == layout)
        .groupBy(F.col("key").alias("path"), *DS, "chr")
        .agg(F.sum("size").alias("size"), F.max("modified").alias("modified"))
    )


def _rows_per_object(rows: DataFrame, objects: DataFrame, by_chr: bool) -> DataFrame:
    keys = [F.col("path"), F.col("chr")] if by_chr else [F.col("path")]
    return (
        rows.join(objects.select("path"), "path", "left_semi")
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    )


def flat_files_to_migrate(inventory: DataFrame, rows: DataFrame) -> DataFrame:
    """Flat objects with their row count, chromosomes and how many of those already have partitions."""
    flat = objects_by_key(inventory, "flat").select("path", *DS)
    per_chr = _rows_per_object(rows, flat, by_chr=True)
    existing = existing_partitions(inventory).withColumn("_exists", F.lit(1))
    detail = flat.join(per_chr, "path", "left").join(existing, [*DS, "chr"], "left")
    return detail.groupBy("path", *DS).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_set("chr")).alias("chromosomes"),
        F.count(F.when(F.col("chr").isNotNull() & F.col("_exists").isNotNull(), 1)).alias("n_existing"),
    ).select("path", *DS, "n_rows", "chromosomes", "n_existing")


def retire_flat_check(inventory: DataFrame, rows: DataFrame) -> DataFrame:
    """Flat objects whose partitions hold all their rows, chromosome by chromosome.

    Safe means: some rows, none with a null chromosome, and for every chromosome the partition
    object of the same dataset holds exactly as many rows as the flat object (0 if absent).
    """
    flat = objects_by_key(inventory, "flat").select("path", *DS)
    parts = objects_by_key(inventory, "partition").select("path", *DS, "chr")
    # Both sides use the same counts, so that the rows are read once.
    counts = rows.groupBy("path", "chr").agg(F.count(F.lit(1)).alias("n"))
    flat_counts = counts.join(flat.select("path"), "path", "left_semi")
    part_counts = (
        parts.join(counts.groupBy("path").agg(F.sum("n").alias("n")), "path", "left")
        .select(*DS, "chr", F.coalesce("n", F.lit(0)).alias("part_n"))
    )
    detail = flat.join(flat_counts, "path", "left").join(part_counts, [*DS, "chr"], "left")
    agg = detail.groupBy("path", "dataset").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_distinct("chr").alias("n_chr"),
        F.count(F.when(F.col("chr").isNotNull() & (F.col("n") == F.coalesce("part_n", F.lit(0))), 1))
        .alias("n_matching"),
        F.max(F.col("chr").isNull() & F.col("n").isNotNull()).alias("_null_chr"),
    )
    safe = (
        (F.col("n_rows") > 0) & ~F.coalesce("_null_chr", F.lit(False))
        & (F.col("n_matching") == F.col("n_chr"))
    )
    return agg.select("path", "dataset", "n_rows", "n_chr", "n_matching", safe.alias("safe"))


def lake_unknown_objects(inventory: DataFrame, work: DataFrame) -> DataFrame:
    """Objects that are neither dataset files nor partitions, or whose dataset no work list names."""
    inv = inventory.select("path", "provider", "layout", "dataset", "size", "modified")
    known = work.select(*DS).distinct().withColumn("_known", F.lit(True))
    df = inv.join(known, DS, "left")
    reason = (
        F.when(F.col("layout") == "other", "other_layout")
        .when(F.col("_known").isNull(), "orphan")
    )
    return df.select("path", reason.alias("reason"), "size", "modified").where(F.col("reason").isNotNull())


def late_catalog_updates(entries: DataFrame, inventory: DataFrame) -> DataFrame:
    """Catalog entries modified after the lake last wrote their dataset.

    ``entries`` are :func:`locuslake.sources.worklists.ukb_entries` of one folder.
    """
    inv = inventory.where((F.col("provider") == "ukb") & (F.col("layout") != "other"))
    last = inv.groupBy("dataset").agg(F.max("modified").alias("lake_modified"))
    df = entries.withColumn("dataset", ukb_dataset(F.col("entry_name"))).join(last, "dataset")
    return df.where(F.col("entry_modified") > F.col("lake_modified")).select(
        F.col("entry_id").alias("id"),
        F.col("entry_name").alias("name"),
        "dataset",
        F.col("entry_version").alias("versionNumber"),
        F.col("entry_modified").alias("modifiedOn"),
        "lake_modified",
    )


def stale_partitions(inventory: DataFrame, rows: DataFrame, harmonised: DataFrame) -> DataFrame:
    """Partition objects whose row count differs from what current source data would write."""
    parts = objects_by_key(inventory, "partition").select("path", *DS, "chr")
    lake_n = _rows_per_object(rows, parts, by_chr=False).withColumnRenamed("n", "lake_rows_n")
    source = harmonised.groupBy(*DS, "chr").agg(F.count(F.lit(1)).alias("source_rows_n"))
    sourced = harmonised.select(*DS).distinct()
    df = (
        parts.join(sourced, DS, "left_semi")
        .join(lake_n, "path", "left")
        .join(source, [*DS, "chr"], "left")
        .select(
            "path", *DS, "chr",
            F.coalesce("lake_rows_n", F.lit(0)).cast("bigint").alias("lake_rows_n"),
            F.coalesce("source_rows_n", F.lit(0)).cast("bigint").alias("source_rows_n"),
        )
    )
    return df.withColumn("stale", F.col("lake_rows_n") != F.col("source_rows_n"))


def partition_size_profile(inventory: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows and objects per provider and chromosome, with the largest object by rows and bytes."""
    parts = objects_by_key(inventory, "partition")
    per_object = _rows_per_object(rows, parts, by_chr=False)
    df = parts.join(per_object, "path", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return df.groupBy("provider", "chr").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.max("n").cast("bigint").alias("max_rows"),
        F.max("size").cast("bigint").alias("max_bytes"),
    )


__all__ = [
    "partition_completeness",
    "done_datasets",
    "existing_partitions",
    "lake_dataset_status",
    "pending_datasets",
    "missing_partitions",
    "flat_files_to_migrate",
    "retire_flat_check",
    "lake_unknown_objects",
    "late_catalog_updates",
    "stale_partitions",
    "partition_size_profile",
    "lake_inventory",
    "objects_by_key",
]
