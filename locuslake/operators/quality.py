"""Quality checks on raw and harmonised rows: labels, rejects, lookups, duplicates, coverage.

All are grouped aggregates with partial (map-side) aggregation; lookups are joined after they
are reduced to one row per key, so a repeated key never multiplies the raw rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.naming import finngen_dataset, ukb_dataset
from locuslake.functions.stats import starts_with_rs
from locuslake.operators.harmonise import (
    ALL_PROVIDER_COLUMNS,
    decode_bad_files,
    harmonise_decode,
    with_chromosome_check,
)

DS = ["provider", "dataset"]
ROW_KEY = ["provider", "dataset", "SNP", "chr", "pos", "effect_allele", "other_allele"]


def decode_chromosome_check(stats: DataFrame) -> DataFrame:
    """Per deCODE file: rows, rows with no ``chr`` label, rows with an unreadable label, and fails."""
    df = with_chromosome_check(stats.select("url", "Chrom"))
    return df.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_label").isNull(), 1)).alias("n_unplaced"),
        F.count(F.when(F.col("_label_bad"), 1)).alias("n_invalid"),
    ).withColumn("fails", F.col("n_invalid") > 0)


def rejected_rows(decode_stats: DataFrame, finngen_stats: DataFrame, ukb_stats: DataFrame,
                  ukb_mapping: DataFrame) -> DataFrame:
    """Raw rows that harmonisation drops or cannot place, with the first reason that applies.

    Columns: ``provider, dataset, reason, record`` where ``record`` is the raw row as JSON, so
    that the three providers' rows share one quarantine table.
    """
    bad = F.broadcast(decode_bad_files(decode_stats).withColumn("_bad_file", F.lit(True)))
    d = with_chromosome_check(decode_stats).join(bad, "url", "left")
    d_reason = (
        F.when(F.col("_bad_file").isNotNull(), "chr_invalid")
        .when(F.col("rsids").isNull(), "snp_missing")
        .when(~starts_with_rs(F.col("rsids")), "snp_not_rs")
        .when(F.col("_label").isNull(), "chr_unplaced")
    )
    decode_cols = [c for c in decode_stats.columns]
    decode = d.select(
        F.lit("decode").alias("provider"), F.col("url").alias("dataset"), d_reason.alias("reason"),
        F.to_json(F.struct(*decode_cols)).alias("record"),
    )
    f_reason = (
        F.when(F.col("rsids").isNull(), "snp_missing")
        .when(~starts_with_rs(F.col("rsids")), "snp_not_rs")
    )
    finngen = finngen_stats.select(
        F.lit("finngen").alias("provider"), finngen_dataset(F.col("url")).alias("dataset"),
        f_reason.alias("reason"), F.to_json(F.struct(*finngen_stats.columns)).alias("record"),
    )
    ukb_cols = ukb_stats.columns
    # One join tells both reasons: a row is rejected once without a mapping line, and once for each line without rsID.
    lines = ukb_mapping.groupBy("ID").agg(F.count(F.when(F.col("rsid").isNull(), 1)).cast("int").alias("_no_rsid"))
    u_reasons = F.when(F.col("_no_rsid").isNull(), F.array(F.lit("unmapped"))).otherwise(
        F.array_repeat(F.lit("rsid_missing"), F.col("_no_rsid")))
    ukb = ukb_stats.join(lines, "ID", "left").where("_no_rsid IS NULL OR _no_rsid > 0").select(
        F.lit("ukb").alias("provider"), ukb_dataset(F.col("archive")).alias("dataset"),
        F.explode(u_reasons).alias("reason"), F.to_json(F.struct(*ukb_cols)).alias("record"),
    )
    return decode.unionByName(finngen).unionByName(ukb).where(F.col("reason").isNotNull())


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows per ``(provider, dataset, reason)``."""
    return rejects.groupBy(*DS, "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_chromosomes(harmonised: DataFrame) -> DataFrame:
    """Per dataset: sorted distinct chromosomes, whether some row lacks one, and rows."""
    return harmonised.groupBy(*DS).agg(
        F.array_sort(F.collect_set("chr")).alias("chromosomes"),
        F.max(F.col("chr").isNull()).alias("has_null_chr"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def duplicate_row_audit(harmonised: DataFrame) -> DataFrame:
    """Variant rows a dataset holds more than once: copies and distinct versions (nulls equal)."""
    versions = harmonised.groupBy(*ALL_PROVIDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*ROW_KEY)
        .agg(F.sum("_copies").cast("bigint").alias("n_copies"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_copies") >= 2)
    )


def position_consistency(harmonised: DataFrame) -> DataFrame:
    """rsIDs placed at two or more distinct (chr, pos) pairs."""
    rows = harmonised.where(starts_with_rs(F.col("SNP")) & F.col("chr").isNotNull() & F.col("pos").isNotNull())
    return (
        rows.groupBy("SNP").agg(
            F.count_distinct("chr", "pos").alias("n_pairs"),
            F.count_distinct("provider").alias("n_providers"),
            F.count(F.lit(1)).alias("n_rows"),
        ).where(F.col("n_pairs") >= 2)
    )


def approx_distinct_variants(harmonised: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct SNPs per provider and over all (HyperLogLog++ sketches)."""
    df = harmonised.rollup("provider").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("SNP", rsd).cast("bigint").alias("approx_snps"),
        F.grouping_id().alias("_g"),
    )
    return df.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("provider")).alias("provider"),
        "n_rows", "approx_snps",
    )


def lookup_key_duplicates(annotation: DataFrame, mapping: DataFrame) -> DataFrame:
    """Lookup keys on two or more lines, with the number of distinct values they carry."""
    ann = annotation.where(F.col("Name").isNotNull()).groupBy(F.col("Name").alias("key")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("effectAlleleFreq").alias("n_values"),
    ).withColumn("lookup", F.lit("annotation"))
    mp = mapping.where(F.col("ID").isNotNull()).groupBy(F.col("ID").alias("key")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("rsid", "POS38").alias("n_values"),
    ).withColumn("lookup", F.lit("mapping"))
    return ann.unionByName(mp).where(F.col("n_lines") >= 2).select("lookup", "key", "n_lines", "n_values")


def annotation_coverage(stats: DataFrame, manifest: DataFrame, annotation: DataFrame) -> DataFrame:
    """Per deCODE file: rsID rows, those with no or several annotation lines, and null-eaf output rows."""
    lines = annotation.groupBy("Name").agg(F.count(F.lit(1)).alias("_lines"))
    rs = stats.where(starts_with_rs(F.col("rsids"))).select("url", "Name").join(lines, "Name", "left")
    cov = rs.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_lines").isNull(), 1)).alias("n_unmatched"),
        F.count(F.when(F.col("_lines") >= 2, 1)).alias("n_multi"),
    )
    null_eaf = (
        harmonise_decode(stats, manifest, annotation, keep_url=True)
        .groupBy("url").agg(F.count(F.when(F.col("eaf").isNull(), 1)).alias("n_null_eaf"))
    )
    urls = stats.select("url").distinct()
    df = urls.join(cov, "url", "left").join(null_eaf, "url", "left")
    return df.select("url", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("n_rows", "n_unmatched", "n_multi", "n_null_eaf")])


def mapping_coverage(stats: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per UKB archive: rows, unmapped and multiply mapped rows, output rows, and their gaps."""
    has_id = F.col("rsid").isNotNull()
    per_id = mapping.groupBy("ID").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(has_id, 1)).alias("_out"),
        F.count(F.when(has_id & F.col("POS38").isNull(), 1)).alias("_no_pos"),
        F.count(F.when(has_id & ~starts_with_rs(F.col("rsid")), 1)).alias("_not_rs"),
    )
    df = stats.select("archive", "ID").join(per_id, "ID", "left")
    return df.groupBy("archive").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_lines").isNull(), 1)).alias("n_unmapped"),
        F.count(F.when(F.col("_lines") >= 2, 1)).alias("n_multi"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("n_out"),
        F.coalesce(F.sum("_no_pos"), F.lit(0)).cast("bigint").alias("n_no_pos"),
        F.coalesce(F.sum("_not_rs"), F.lit(0)).cast("bigint").alias("n_not_rs"),
    )
