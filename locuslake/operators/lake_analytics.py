"""Analytics over the lake's current rows (one row set per dataset, see ``lake_current_view``).

All of these are filters or grouped aggregates with map-side partial aggregation, so a dataset
that holds a large share of the rows is combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.stats import CHI2_1DF_MEDIAN, GENOME_WIDE_MLOGP, with_chi2_1df_isf

DS = ["provider", "dataset"]


def significant_hits(view: DataFrame, threshold: float = GENOME_WIDE_MLOGP) -> DataFrame:
    """Rows with ``mlogp >= threshold``; judged on mlogp, so an underflowed p-value of 0 stays."""
    return view.where(F.col("mlogp") >= F.lit(threshold)).select(
        *DS, "SNP", "chr", "pos", "beta", "se", "pval", "mlogp"
    )


def region_associations(view: DataFrame, chromosome: int = 6, start: int = 1, end: int = 5_000_000) -> DataFrame:
    """Rows on ``chromosome`` with ``start <= pos <= end`` (inclusive)."""
    return view.where(
        (F.col("chr") == F.lit(chromosome)) & F.col("pos").between(F.lit(start), F.lit(end))
    ).select(*DS, "SNP", "chr", "pos", "effect_allele", "other_allele", "beta", "se", "pval", "mlogp")


def lookup_snps(view: DataFrame, snps: DataFrame, column: str = "SNP") -> DataFrame:
    """Rows whose SNP equals one of the listed identifiers exactly.

    ``snps`` is a one-column DataFrame, so the list may be as long as the data; repeated list
    entries do not repeat rows because the match is a semi-join.
    """
    wanted = snps.select(F.col(column).alias("SNP")).where(F.col("SNP").isNotNull())
    return view.join(wanted, "SNP", "left_semi").select(
        *DS, "SNP", "chr", "pos", "effect_allele", "other_allele", "eaf", "beta", "se", "pval", "mlogp"
    )


def top_hit_per_dataset(view: DataFrame) -> DataFrame:
    """The strongest row of each dataset; ties go to the smallest chr, pos, then SNP, nulls last."""
    order_key = F.struct(
        (-F.col("mlogp")).alias("k0"),
        F.col("chr").isNull().alias("k1"), F.col("chr").alias("k2"),
        F.col("pos").isNull().alias("k3"), F.col("pos").alias("k4"),
        F.col("SNP").isNull().alias("k5"), F.col("SNP").alias("k6"),
    )
    best = F.min(F.when(F.col("mlogp").isNotNull(),
                        F.struct(order_key.alias("key"), F.struct("SNP", "chr", "pos", "beta", "mlogp").alias("row"))))
    df = view.groupBy(*DS).agg(best.alias("best"), F.count(F.lit(1)).alias("n_rows"))
    return df.where(F.col("best").isNotNull()).select(
        *DS,
        F.col("best.row.SNP").alias("SNP"),
        F.col("best.row.chr").alias("chr"),
        F.col("best.row.pos").alias("pos"),
        F.col("best.row.beta").alias("beta"),
        F.col("best.row.mlogp").alias("mlogp"),
        "n_rows",
    )


def snp_dataset_counts(view: DataFrame) -> DataFrame:
    """Per identifier: distinct datasets, distinct providers and rows."""
    return view.where(F.col("SNP").isNotNull()).groupBy("SNP").agg(
        F.count_distinct("provider", "dataset").alias("n_datasets"),
        F.count_distinct("provider").alias("n_providers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def lake_dataset_summary(view: DataFrame) -> DataFrame:
    """Per dataset: rows, distinct SNPs and chromosomes, null frequencies, duplicate rows, top mlogp.

    Duplicates are counted in two steps (distinct rows first, then per dataset), so that rows
    with nulls compare equal, as whole-row equality requires.
    """
    distinct_rows = view.groupBy(*view.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy(*DS).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count_distinct("SNP").alias("n_snps"),
        F.count_distinct("chr").alias("n_chr"),
        F.sum(F.when(F.col("eaf").isNull(), F.col("_copies")).otherwise(0)).cast("bigint").alias("n_null_eaf"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("n_dup"),
        F.max("mlogp").alias("max_mlogp"),
    )


def genomic_inflation(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Genomic inflation factor per dataset: median chi-square of the p-values over 0.4549364.

    The chi-square value falls as the p-value rises, so the median chi-square is the transform
    of the median p-value. The median is found exactly but without sorting whole datasets: an
    approximate quantile sketch (mergeable, partial per task) brackets the middle ranks, only the
    rows inside the bracket are ranked, and the transform (a JVM expression) runs once per dataset.
    """
    usable = view.where(F.col("pval").isNotNull() & (F.col("pval") >= 0) & (F.col("pval") <= 1)).select(*DS, "pval")
    delta = 5.0 / accuracy
    bounds = usable.groupBy(*DS).agg(
        F.count(F.lit(1)).alias("n_used"),
        F.percentile_approx("pval", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("_q"),
    ).select(*DS, "n_used", F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))
    # Every row below the bracket shifts the ranks inside it.
    below = (
        usable.join(bounds, DS).where(F.col("pval") < F.col("lo"))
        .groupBy(*DS).agg(F.count(F.lit(1)).alias("n_below"))
    )
    inside = usable.join(bounds, DS).where((F.col("pval") >= F.col("lo")) & (F.col("pval") <= F.col("hi")))
    ranked = inside.withColumn("_r", F.row_number().over(Window.partitionBy(*DS).orderBy("pval")))
    ranked = ranked.join(below, DS, "left").withColumn("_rank", F.col("_r") + F.coalesce("n_below", F.lit(0)))
    k_lo = F.floor((F.col("n_used") + 1) / 2)
    k_hi = F.floor(F.col("n_used") / 2) + 1
    middle = ranked.where((F.col("_rank") == k_lo) | (F.col("_rank") == k_hi))
    med = middle.groupBy(*DS, "n_used").agg(
        F.min("pval").alias("p_lo"), F.max("pval").alias("p_hi")
    )
    med = with_chi2_1df_isf(with_chi2_1df_isf(med, "p_lo", "x_lo"), "p_hi", "x_hi")
    x = (F.col("x_lo") + F.col("x_hi")) / 2.0
    return med.select(*DS, "n_used", (x / F.lit(CHI2_1DF_MEDIAN)).alias("lambda"))


__all__ = [
    "significant_hits",
    "region_associations",
    "lookup_snps",
    "top_hit_per_dataset",
    "snp_dataset_counts",
    "lake_dataset_summary",
    "genomic_inflation",
]
