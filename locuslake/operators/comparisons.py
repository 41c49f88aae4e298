"""Comparisons between whole sets of associations: two releases of a dataset, or any two traits.

Alleles come in either order in different files, and the effect changes its sign with them. Both jobs
therefore order the alleles and turn the effect to match, so that swapped alleles compare as equal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.session import store_rows

DS = ["provider", "dataset"]
ASSOCIATION = [*DS, "SNP", "chr", "pos", "allele_1", "allele_2"]
# Correlations closer to zero than this are rounding errors.
SMALLEST_CORRELATION = 1e-9


def _associations(rows: DataFrame, is_old: bool) -> DataFrame:
    alleles = F.sort_array(F.array("effect_allele", "other_allele"))
    ordered = rows.withColumns({"allele_1": alleles[0], "allele_2": alleles[1]})
    swapped = F.col("effect_allele").eqNullSafe(F.col("allele_2")) & ~F.col("allele_1").eqNullSafe(F.col("allele_2"))
    return ordered.select(*ASSOCIATION, F.when(swapped, -F.col("beta")).otherwise(F.col("beta")).alias("effect"),
                          "se", "mlogp", F.lit(is_old).alias("is_old"))


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Associations that ``new`` adds, drops or changes, in datasets that both tables hold.

    Equal values of both releases meet in one group, combined in the tasks before the shuffle. An
    association has changed if one of its values is found in one release only. Nulls equal nulls, and
    repeated rows change nothing. The compared associations are stored once, since which datasets
    both releases hold is known only after all rows are read.
    """
    in_old, in_new = F.bool_or("is_old").alias("in_old"), F.bool_or(~F.col("is_old")).alias("in_new")
    values = (_associations(old, True).unionByName(_associations(new, False))
              .groupBy(*ASSOCIATION, "effect", "se", "mlogp").agg(in_old, in_new))
    compared = store_rows(values.groupBy(*ASSOCIATION).agg(
        F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"),
        F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"),
        F.max(F.when(F.col("in_old"), F.col("mlogp"))).alias("old_mlogp"),
        F.max(F.when(F.col("in_new"), F.col("mlogp"))).alias("new_mlogp")), "compared-releases")
    held_by_both = compared.groupBy(*DS).agg(F.bool_or("in_old").alias("o"), F.bool_or("in_new").alias("n")).where("o AND n")
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "dropped").otherwise("changed")
    return compared.where("differs").join(held_by_both, DS, "left_semi").select(
        *ASSOCIATION, change.alias("change"), "old_mlogp", "new_mlogp")


def standard_effects(view: DataFrame) -> DataFrame:
    """``z = beta / se`` per dataset and variant, for the variants whose rows agree on it."""
    z = F.try_divide("beta", "se")
    turned = F.when(F.col("effect_allele") > F.col("other_allele"), -z).otherwise(z)
    usable = view.where(F.col("SNP").isNotNull() & (F.col("effect_allele") != F.col("other_allele"))
                        & (F.col("se") > 0) & (F.abs(z) < F.lit(math.inf)))
    return (usable.groupBy(*DS, "SNP", F.least("effect_allele", "other_allele").alias("allele_1"),
                           F.greatest("effect_allele", "other_allele").alias("allele_2"))
            .agg(F.min(turned).alias("z"), F.max(turned).alias("_high")).where("z = _high").drop("_high"))


def _varies(z: str) -> Column:
    return F.min(z) < F.max(z)


def trait_correlations(view: DataFrame) -> DataFrame:
    """Correlation of the standard effects of every two datasets over the variants both measured.

    The datasets of one variant are paired, and each task sums up its pairs of datasets before the
    shuffle: what is sent grows with the number of dataset pairs, which is that of the result, and not
    with the number of variants. The effects are stored once for both sides of the join. The
    correlation is null where a dataset has the same effect for all shared variants.
    """
    effects = store_rows(standard_effects(view), "standard-effects")
    variant = ["SNP", "allele_1", "allele_2"]
    a = effects.withColumnsRenamed({"provider": "provider_a", "dataset": "dataset_a", "z": "z_a"})
    b = effects.withColumnsRenamed({"provider": "provider_b", "dataset": "dataset_b", "z": "z_b"})
    in_order = F.struct("provider_a", "dataset_a") < F.struct("provider_b", "dataset_b")
    correlation = F.try_divide(F.covar_pop("z_a", "z_b"), F.stddev_pop("z_a") * F.stddev_pop("z_b"))
    summed = a.join(b, variant).where(in_order).groupBy("provider_a", "dataset_a", "provider_b", "dataset_b").agg(
        F.count("*").alias("n_shared"), F.when(_varies("z_a") & _varies("z_b"), correlation).alias("correlation"))
    return summed.withColumn("correlation", F.when(F.abs("correlation") < SMALLEST_CORRELATION, 0.0).otherwise(F.col("correlation")))
