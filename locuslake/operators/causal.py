"""From associations to causes: effects of proteins on diseases, shared signals and credible variants.

All jobs start from the lead variants of ``distance_clumping`` and the rows of the current view.
Repeated rows change nothing: a variant counts when its values are unambiguous, which a smallest and
a largest value per variant decide with partial aggregation. The evidence of a variant is Wakefield's
approximate Bayes factor. It grows with the exponential of the squared effect, so sums of it are kept
as totals per power of e**256, and none overflows however strong an association is.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

WINDOW = 500_000
DISEASE_PROVIDER = "finngen"
# Prior variance of true effects on diseases and on protein levels.
DISEASE_VARIANCE, PROTEIN_VARIANCE = 0.04, 0.0225
# Prior chances that a variant is causal for one trait, and for both.
PRIOR_ONE, PRIOR_BOTH = 1e-4, 1e-5
CREDIBLE = 0.95
SMALLEST_PVAL, SMALLEST_POSTERIOR = 1e-300, 1e-8
STEP = 256.0  # evidence is summed up per power of e**STEP
LEAD = ["provider", "dataset", "chr", "lead_pos"]


def _finite(x: str) -> Column:
    return F.abs(x) < F.lit(math.inf)  # false for NaN, which Spark orders last


def _comparable(view: DataFrame) -> DataFrame:
    """Rows with an effect and two different alleles."""
    return view.where(_finite("beta") & (F.col("effect_allele") != F.col("other_allele")))


def _one_value(rows: DataFrame, keys: list[str], *values: str) -> DataFrame:
    """Per key the values that all its rows agree on; keys with several different values are left out."""
    held = F.struct(*values)
    return (rows.groupBy(*keys).agg(F.min(held).alias("_low"), F.max(held).alias("_high"))
            .where("_low = _high").select(*keys, "_low.*"))


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    return z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)))


def protein_disease_effects(view: DataFrame, leads: DataFrame) -> DataFrame:
    """Effect of each protein on each disease by inverse-variance weighted Mendelian randomisation.

    The lead variants of a protein are its instruments. Disease effects are turned to the protein's effect
    allele. Disease rows meet the few instrument variants first and are reduced to one value per variant
    before they meet the proteins.
    """
    rows = _comparable(view)
    alleles = F.least("effect_allele", "other_allele").alias("a1"), F.greatest("effect_allele", "other_allele").alias("a2")
    # Effects refer to the allele that comes first, on both sides.
    turned = F.when(F.col("effect_allele") < F.col("other_allele"), F.col("beta")).otherwise(-F.col("beta"))
    place = ["provider", "dataset", "SNP", "chr", "pos", "mlogp"]
    proteins = rows.where(F.col("provider") != DISEASE_PROVIDER).join(leads.select(*place), place, "left_semi")
    instruments = _one_value(proteins, place, "effect_allele", "other_allele", "beta")
    instruments = instruments.where("beta != 0").select("provider", F.col("dataset").alias("protein"), "SNP", *alleles, turned.alias("bx"))

    variant = ["SNP", "a1", "a2"]
    diseases = (rows.where((F.col("provider") == DISEASE_PROVIDER) & _finite("se") & (F.col("se") > 0))
                .select(F.col("dataset").alias("disease"), "SNP", *alleles, turned.alias("by"), F.col("se").alias("sy")))
    outcomes = _one_value(diseases.join(instruments.select(*variant), variant, "left_semi"), ["disease", *variant], "by", "sy")

    x, y = F.col("bx") / F.col("sy"), F.col("by") / F.col("sy")
    sums = (instruments.join(outcomes, variant).groupBy("provider", "protein", "disease")
            .agg(F.count("*").alias("n_snps"), F.sum(x * y).alias("_xy"), F.sum(x * x).alias("_xx")))
    found = sums.select("provider", "protein", "disease", "n_snps", F.try_divide("_xy", "_xx").alias("effect"),
                        F.try_divide(F.lit(1.0), F.sqrt("_xx")).alias("std_error"), F.try_divide("_xy", F.sqrt("_xx")).alias("_z"))
    pval = _two_sided("_z")
    return found.withColumn("_p", pval).withColumn(
        "pval", F.when(F.col("_p") < SMALLEST_PVAL, 0.0).otherwise(F.col("_p"))).drop("_z", "_p")


def _log_evidence(variance: Column) -> Column:
    """Logarithm of the Bayes factor for an association with effect ``beta`` and standard error ``se``."""
    se = F.least("se", F.lit(1e150))
    spread = variance + se * se
    z = F.least(F.abs(F.col("beta") / F.col("se")), F.lit(1e150))
    return F.log(se) - F.log(spread) / 2 + variance / spread * z * z / 2


def _measured(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("SNP").isNotNull() & _finite("beta") & _finite("se") & (F.col("se") > 0))


def lead_regions(rows: DataFrame, leads: DataFrame, window: int = WINDOW) -> DataFrame:
    """(lead, SNP, beta, se): the unambiguous variants within ``window`` base pairs of each lead in its own dataset.

    Rows and leads meet in bins as wide as the window, so a row is compared with near leads only."""
    cell = F.floor(F.col("pos") / F.lit(window))
    near = leads.select("provider", "dataset", "chr", F.col("pos").alias("lead_pos"),
                        F.explode(F.array(cell - 1, cell, cell + 1)).alias("_cell"))
    inside = (_measured(rows).withColumn("_cell", cell).join(near, ["provider", "dataset", "chr", "_cell"])
              .where(F.abs(F.col("pos") - F.col("lead_pos")) <= window))
    return _one_value(inside, [*LEAD, "SNP"], "beta", "se")


def fine_map_leads(view: DataFrame, leads: DataFrame, window: int = WINDOW) -> DataFrame:
    """The credible set of each lead: the likeliest variants that hold 95% of the probability together.

    Equally likely variants enter together. The sort runs within one region at a time."""
    variance = F.when(F.col("provider") == DISEASE_PROVIDER, DISEASE_VARIANCE).otherwise(PROTEIN_VARIANCE)
    region = Window.partitionBy(*LEAD)
    before = region.orderBy(F.desc("_share"), "SNP").rowsBetween(Window.unboundedPreceding, -1)
    shares = (lead_regions(view, leads, window).withColumn("_log", _log_evidence(variance))
              .withColumn("_share", F.exp(F.col("_log") - F.max("_log").over(region)))
              .withColumn("_total", F.sum("_share").over(region)).withColumn("n_snps", F.count("*").over(region))
              .withColumn("_larger", F.coalesce(F.sum("_share").over(before), F.lit(0.0)))
              .withColumn("_larger", F.min("_larger").over(Window.partitionBy(*LEAD, "_share"))))
    return shares.where(F.col("_larger") < CREDIBLE * F.col("_total")).select(
        "provider", "dataset", "chr", F.col("lead_pos").alias("pos"), "SNP", "n_snps", (F.col("_share") / F.col("_total")).alias("probability"))


def protein_disease_colocalisation(view: DataFrame, leads: DataFrame, window: int = WINDOW) -> DataFrame:
    """Chance that a protein and a disease share one causal variant in the region of each protein lead.

    Region and disease rows meet by variant, and each variant is decided where they meet. What leaves that
    step are sums per lead and disease.
    """
    rows = _comparable(view)
    proteins = F.col("provider") != DISEASE_PROVIDER
    regions = (lead_regions(rows.where(proteins), leads.where(proteins), window)
               .select(*LEAD, "SNP", _log_evidence(F.lit(PROTEIN_VARIANCE)).alias("_p")))
    diseases = _measured(rows.where(~proteins)).select("chr", "SNP", "pos", F.col("dataset").alias("disease"), "beta", "se")
    met = regions.join(diseases, ["chr", "SNP"]).where(F.abs(F.col("pos") - F.col("lead_pos")) <= window)
    pairs = _one_value(met, [*LEAD, "disease", "SNP", "_p"], "beta", "se").withColumn("_d", _log_evidence(F.lit(DISEASE_VARIANCE)))

    power_p, power_d = F.rint(F.col("_p") / STEP), F.rint(F.col("_d") / STEP)
    rest_p, rest_d = F.col("_p") - STEP * F.col("kp"), F.col("_d") - STEP * F.col("kd")
    sums = (pairs.withColumn("kp", power_p).withColumn("kd", power_d).groupBy(*LEAD, "disease", "kp", "kd")
            .agg(F.count("*").alias("n"), F.sum(F.exp(rest_p)).alias("p"), F.sum(F.exp(rest_d)).alias("d"),
                 F.sum(F.exp(rest_p + rest_d)).alias("b")))
    whole = sums.groupBy(*LEAD, "disease").agg(F.sum("n").alias("n_snps"), F.max("kp").alias("_kp"), F.max("kd").alias("_kd"),
                                               F.collect_list(F.struct("kp", "kd", "p", "d", "b")).alias("_parts"))

    def total(value: str, power) -> Column:
        return F.aggregate("_parts", F.lit(0.0), lambda held, part: held + part[value] * F.exp(STEP * power(part)))

    whole = (whole.withColumn("_p", total("p", lambda part: part["kp"] - F.col("_kp")))
             .withColumn("_d", total("d", lambda part: part["kd"] - F.col("_kd")))
             .withColumn("_b", total("b", lambda part: (part["kp"] - F.col("_kp")) + (part["kd"] - F.col("_kd")))))
    # All weights are divided by the product of both sums, which may be too large for a number.
    log_p, log_d = STEP * F.col("_kp") + F.log("_p"), STEP * F.col("_kd") + F.log("_d")
    same = F.least(F.col("_b") / F.col("_p") / F.col("_d"), F.lit(1.0))
    distinct, shared = PRIOR_ONE**2 * (1 - same), PRIOR_BOTH * same
    weights = distinct + shared + PRIOR_ONE * F.exp(-log_p) + PRIOR_ONE * F.exp(-log_d) + F.exp(-log_p - log_d)

    def posterior(weight: Column) -> Column:
        return F.when(weight / weights < SMALLEST_POSTERIOR, 0.0).otherwise(weight / weights)

    return whole.select("provider", F.col("dataset").alias("protein"), "chr", F.col("lead_pos").alias("pos"), "disease", "n_snps",
                        posterior(distinct).alias("pp_distinct"), posterior(shared).alias("pp_shared"))
