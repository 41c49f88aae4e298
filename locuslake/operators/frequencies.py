"""Allele frequencies that were taken from the annotation's other allele.

The load joins the annotation by variant name and never compares alleles. Where the annotation counts the
allele that a row calls the other one, the row holds the frequency of the wrong allele.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.chromosome import chromosome_label, chromosome_number, is_valid_label

PLACE = ["chr", "pos", "effect_allele", "other_allele", "eaf"]


def foreign_frequencies(annotation: DataFrame) -> DataFrame:
    """Frequencies that, at a place and for a row's alleles, the annotation gives for the other allele only.

    Frequencies outside 0 to 1, unreadable chromosomes and repeated lines have no effect.
    """
    label = chromosome_label(F.col("Chrom"))
    ways = F.array(
        F.struct(F.col("effectAllele").alias("effect_allele"), F.col("otherAllele").alias("other_allele"), F.lit(True).alias("own")),
        F.struct(F.col("otherAllele").alias("effect_allele"), F.col("effectAllele").alias("other_allele"), F.lit(False).alias("own")))
    lines = annotation.where(F.col("effectAlleleFreq").between(0, 1)).select(
        chromosome_number(F.when(is_valid_label(label), label)).alias("chr"), F.col("Pos").alias("pos"),
        F.col("effectAlleleFreq").alias("eaf"), F.inline(ways))
    return lines.groupBy(*PLACE).agg(F.bool_or("own").alias("own")).where("NOT own").select(*PLACE)


def mark_foreign(rows: DataFrame, annotation: DataFrame) -> DataFrame:
    """The rows with ``foreign``, true where ``eaf`` is the other allele's frequency."""
    found = foreign_frequencies(annotation).withColumn("foreign", F.lit(True))
    return rows.join(found, PLACE, "left").select(*rows.columns, F.coalesce("foreign", F.lit(False)).alias("foreign"))
