"""Repairs of what earlier loads left in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.operators.frequencies import mark_foreign
from locuslake.plans.lake_writes import write_objects
from locuslake.plans.loads import LAKE_AFTER_OVERWRITE_SQL, lake_after_overwrite_table
from locuslake.schema import LAKE_ROWS_SCHEMA
from locuslake.session import scratch_path, store_rows
from locuslake.sources.lake import classify_paths
from locuslake.sources.tables import Tables


def correct_effect_frequencies(rows: DataFrame, annotation: DataFrame, folder: str, provider: str = "decode",
                               roots: dict[str, str] | None = None) -> DataFrame:
    """One provider's lake rows (``path`` + canonical) with frequencies that belong to their effect allele.

    Objects that hold a wrong row are written anew under ``folder``; all others are left alone. The rows are
    read from the lake's many objects and compared with the annotation once, and stored for the later steps.
    """
    objects = classify_paths(rows.select("path").distinct(), roots).where((F.col("provider") == provider) & (F.col("layout") != "other"))
    own = rows.join(objects.select("path"), "path", "left_semi")
    marked = store_rows(mark_foreign(own, annotation), "marked-rows")
    touched = store_rows(marked.where("foreign").select("path").distinct(), "objects-to-repair")
    eaf = F.when(F.col("foreign"), 1 - F.col("eaf")).otherwise(F.col("eaf"))
    write_objects(marked.join(touched, "path", "left_semi").withColumn("eaf", eaf).drop("foreign"), folder)
    repaired = rows.sparkSession.read.schema(LAKE_ROWS_SCHEMA).parquet(folder)
    return marked.drop("foreign").join(touched, "path", "left_anti").unionByName(repaired)


def correct_effect_frequencies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deCODE rows of the lake after a load and the repair of their allele frequencies."""
    return correct_effect_frequencies(lake_after_overwrite_table(spark, tables_dir), Tables(spark, tables_dir).decode_annotation,
                                      scratch_path(spark, "repaired-objects"))


CORRECT_EFFECT_FREQUENCIES_SQL = f"""WITH loaded AS ({LAKE_AFTER_OVERWRITE_SQL}),
labels AS (
  SELECT *, CASE WHEN contains(Chrom, 'chr') THEN substr(Chrom, strpos(Chrom, 'chr') + 3) END AS label
  FROM decode_annotation WHERE effectAlleleFreq BETWEEN 0 AND 1
),
lines AS (
  SELECT DISTINCT CASE WHEN label = 'X' THEN 23 WHEN regexp_full_match(label, '[+-]?[0-9]+') THEN TRY_CAST(label AS INTEGER) END AS c,
         Pos AS p, effectAllele AS e, otherAllele AS o, effectAlleleFreq AS f
  FROM labels
)
SELECT path, SNP, chr, pos, effect_allele, other_allele,
       CASE WHEN EXISTS (SELECT 1 FROM lines WHERE c = chr AND p = pos AND f = eaf AND e = other_allele AND o = effect_allele)
             AND NOT EXISTS (SELECT 1 FROM lines WHERE c = chr AND p = pos AND f = eaf AND e = effect_allele AND o = other_allele)
            THEN 1 - eaf ELSE eaf END AS eaf,
       beta, se, pval, mlogp, file_name
FROM loaded WHERE regexp_full_match(path, 'lake/decode_soma/(chr[0-9]+/)?[^/]*\\.parquet')"""
