"""Jobs that compare sets of associations: a new release with the lake's copy, and traits with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locuslake.operators import comparisons
from locuslake.plans.harmonised import HARMONISE_ALL_PROVIDERS_SQL, harmonise_all_providers_table
from locuslake.plans.lake_reports import INVENTORY_CTE, lake_current_view_table


def release_changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the providers' present files would add to, drop from or change in the lake's datasets."""
    return comparisons.release_changes(lake_current_view_table(spark, tables_dir), harmonise_all_providers_table(spark, tables_dir))


def trait_correlations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the effects of any two proteins or diseases in the lake are."""
    return comparisons.trait_correlations(lake_current_view_table(spark, tables_dir))


RELEASE_CHANGES_SQL = "WITH" + INVENTORY_CTE + f""",
fresh AS ({HARMONISE_ALL_PROVIDERS_SQL}),
sides AS (
  SELECT provider, dataset, SNP, chr, pos, effect_allele, other_allele, beta, se, mlogp, 'old' AS side FROM cur
  UNION ALL
  SELECT provider, dataset, SNP, chr, pos, effect_allele, other_allele, beta, se, mlogp, 'new' FROM fresh
),
both_sides AS (SELECT provider, dataset FROM sides GROUP BY ALL HAVING count(DISTINCT side) = 2),
turned AS (
  SELECT provider, dataset, SNP, chr, pos, se, mlogp, side,
         CASE WHEN effect_allele IS NULL OR effect_allele <= other_allele THEN effect_allele ELSE other_allele END AS allele_1,
         CASE WHEN effect_allele IS NULL OR effect_allele <= other_allele THEN other_allele ELSE effect_allele END AS allele_2,
         CASE WHEN effect_allele IS NULL OR effect_allele <= other_allele THEN beta ELSE -beta END + 0.0 AS effect
  FROM sides SEMI JOIN both_sides USING (provider, dataset)
),
held AS (
  SELECT provider, dataset, SNP, chr, pos, allele_1, allele_2,
         list_sort(list(DISTINCT (effect, se, mlogp)) FILTER (WHERE side = 'old')) AS old_values,
         list_sort(list(DISTINCT (effect, se, mlogp)) FILTER (WHERE side = 'new')) AS new_values,
         max(mlogp) FILTER (WHERE side = 'old') AS old_mlogp, max(mlogp) FILTER (WHERE side = 'new') AS new_mlogp
  FROM turned GROUP BY ALL
)
SELECT provider, dataset, SNP, chr, pos, allele_1, allele_2,
       CASE WHEN old_values IS NULL THEN 'added' WHEN new_values IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       old_mlogp, new_mlogp
FROM held WHERE old_values IS DISTINCT FROM new_values"""

TRAIT_CORRELATIONS_SQL = "WITH" + INVENTORY_CTE + """,
z AS (
  SELECT provider, dataset, SNP, least(effect_allele, other_allele) AS a1, greatest(effect_allele, other_allele) AS a2,
         min(CASE WHEN effect_allele > other_allele THEN -beta / se ELSE beta / se END) AS z
  FROM cur WHERE SNP IS NOT NULL AND effect_allele <> other_allele AND se > 0 AND isfinite(beta / se)
  GROUP BY ALL HAVING count(DISTINCT CASE WHEN effect_allele > other_allele THEN -beta / se ELSE beta / se END + 0.0) = 1
),
pairs AS (
  SELECT x.provider AS provider_a, x.dataset AS dataset_a, y.provider AS provider_b, y.dataset AS dataset_b,
         count(*) AS n_shared,
         CASE WHEN min(x.z) < max(x.z) AND min(y.z) < max(y.z) THEN corr(x.z, y.z) END AS correlation
  FROM z x JOIN z y ON x.SNP = y.SNP AND x.a1 = y.a1 AND x.a2 = y.a2 AND (x.provider, x.dataset) < (y.provider, y.dataset)
  GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN abs(correlation) < 1e-9 THEN 0 ELSE correlation END AS correlation) FROM pairs"""
