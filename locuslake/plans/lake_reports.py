"""Jobs over the existing lake: its inventory, its rows and analytics on the current view.

The lake is given as its object listing (``lake_objects``: path, size, modified) and the rows of
its Parquet objects (``lake_rows``: path + canonical columns). For a lake on storage, use
:func:`locuslake.sources.lake.list_lake` and :func:`locuslake.sources.lake.read_lake_files`
for the two; everything below is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locuslake.functions.stats import GENOME_WIDE_MLOGP
from locuslake.operators import causal
from locuslake.operators import inventory as INV
from locuslake.operators import lake_analytics as A
from locuslake.operators.clumping import distance_clumping
from locuslake.schema import EXPECTED_CHROMOSOMES
from locuslake.session import store_rows
from locuslake.sources import lake as L
from locuslake.sources.tables import Tables


def _view(t: Tables) -> DataFrame:
    return L.lake_current_view(t.lake_rows, t.lake_objects)


def scan_lake_inventory_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed object classed as flat, partition or other, with dataset and chromosome."""
    return L.scan_inventory(Tables(spark, tables_dir).lake_objects)


def read_lake_table(spark: SparkSession, tables_dir: str, chromosomes: list[int] | None = None) -> DataFrame:
    """All rows of flat and partition objects, with provider, dataset and layout."""
    return L.read_lake(Tables(spark, tables_dir).lake_rows, chromosomes=chromosomes)


def lake_current_view_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row set per dataset: the flat object's rows if there is one, else the partitions'."""
    return _view(Tables(spark, tables_dir))


def significant_hits_table(spark: SparkSession, tables_dir: str, threshold: float = GENOME_WIDE_MLOGP) -> DataFrame:
    """Genome-wide significant rows of the current view, judged on minus log10 p."""
    return A.significant_hits(_view(Tables(spark, tables_dir)), threshold)


def region_associations_table(spark: SparkSession, tables_dir: str, chromosome: int = 6,
                              start: int = 1, end: int = 5_000_000) -> DataFrame:
    """Current-view rows inside one chromosome region."""
    return A.region_associations(_view(Tables(spark, tables_dir)), chromosome, start, end)


def lookup_snps_table(spark: SparkSession, tables_dir: str, snps: DataFrame) -> DataFrame:
    """Current-view rows for a list of identifiers (a one-column DataFrame ``SNP``)."""
    return A.lookup_snps(_view(Tables(spark, tables_dir)), snps)


def top_hit_per_dataset_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest association of each dataset."""
    return A.top_hit_per_dataset(_view(Tables(spark, tables_dir)))


def snp_dataset_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identifier: in how many datasets and providers it occurs."""
    return A.snp_dataset_counts(_view(Tables(spark, tables_dir)))


def lake_dataset_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: size, coverage, missing frequencies, duplicates and strongest signal."""
    return A.lake_dataset_summary(_view(Tables(spark, tables_dir)))


def genomic_inflation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genomic inflation factor per dataset."""
    return A.genomic_inflation(_view(Tables(spark, tables_dir)))


def distance_clumping_table(spark: SparkSession, tables_dir: str, threshold: float = GENOME_WIDE_MLOGP,
                            window: int = 500_000) -> DataFrame:
    """Independent lead variants per dataset by greedy distance clumping."""
    return distance_clumping(_view(Tables(spark, tables_dir)), threshold, window)


def _leads(view: DataFrame) -> DataFrame:
    """The few lead variants, stored because several steps start from them."""
    return store_rows(distance_clumping(view), "leads")


def protein_disease_effects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated effect of each protein on each disease, from the protein's lead variants."""
    view = _view(Tables(spark, tables_dir))
    return causal.protein_disease_effects(view, _leads(view))


def protein_disease_colocalisation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a protein's lead region and a disease share one causal variant."""
    view = _view(Tables(spark, tables_dir))
    return causal.protein_disease_colocalisation(view, _leads(view))


def fine_map_leads_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variants of each lead region that are likely to cause its signal."""
    view = _view(Tables(spark, tables_dir))
    return causal.fine_map_leads(view, _leads(view))


def partition_size_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and objects per provider and chromosome, to spot skewed partitions."""
    t = Tables(spark, tables_dir)
    return INV.partition_size_profile(INV.lake_inventory(t.lake_objects), t.lake_rows)


def partition_completeness_table(spark: SparkSession, tables_dir: str,
                                 expected=EXPECTED_CHROMOSOMES) -> DataFrame:
    """Present and missing chromosome partitions per dataset."""
    return INV.partition_completeness(INV.lake_inventory(Tables(spark, tables_dir).lake_objects), expected)


def flat_files_to_migrate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat objects a migration would split, with rows and chromosomes."""
    t = Tables(spark, tables_dir)
    return INV.flat_files_to_migrate(INV.lake_inventory(t.lake_objects), t.lake_rows)


def retire_flat_check_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat objects whose partitions hold all their rows."""
    t = Tables(spark, tables_dir)
    return INV.retire_flat_check(INV.lake_inventory(t.lake_objects), t.lake_rows)


# ---- the same results in SQL ------------------------------------------------------------------

INVENTORY_CTE = """
paths AS (SELECT path FROM lake_objects UNION SELECT DISTINCT path FROM lake_rows),
split AS (
  SELECT path,
         CASE WHEN starts_with(path, 'lake/decode_soma/') THEN 'decode'
              WHEN starts_with(path, 'lake/finngen_r10/') THEN 'finngen'
              WHEN starts_with(path, 'lake/ukb_olink/') THEN 'ukb' END AS provider,
         CASE WHEN starts_with(path, 'lake/decode_soma/') THEN substr(path, 18)
              WHEN starts_with(path, 'lake/finngen_r10/') THEN substr(path, 18)
              WHEN starts_with(path, 'lake/ukb_olink/') THEN substr(path, 16) END AS rest
  FROM paths
),
cls AS (
  SELECT path, provider, layout,
         CASE WHEN layout <> 'other' THEN split_part(regexp_extract(rest, '[^/]*$'), '.parquet', 1) END AS dataset,
         CASE WHEN layout = 'partition' THEN TRY_CAST(regexp_extract(rest, '^chr([0-9]+)/', 1) AS INTEGER) END AS chr
  FROM (
    SELECT *, CASE WHEN provider IS NULL THEN 'other'
                   WHEN strpos(rest, '/') = 0 AND ends_with(rest, '.parquet') THEN 'flat'
                   WHEN regexp_full_match(rest, 'chr[0-9]+/[^/]*\\.parquet') THEN 'partition'
                   ELSE 'other' END AS layout
    FROM split)
),
inv AS (SELECT o.path, o.size, o.modified, c.provider, c.layout, c.dataset, c.chr
        FROM lake_objects o JOIN cls c ON o.path = c.path),
rl AS (SELECT c.provider, c.dataset, c.layout, r.SNP, r.chr, r.pos, r.effect_allele, r.other_allele, r.eaf,
              r.beta, r.se, r.pval, r.mlogp, r.file_name
       FROM lake_rows r JOIN cls c ON r.path = c.path WHERE c.layout <> 'other'),
cur AS (
  SELECT * EXCLUDE (layout) FROM rl WHERE layout = 'flat'
  UNION ALL
  SELECT * EXCLUDE (layout) FROM rl r WHERE layout = 'partition' AND NOT EXISTS (
    SELECT 1 FROM inv i WHERE i.layout = 'flat' AND i.provider = r.provider AND i.dataset = r.dataset)
)"""

SCAN_LAKE_INVENTORY_SQL = "WITH" + INVENTORY_CTE + "\nSELECT path, provider, layout, dataset, chr FROM inv"

READ_LAKE_SQL = "WITH" + INVENTORY_CTE + "\nSELECT * FROM rl"

LAKE_CURRENT_VIEW_SQL = "WITH" + INVENTORY_CTE + "\nSELECT * FROM cur"

SIGNIFICANT_HITS_SQL = "WITH" + INVENTORY_CTE + """
SELECT provider, dataset, SNP, chr, pos, beta, se, pval, mlogp FROM cur WHERE mlogp >= 7.30103"""

REGION_ASSOCIATIONS_SQL = "WITH" + INVENTORY_CTE + """
SELECT provider, dataset, SNP, chr, pos, effect_allele, other_allele, beta, se, pval, mlogp
FROM cur WHERE chr = 6 AND pos BETWEEN 1 AND 5000000"""

TOP_HIT_PER_DATASET_SQL = "WITH" + INVENTORY_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider, dataset
                               ORDER BY mlogp DESC, chr ASC NULLS LAST, pos ASC NULLS LAST, SNP ASC NULLS LAST) AS rn
  FROM cur WHERE mlogp IS NOT NULL
),
n AS (SELECT provider, dataset, count(*) AS n_rows FROM cur GROUP BY ALL)
SELECT r.provider, r.dataset, r.SNP, r.chr, r.pos, r.beta, r.mlogp, n.n_rows
FROM ranked r JOIN n ON r.provider = n.provider AND r.dataset = n.dataset WHERE rn = 1"""

SNP_DATASET_COUNTS_SQL = "WITH" + INVENTORY_CTE + """
SELECT SNP, count(DISTINCT (provider, dataset)) AS n_datasets, count(DISTINCT provider) AS n_providers,
       count(*) AS n_rows
FROM cur WHERE SNP IS NOT NULL GROUP BY SNP"""

LAKE_DATASET_SUMMARY_SQL = "WITH" + INVENTORY_CTE + """
SELECT provider, dataset, count(*) AS n_rows, count(DISTINCT SNP) AS n_snps, count(DISTINCT chr) AS n_chr,
       count(*) FILTER (WHERE eaf IS NULL) AS n_null_eaf,
       count(*) - count(DISTINCT (SNP, chr, pos, effect_allele, other_allele, eaf, beta, se, pval, mlogp,
                                  file_name)) AS n_dup,
       max(mlogp) AS max_mlogp
FROM cur GROUP BY provider, dataset"""

PARTITION_SIZE_PROFILE_SQL = "WITH" + INVENTORY_CTE + """,
per AS (
  SELECT i.path, i.provider, i.chr, i.size, (SELECT count(*) FROM lake_rows r WHERE r.path = i.path) AS n
  FROM inv i WHERE i.layout = 'partition'
)
SELECT provider, chr, count(*) AS n_objects, CAST(sum(n) AS BIGINT) AS n_rows, max(n) AS max_rows,
       max(size) AS max_bytes
FROM per GROUP BY provider, chr"""

PARTITION_COMPLETENESS_SQL = "WITH" + INVENTORY_CTE + """,
p AS (
  SELECT provider, dataset, list_sort(list_distinct(list(chr) FILTER (WHERE chr IS NOT NULL))) AS present
  FROM inv WHERE layout = 'partition' GROUP BY provider, dataset
)
SELECT provider, dataset, coalesce(present, []::INTEGER[]) AS present,
       list_filter(range(1, 24)::INTEGER[], lambda x: NOT list_contains(coalesce(present, []::INTEGER[]), x)) AS missing,
       len(list_filter(range(1, 24)::INTEGER[], lambda x: NOT list_contains(coalesce(present, []::INTEGER[]), x))) = 0
         AS complete
FROM p"""

FLAT_FILES_TO_MIGRATE_SQL = "WITH" + INVENTORY_CTE + """,
f AS (SELECT path, provider, dataset FROM inv WHERE layout = 'flat'),
rc AS (SELECT r.path, r.chr, count(*) AS n FROM lake_rows r JOIN f ON r.path = f.path GROUP BY ALL),
ex AS (SELECT DISTINCT provider, dataset, chr FROM inv WHERE layout = 'partition')
SELECT f.path, f.provider, f.dataset, CAST(coalesce(sum(rc.n), 0) AS BIGINT) AS n_rows,
       coalesce(list_sort(list_distinct(list(rc.chr) FILTER (WHERE rc.chr IS NOT NULL))), []::INTEGER[])
         AS chromosomes,
       count(*) FILTER (WHERE rc.chr IS NOT NULL AND ex.chr IS NOT NULL) AS n_existing
FROM f LEFT JOIN rc ON f.path = rc.path
LEFT JOIN ex ON ex.provider = f.provider AND ex.dataset = f.dataset AND ex.chr = rc.chr
GROUP BY f.path, f.provider, f.dataset"""

RETIRE_FLAT_CHECK_SQL = "WITH" + INVENTORY_CTE + """,
f AS (SELECT path, provider, dataset FROM inv WHERE layout = 'flat'),
rc AS (SELECT r.path, r.chr, count(*) AS n FROM lake_rows r JOIN f ON r.path = f.path GROUP BY ALL),
pc AS (
  SELECT i.provider, i.dataset, i.chr, (SELECT count(*) FROM lake_rows r WHERE r.path = i.path) AS pn
  FROM inv i WHERE i.layout = 'partition'
),
d AS (
  SELECT f.path, f.dataset, rc.chr, rc.n, coalesce(pc.pn, 0) AS pn
  FROM f LEFT JOIN rc ON f.path = rc.path
  LEFT JOIN pc ON pc.provider = f.provider AND pc.dataset = f.dataset AND pc.chr = rc.chr
)
SELECT path, dataset, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(DISTINCT chr) AS n_chr,
       count(*) FILTER (WHERE chr IS NOT NULL AND n = pn) AS n_matching,
       coalesce(sum(n), 0) > 0 AND NOT coalesce(bool_or(chr IS NULL AND n IS NOT NULL), false)
         AND count(*) FILTER (WHERE chr IS NOT NULL AND n = pn) = count(DISTINCT chr) AS safe
FROM d GROUP BY path, dataset"""
