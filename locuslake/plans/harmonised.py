"""Jobs over harmonised rows: the canonical tables themselves and checks on them.

Each ``*_table`` function takes a session and a folder of input tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over tables registered
under their names; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locuslake.operators import harmonise as H
from locuslake.operators import inventory as INV
from locuslake.operators import quality as Q
from locuslake.session import scratch_path
from locuslake.sources.tables import Tables


def _harmonised(t: Tables) -> DataFrame:
    return H.harmonise_all_providers(
        t.decode_stats, t.decode_manifest, t.decode_annotation, t.finngen_stats, t.ukb_stats, t.ukb_mapping
    )


def harmonise_decode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """deCODE rows in the canonical schema with allele frequencies from the annotation."""
    t = Tables(spark, tables_dir)
    return H.harmonise_decode(t.decode_stats, t.decode_manifest, t.decode_annotation)


def harmonise_finngen_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FinnGen rows with an rsID, as ``dataset`` + the first ten canonical columns."""
    return H.harmonise_finngen(Tables(spark, tables_dir).finngen_stats)


def harmonise_ukb_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UKB rows mapped to rsIDs and current positions, with p-values from minus log10 p."""
    t = Tables(spark, tables_dir)
    return H.harmonise_ukb(t.ukb_stats, t.ukb_mapping)


def harmonise_all_providers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three providers in one canonical table, tagged by provider and dataset."""
    return _harmonised(Tables(spark, tables_dir))


def decode_chromosome_check_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deCODE file: label problems that make it fail or leave rows unplaced."""
    return Q.decode_chromosome_check(Tables(spark, tables_dir).decode_stats)


def ingest_rejects_table(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected raw rows per dataset and reason, counted from the quarantine table they are written to.

    The quarantine is Parquet partitioned by provider and reason, one JSON record per raw row.
    """
    t = Tables(spark, tables_dir)
    target = quarantine_dir or scratch_path(spark, "quarantine")
    rejects = Q.rejected_rows(t.decode_stats, t.finngen_stats, t.ukb_stats, t.ukb_mapping)
    rejects.write.mode("overwrite").partitionBy("provider", "reason").parquet(target)
    written = spark.read.schema(rejects.schema).parquet(target)
    return Q.reject_counts(written).select("provider", "dataset", "reason", "n_rows")


def distinct_chromosomes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chromosomes per harmonised dataset, which decide the partitions a load writes."""
    return Q.distinct_chromosomes(_harmonised(Tables(spark, tables_dir)))


def duplicate_row_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant rows held more than once by a harmonised dataset."""
    return Q.duplicate_row_audit(_harmonised(Tables(spark, tables_dir)))


def position_consistency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rsIDs placed at more than one position after harmonisation."""
    return Q.position_consistency(_harmonised(Tables(spark, tables_dir)))


def approx_distinct_variants_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct identifiers per provider, for capacity planning."""
    return Q.approx_distinct_variants(_harmonised(Tables(spark, tables_dir)))


def lookup_key_duplicates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys on several lines, which multiply association rows on join."""
    t = Tables(spark, tables_dir)
    return Q.lookup_key_duplicates(t.decode_annotation, t.ukb_mapping)


def annotation_coverage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deCODE file: how the annotation lookup covers its rsID rows."""
    t = Tables(spark, tables_dir)
    return Q.annotation_coverage(t.decode_stats, t.decode_manifest, t.decode_annotation)


def mapping_coverage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UKB archive: how the variant mapping covers its rows."""
    t = Tables(spark, tables_dir)
    return Q.mapping_coverage(t.ukb_stats, t.ukb_mapping)


def missing_partitions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions that harmonised rows would fill but the lake does not hold yet."""
    t = Tables(spark, tables_dir)
    return INV.missing_partitions(_harmonised(t), INV.lake_inventory(t.lake_objects))


def stale_partitions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions whose row count differs from what current source data would write."""
    t = Tables(spark, tables_dir)
    return INV.stale_partitions(INV.lake_inventory(t.lake_objects), t.lake_rows, _harmonised(t))


# ---- the same results in SQL ------------------------------------------------------------------

DECODE_LABELS_CTE = """
decode_labelled AS (
  SELECT *, CASE WHEN strpos(Chrom, 'chr') > 0 THEN substr(Chrom, strpos(Chrom, 'chr') + 3) END AS label
  FROM decode_stats
),
decode_bad AS (
  SELECT DISTINCT url FROM decode_labelled
  WHERE label IS NOT NULL
    AND NOT (label = 'X' OR (regexp_full_match(label, '[+-]?[0-9]+') AND TRY_CAST(label AS INTEGER) IS NOT NULL))
)"""

HARMONISED_DECODE_CTE = DECODE_LABELS_CTE + """,
decode_names AS (
  SELECT DISTINCT urls AS url, filename AS file_name FROM decode_manifest WHERE filename IS NOT NULL
),
h_decode AS (
  SELECT s.url, s.rsids AS SNP,
         TRY_CAST(CASE WHEN s.label = 'X' THEN '23' ELSE s.label END AS INTEGER) AS chr,
         s.Pos AS pos, s.effectAllele AS effect_allele, s.otherAllele AS other_allele,
         a.effectAlleleFreq AS eaf, s.Beta AS beta, s.SE AS se, s.Pval AS pval,
         s.minus_log10_pval AS mlogp, n.file_name
  FROM decode_labelled s
  JOIN decode_names n ON s.url = n.url
  LEFT JOIN decode_annotation a ON s.Name = a.Name
  WHERE starts_with(s.rsids, 'rs') AND s.url NOT IN (SELECT url FROM decode_bad)
)"""

HARMONISED_FINNGEN_CTE = """
h_finngen AS (
  SELECT regexp_replace(regexp_extract(url, '[^/]*$'), '\\.gz', '', 'g') AS dataset,
         rsids AS SNP, CAST(chrom AS INTEGER) AS chr, pos, alt AS effect_allele, ref AS other_allele,
         af_alt AS eaf, beta, sebeta AS se, pval, mlogp
  FROM finngen_stats WHERE starts_with(rsids, 'rs')
)"""

HARMONISED_UKB_CTE = """
h_ukb AS (
  SELECT lower(regexp_replace(s.archive, '\\.tar', '', 'g')) AS dataset, m.rsid AS SNP,
         CAST(s.CHROM AS INTEGER) AS chr, m.POS38 AS pos, s.ALLELE1 AS effect_allele,
         s.ALLELE0 AS other_allele, s.A1FREQ AS eaf, s.BETA AS beta, s.SE AS se,
         pow(10.0, -s.LOG10P) AS pval, s.LOG10P AS mlogp, s.archive AS file_name
  FROM ukb_stats s JOIN ukb_mapping m ON s.ID = m.ID
  WHERE m.rsid IS NOT NULL
)"""

HARMONISED_ALL_CTE = HARMONISED_DECODE_CTE + "," + HARMONISED_FINNGEN_CTE + "," + HARMONISED_UKB_CTE + """,
h_all AS (
  SELECT 'decode' AS provider, file_name AS dataset, SNP, chr, pos, effect_allele, other_allele, eaf,
         beta, se, pval, mlogp, file_name FROM h_decode
  UNION ALL
  SELECT 'finngen', dataset, SNP, chr, pos, effect_allele, other_allele, eaf, beta, se, pval, mlogp,
         dataset FROM h_finngen
  UNION ALL
  SELECT 'ukb', dataset, SNP, chr, pos, effect_allele, other_allele, eaf, beta, se, pval, mlogp,
         file_name FROM h_ukb
)"""

HARMONISE_DECODE_SQL = "WITH" + HARMONISED_DECODE_CTE + """
SELECT SNP, chr, pos, effect_allele, other_allele, eaf, beta, se, pval, mlogp, file_name FROM h_decode"""

HARMONISE_FINNGEN_SQL = "WITH" + HARMONISED_FINNGEN_CTE + "\nSELECT * FROM h_finngen"

HARMONISE_UKB_SQL = "WITH" + HARMONISED_UKB_CTE + "\nSELECT * FROM h_ukb"

HARMONISE_ALL_PROVIDERS_SQL = "WITH" + HARMONISED_ALL_CTE + "\nSELECT * FROM h_all"

DECODE_CHROMOSOME_CHECK_SQL = "WITH" + DECODE_LABELS_CTE + """
SELECT url, count(*) AS n_rows,
       count(*) FILTER (WHERE label IS NULL) AS n_unplaced,
       count(*) FILTER (WHERE label IS NOT NULL AND NOT (label = 'X' OR (regexp_full_match(label, '[+-]?[0-9]+')
                        AND TRY_CAST(label AS INTEGER) IS NOT NULL))) AS n_invalid,
       count(*) FILTER (WHERE label IS NOT NULL AND NOT (label = 'X' OR (regexp_full_match(label, '[+-]?[0-9]+')
                        AND TRY_CAST(label AS INTEGER) IS NOT NULL))) > 0 AS fails
FROM decode_labelled GROUP BY url"""

INGEST_REJECTS_SQL = "WITH" + DECODE_LABELS_CTE + """,
r AS (
  SELECT 'decode' AS provider, url AS dataset,
         CASE WHEN url IN (SELECT url FROM decode_bad) THEN 'chr_invalid'
              WHEN rsids IS NULL THEN 'snp_missing'
              WHEN NOT starts_with(rsids, 'rs') THEN 'snp_not_rs'
              WHEN label IS NULL THEN 'chr_unplaced' END AS reason
  FROM decode_labelled
  UNION ALL
  SELECT 'finngen', regexp_replace(regexp_extract(url, '[^/]*$'), '\\.gz', '', 'g'),
         CASE WHEN rsids IS NULL THEN 'snp_missing' WHEN NOT starts_with(rsids, 'rs') THEN 'snp_not_rs' END
  FROM finngen_stats
  UNION ALL
  SELECT 'ukb', lower(regexp_replace(archive, '\\.tar', '', 'g')), 'unmapped'
  FROM ukb_stats WHERE ID NOT IN (SELECT ID FROM ukb_mapping)
  UNION ALL
  SELECT 'ukb', lower(regexp_replace(s.archive, '\\.tar', '', 'g')), 'rsid_missing'
  FROM ukb_stats s JOIN ukb_mapping m ON s.ID = m.ID WHERE m.rsid IS NULL
)
SELECT provider, dataset, reason, count(*) AS n_rows FROM r WHERE reason IS NOT NULL
GROUP BY provider, dataset, reason"""

DISTINCT_CHROMOSOMES_SQL = "WITH" + HARMONISED_ALL_CTE + """
SELECT provider, dataset,
       coalesce(list_sort(list_distinct(list(chr) FILTER (WHERE chr IS NOT NULL))), []::INTEGER[]) AS chromosomes,
       bool_or(chr IS NULL) AS has_null_chr, count(*) AS n_rows
FROM h_all GROUP BY provider, dataset"""

DUPLICATE_ROW_AUDIT_SQL = "WITH" + HARMONISED_ALL_CTE + """
SELECT provider, dataset, SNP, chr, pos, effect_allele, other_allele,
       CAST(sum(c) AS BIGINT) AS n_copies, count(*) AS n_versions
FROM (SELECT provider, dataset, SNP, chr, pos, effect_allele, other_allele, eaf, beta, se, pval, mlogp,
             file_name, count(*) AS c FROM h_all GROUP BY ALL)
GROUP BY provider, dataset, SNP, chr, pos, effect_allele, other_allele
HAVING sum(c) >= 2"""

POSITION_CONSISTENCY_SQL = "WITH" + HARMONISED_ALL_CTE + """
SELECT SNP, count(DISTINCT (chr, pos)) AS n_pairs, count(DISTINCT provider) AS n_providers, count(*) AS n_rows
FROM h_all WHERE starts_with(SNP, 'rs') AND chr IS NOT NULL AND pos IS NOT NULL
GROUP BY SNP HAVING count(DISTINCT (chr, pos)) >= 2"""

LOOKUP_KEY_DUPLICATES_SQL = """
SELECT 'annotation' AS lookup, Name AS key, count(*) AS n_lines, count(DISTINCT effectAlleleFreq) AS n_values
FROM decode_annotation WHERE Name IS NOT NULL GROUP BY Name HAVING count(*) >= 2
UNION ALL
SELECT 'mapping', ID, count(*),
       count(DISTINCT CASE WHEN rsid IS NOT NULL AND POS38 IS NOT NULL THEN (rsid, POS38) END)
FROM ukb_mapping WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) >= 2"""

ANNOTATION_COVERAGE_SQL = "WITH" + HARMONISED_DECODE_CTE + """,
lines AS (SELECT Name, count(*) AS n FROM decode_annotation GROUP BY Name),
cov AS (
  SELECT s.url, count(*) AS n_rows, count(*) FILTER (WHERE l.n IS NULL) AS n_unmatched,
         count(*) FILTER (WHERE l.n >= 2) AS n_multi
  FROM decode_stats s LEFT JOIN lines l ON s.Name = l.Name
  WHERE starts_with(s.rsids, 'rs') GROUP BY s.url
),
ne AS (SELECT url, count(*) FILTER (WHERE eaf IS NULL) AS n_null_eaf FROM h_decode GROUP BY url)
SELECT u.url, coalesce(cov.n_rows, 0) AS n_rows, coalesce(cov.n_unmatched, 0) AS n_unmatched,
       coalesce(cov.n_multi, 0) AS n_multi, coalesce(ne.n_null_eaf, 0) AS n_null_eaf
FROM (SELECT DISTINCT url FROM decode_stats) u
LEFT JOIN cov ON u.url = cov.url LEFT JOIN ne ON u.url = ne.url"""

MAPPING_COVERAGE_SQL = "WITH" + HARMONISED_UKB_CTE + """,
lines AS (SELECT ID, count(*) AS n FROM ukb_mapping GROUP BY ID),
base AS (
  SELECT s.archive, count(*) AS n_rows, count(*) FILTER (WHERE l.n IS NULL) AS n_unmapped,
         count(*) FILTER (WHERE l.n >= 2) AS n_multi
  FROM ukb_stats s LEFT JOIN lines l ON s.ID = l.ID GROUP BY s.archive
),
o AS (
  SELECT file_name AS archive, count(*) AS n_out, count(*) FILTER (WHERE pos IS NULL) AS n_no_pos,
         count(*) FILTER (WHERE NOT starts_with(SNP, 'rs')) AS n_not_rs
  FROM h_ukb GROUP BY file_name
)
SELECT b.archive, b.n_rows, b.n_unmapped, b.n_multi, coalesce(o.n_out, 0) AS n_out,
       coalesce(o.n_no_pos, 0) AS n_no_pos, coalesce(o.n_not_rs, 0) AS n_not_rs
FROM base b LEFT JOIN o ON b.archive = o.archive"""


def _lake_sql(body: str) -> str:
    from locuslake.plans.lake_reports import INVENTORY_CTE
    return "WITH" + HARMONISED_ALL_CTE + "," + INVENTORY_CTE + body


MISSING_PARTITIONS_SQL = _lake_sql("""
SELECT provider, dataset, chr, count(*) AS n_rows FROM h_all h
WHERE chr IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM inv i WHERE i.layout = 'partition' AND i.provider = h.provider AND i.dataset = h.dataset
    AND i.chr = h.chr)
GROUP BY provider, dataset, chr""")

STALE_PARTITIONS_SQL = _lake_sql(""",
src AS (SELECT provider, dataset, chr, count(*) AS n FROM h_all GROUP BY ALL),
lk AS (SELECT path, count(*) AS n FROM lake_rows GROUP BY path)
SELECT i.path, i.provider, i.dataset, i.chr, coalesce(lk.n, 0) AS lake_rows_n, coalesce(s.n, 0) AS source_rows_n,
       coalesce(lk.n, 0) <> coalesce(s.n, 0) AS stale
FROM inv i
LEFT JOIN lk ON lk.path = i.path
LEFT JOIN src s ON s.provider = i.provider AND s.dataset = i.dataset AND s.chr = i.chr
WHERE i.layout = 'partition'
  AND EXISTS (SELECT 1 FROM h_all h WHERE h.provider = i.provider AND h.dataset = i.dataset)""")
