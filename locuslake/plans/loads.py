"""Loads, migrations and upserts over a folder of input tables, writing to a lake folder.

The existing lake is the listing ``lake_objects`` and its rows ``lake_rows``; new objects are
written under ``lake_base`` (by default a new folder under the session's checkpoint folder), and
the listing on which the jobs decide what is done is the old listing plus whatever is already under
``lake_base``, so calling a job twice with the same ``lake_base`` shows that a second run writes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.operators import harmonise as H
from locuslake.plans import ingest as I
from locuslake.plans import migrate as M
from locuslake.schema import DEFAULT_UKB_PARENT
from locuslake.session import scratch_path
from locuslake.sources.lake import list_lake
from locuslake.sources.tables import Tables


def _base(spark: SparkSession, lake_base: str | None) -> str:
    return lake_base or scratch_path(spark, "lake")


def lake_listing(spark: SparkSession, t: Tables, lake_base: str) -> DataFrame:
    """The lake as the jobs see it: the given listing plus the objects already under ``lake_base``."""
    return t.lake_objects.unionByName(list_lake(spark, lake_base))


def _decode_inputs(t: Tables) -> dict:
    return {"manifest": t.decode_manifest, "stats": t.decode_stats, "annotation": t.decode_annotation}


def _finngen_inputs(t: Tables, limit: int | None = None) -> dict:
    return {"manifest": t.finngen_manifest, "stats": t.finngen_stats, "limit": limit}


def _ukb_inputs(t: Tables, parent: str, names: list[str] | None = None) -> dict:
    return {"catalog": t.ukb_catalog, "members": t.ukb_members, "stats": t.ukb_stats,
            "mapping": t.ukb_mapping, "parent": parent, "names": names}


def ingest_decode_run(spark: SparkSession, tables_dir: str, lake_base: str | None = None) -> I.LoadResult:
    t = Tables(spark, tables_dir)
    base = _base(spark, lake_base)
    return I.ingest_decode(spark, objects=lake_listing(spark, t, base), lake_base=base, **_decode_inputs(t))


def ingest_finngen_run(spark: SparkSession, tables_dir: str, lake_base: str | None = None,
                       limit: int | None = None) -> I.LoadResult:
    t = Tables(spark, tables_dir)
    base = _base(spark, lake_base)
    return I.ingest_finngen(spark, objects=lake_listing(spark, t, base), lake_base=base,
                            **_finngen_inputs(t, limit))


def ingest_ukb_run(spark: SparkSession, tables_dir: str, lake_base: str | None = None,
                   parent: str = DEFAULT_UKB_PARENT, names: list[str] | None = None) -> I.LoadResult:
    t = Tables(spark, tables_dir)
    base = _base(spark, lake_base)
    return I.ingest_ukb(spark, objects=lake_listing(spark, t, base), lake_base=base,
                        **_ukb_inputs(t, parent, names))


def ingest_all_providers_run(spark: SparkSession, tables_dir: str, lake_base: str | None = None,
                             parent: str = DEFAULT_UKB_PARENT) -> I.LoadResult:
    t = Tables(spark, tables_dir)
    base = _base(spark, lake_base)
    return I.ingest_all_providers(spark, _decode_inputs(t), _finngen_inputs(t), _ukb_inputs(t, parent),
                                  objects=lake_listing(spark, t, base), lake_base=base)


def ingest_decode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a resumable deCODE load writes into the partitioned lake."""
    return ingest_decode_run(spark, tables_dir).written


def ingest_finngen_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a resumable FinnGen load writes as flat objects."""
    return ingest_finngen_run(spark, tables_dir).written


def trial_ingest_finngen_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a trial FinnGen load of the first two manifest lines writes."""
    return ingest_finngen_run(spark, tables_dir, limit=2).written


def ingest_ukb_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a resumable UKB load writes into absent partitions."""
    return ingest_ukb_run(spark, tables_dir).written


def ingest_all_providers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the three loads write into one lake, tagged by provider."""
    return ingest_all_providers_run(spark, tables_dir).written


def ingest_status_report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dataset outcome of one run of the three loads."""
    return ingest_all_providers_run(spark, tables_dir).status


def ingest_second_run_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows that a first load of all providers writes, and rows that a second one adds (none)."""
    base = scratch_path(spark, "lake")
    first = ingest_all_providers_run(spark, tables_dir, lake_base=base).status
    second = ingest_all_providers_run(spark, tables_dir, lake_base=base).written
    again = second.groupBy("provider", "dataset").agg(F.count("*").alias("rows_second"))
    return first.join(again, ["provider", "dataset"], "left").select(
        "provider", "dataset", F.col("rows_written").alias("rows_first"), F.coalesce("rows_second", F.lit(0)).alias("rows_second"))


def migrate_flat_decode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the deCODE migration writes into absent partitions."""
    t = Tables(spark, tables_dir)
    return M.migrate_flat(spark, t.lake_rows, t.lake_objects, "decode", scratch_path(spark, "lake"),
                          replace=False, tag_file_name=False).written


def migrate_flat_ukb_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the UKB migration writes into absent partitions."""
    t = Tables(spark, tables_dir)
    return M.migrate_flat(spark, t.lake_rows, t.lake_objects, "ukb", scratch_path(spark, "lake"),
                          replace=False, tag_file_name=False).written


def migrate_flat_finngen_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the FinnGen migration writes, replacing partitions and tagging ``file_name``."""
    t = Tables(spark, tables_dir)
    return M.migrate_flat(spark, t.lake_rows, t.lake_objects, "finngen", scratch_path(spark, "lake"),
                          replace=True, tag_file_name=True).written


def migrate_all_flat_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the migration of all three providers writes, tagged by provider."""
    t = Tables(spark, tables_dir)
    return M.migrate_all_flat(spark, t.lake_rows, t.lake_objects, scratch_path(spark, "lake")).written


def lake_after_overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake after upserting harmonised deCODE rows into the partitions they touch."""
    t = Tables(spark, tables_dir)
    new = H.harmonise_decode(t.decode_stats, t.decode_manifest, t.decode_annotation) \
        .withColumn("dataset", F.col("file_name"))
    return M.write_into_lake(spark, t.lake_rows, t.lake_objects, new, "decode", scratch_path(spark, "lake"),
                             replace=True)


def lake_after_insert_missing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake after adding harmonised UKB rows to the partitions that do not exist yet."""
    t = Tables(spark, tables_dir)
    new = H.harmonise_ukb(t.ukb_stats, t.ukb_mapping)
    return M.write_into_lake(spark, t.lake_rows, t.lake_objects, new, "ukb", scratch_path(spark, "lake"),
                             replace=False)


def refresh_changed_ukb_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake after reloading the UKB datasets whose catalog entry changed since they were written."""
    t = Tables(spark, tables_dir)
    return M.refresh_changed_ukb(spark, t.ukb_catalog, t.ukb_members, t.ukb_stats, t.ukb_mapping, t.lake_rows,
                                 t.lake_objects, scratch_path(spark, "lake")).written


def migration_report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flat object: reconciliation against the partitions after migrating all providers."""
    t = Tables(spark, tables_dir)
    return M.migrate_all_flat(spark, t.lake_rows, t.lake_objects, scratch_path(spark, "lake")).report


# ---- the same results in SQL ------------------------------------------------------------------


def _done_cte(prefix: str, provider: str) -> str:
    """Datasets of ``provider`` that the lake listing marks done: a flat object or all of 1..23."""
    return f"""
{prefix}_pc AS (SELECT dataset, list_distinct(list(chr)) AS present FROM inv
                WHERE provider = '{provider}' AND layout = 'partition' GROUP BY dataset),
{prefix}_done AS (
  SELECT dataset FROM inv WHERE provider = '{provider}' AND layout = 'flat'
  UNION
  SELECT dataset FROM {prefix}_pc WHERE len(list_filter(range(1, 24), lambda x: NOT list_contains(present, x))) = 0
)"""


def _valid_label(col: str) -> str:
    return (f"({col} = 'X' OR (regexp_full_match({col}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({col} AS INTEGER) IS NOT NULL))")


def _decode_load_cte() -> str:
    return _done_cte("d", "decode") + f""",
d_items AS (SELECT DISTINCT filename AS dataset, urls AS url FROM decode_manifest WHERE filename IS NOT NULL),
d_dup AS (SELECT dataset FROM d_items GROUP BY dataset HAVING count(DISTINCT url) >= 2),
d_pending AS (SELECT * FROM d_items WHERE dataset NOT IN (SELECT dataset FROM d_done)
                                    AND dataset NOT IN (SELECT dataset FROM d_dup)),
d_raw AS (SELECT s.*, p.dataset,
                 CASE WHEN strpos(s.Chrom, 'chr') > 0 THEN substr(s.Chrom, strpos(s.Chrom, 'chr') + 3) END AS label
          FROM decode_stats s JOIN d_pending p ON s.url = p.url),
d_bad AS (SELECT DISTINCT dataset FROM d_raw WHERE label IS NOT NULL AND NOT {_valid_label('label')}),
d_rows AS (
  SELECT r.dataset, r.rsids AS SNP,
         TRY_CAST(CASE WHEN r.label = 'X' THEN '23' ELSE r.label END AS INTEGER) AS chr,
         r.Pos AS pos, r.effectAllele AS effect_allele, r.otherAllele AS other_allele,
         a.effectAlleleFreq AS eaf, r.Beta AS beta, r.SE AS se, r.Pval AS pval, r.minus_log10_pval AS mlogp,
         r.dataset AS file_name
  FROM d_raw r LEFT JOIN decode_annotation a ON r.Name = a.Name
  WHERE starts_with(r.rsids, 'rs') AND r.dataset NOT IN (SELECT dataset FROM d_bad)
),
load_decode AS (SELECT * FROM d_rows WHERE chr IS NOT NULL)"""


def _finngen_load_cte(limit: int | None = None) -> str:
    lines = "finngen_manifest" if limit is None else f"(SELECT * FROM finngen_manifest ORDER BY line_no LIMIT {limit})"
    return _done_cte("f", "finngen") + f""",
f_items AS (
  SELECT DISTINCT regexp_replace(regexp_extract(path_https, '[^/]+\\.gz$'), '\\.gz', '', 'g') AS dataset,
         path_https AS url
  FROM {lines} m WHERE regexp_matches(path_https, '[^/]+\\.gz$')
),
f_pending AS (SELECT * FROM f_items WHERE dataset NOT IN (SELECT dataset FROM f_done)),
load_finngen AS (
  SELECT regexp_replace(regexp_extract(s.url, '[^/]*$'), '\\.gz', '', 'g') AS dataset, s.rsids AS SNP,
         CAST(s.chrom AS INTEGER) AS chr, s.pos, s.alt AS effect_allele, s.ref AS other_allele, s.af_alt AS eaf,
         s.beta, s.sebeta AS se, s.pval, s.mlogp
  FROM finngen_stats s WHERE s.url IN (SELECT url FROM f_pending) AND starts_with(s.rsids, 'rs')
)"""


def _ukb_load_cte() -> str:
    return _done_cte("u", "ukb") + """,
u_items AS (SELECT DISTINCT lower(regexp_replace(name, '\\.tar', '', 'g')) AS dataset, name AS file_name, id
            FROM ukb_catalog WHERE parentId = 'syn40000001'),
u_dup AS (SELECT dataset FROM u_items GROUP BY dataset HAVING count(DISTINCT id) >= 2),
u_gz AS (SELECT DISTINCT archive, member FROM ukb_members WHERE kind = 'file' AND ends_with(member, '.gz')),
u_ok AS (SELECT * FROM u_items WHERE dataset NOT IN (SELECT dataset FROM u_done)
                                 AND dataset NOT IN (SELECT dataset FROM u_dup)
                                 AND file_name IN (SELECT archive FROM u_gz)),
u_rows AS (
  SELECT lower(regexp_replace(s.archive, '\\.tar', '', 'g')) AS dataset, m.rsid AS SNP,
         CAST(s.CHROM AS INTEGER) AS chr, m.POS38 AS pos, s.ALLELE1 AS effect_allele, s.ALLELE0 AS other_allele,
         s.A1FREQ AS eaf, s.BETA AS beta, s.SE AS se, pow(10.0, -s.LOG10P) AS pval, s.LOG10P AS mlogp,
         s.archive AS file_name
  FROM ukb_stats s JOIN ukb_mapping m ON s.ID = m.ID
  WHERE m.rsid IS NOT NULL AND s.archive IN (SELECT file_name FROM u_ok)
    AND EXISTS (SELECT 1 FROM u_gz g WHERE g.archive = s.archive AND g.member = s.member)
),
u_existing AS (SELECT DISTINCT dataset, chr FROM inv WHERE provider = 'ukb' AND layout = 'partition'),
load_ukb AS (
  SELECT * FROM u_rows r WHERE chr IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM u_existing e WHERE e.dataset = r.dataset AND e.chr = r.chr)
)"""


def _with_inventory(*ctes: str) -> str:
    from locuslake.plans.lake_reports import INVENTORY_CTE
    return "WITH" + INVENTORY_CTE + "," + ",".join(ctes)


INGEST_DECODE_SQL = _with_inventory(_decode_load_cte()) + "\nSELECT * FROM load_decode"

INGEST_FINNGEN_SQL = _with_inventory(_finngen_load_cte()) + "\nSELECT * FROM load_finngen"

TRIAL_INGEST_FINNGEN_SQL = _with_inventory(_finngen_load_cte(limit=2)) + "\nSELECT * FROM load_finngen"

INGEST_UKB_SQL = _with_inventory(_ukb_load_cte()) + "\nSELECT * FROM load_ukb"

INGEST_ALL_PROVIDERS_SQL = _with_inventory(_decode_load_cte(), _finngen_load_cte(), _ukb_load_cte()) + """
SELECT 'decode' AS provider, * FROM load_decode
UNION ALL
SELECT 'finngen', *, CAST(NULL AS VARCHAR) FROM load_finngen
UNION ALL
SELECT 'ukb', * FROM load_ukb"""

INGEST_STATUS_REPORT_SQL = _with_inventory(_decode_load_cte(), _finngen_load_cte(), _ukb_load_cte()) + """,
d_st AS (
  SELECT 'decode' AS provider, i.dataset,
         CASE WHEN i.dataset IN (SELECT dataset FROM d_done) THEN 'skipped'
              WHEN i.dataset IN (SELECT dataset FROM d_dup) THEN 'failed'
              WHEN i.dataset NOT IN (SELECT dataset FROM d_raw) THEN 'failed'
              WHEN i.dataset IN (SELECT dataset FROM d_bad) THEN 'failed'
              WHEN (SELECT count(*) FROM d_rows r WHERE r.dataset = i.dataset AND r.chr IS NOT NULL) = 0 THEN 'empty'
              ELSE 'loaded' END AS status,
         CASE WHEN i.dataset IN (SELECT dataset FROM d_done) THEN NULL
              WHEN i.dataset IN (SELECT dataset FROM d_dup) THEN 'duplicate_dataset'
              WHEN i.dataset NOT IN (SELECT dataset FROM d_raw) THEN 'missing_file'
              WHEN i.dataset IN (SELECT dataset FROM d_bad) THEN 'bad_chromosome' END AS cause,
         (SELECT count(*) FROM d_rows r WHERE r.dataset = i.dataset AND r.chr IS NOT NULL) AS n_written,
         (SELECT count(*) FROM d_rows r WHERE r.dataset = i.dataset AND r.chr IS NULL) AS n_unplaced
  FROM (SELECT DISTINCT dataset FROM d_items) i
),
f_st AS (
  SELECT 'finngen' AS provider, i.dataset,
         CASE WHEN i.dataset IN (SELECT dataset FROM f_done) THEN 'skipped'
              WHEN NOT EXISTS (SELECT 1 FROM finngen_stats s JOIN f_pending p ON s.url = p.url
                               WHERE p.dataset = i.dataset) THEN 'failed'
              WHEN (SELECT count(*) FROM load_finngen r WHERE r.dataset = i.dataset) = 0 THEN 'empty'
              ELSE 'loaded' END AS status,
         CASE WHEN i.dataset IN (SELECT dataset FROM f_done) THEN NULL
              WHEN NOT EXISTS (SELECT 1 FROM finngen_stats s JOIN f_pending p ON s.url = p.url
                               WHERE p.dataset = i.dataset) THEN 'missing_file' END AS cause,
         (SELECT count(*) FROM load_finngen r WHERE r.dataset = i.dataset) AS n_written,
         0 AS n_unplaced
  FROM (SELECT DISTINCT dataset FROM f_items) i
),
u_st AS (
  SELECT 'ukb' AS provider, i.dataset,
         CASE WHEN i.dataset IN (SELECT dataset FROM u_done) THEN 'skipped'
              WHEN i.dataset IN (SELECT dataset FROM u_dup) THEN 'failed'
              WHEN i.dataset NOT IN (SELECT dataset FROM u_ok) THEN 'failed'
              WHEN (SELECT count(*) FROM u_rows r WHERE r.dataset = i.dataset AND r.chr IS NOT NULL) = 0 THEN 'empty'
              ELSE 'loaded' END AS status,
         CASE WHEN i.dataset IN (SELECT dataset FROM u_done) THEN NULL
              WHEN i.dataset IN (SELECT dataset FROM u_dup) THEN 'duplicate_dataset'
              WHEN i.dataset NOT IN (SELECT dataset FROM u_ok) THEN 'no_gzip_member' END AS cause,
         (SELECT count(*) FROM load_ukb r WHERE r.dataset = i.dataset) AS n_written,
         (SELECT count(*) FROM u_rows r WHERE r.dataset = i.dataset AND r.chr IS NULL) AS n_unplaced
  FROM (SELECT DISTINCT dataset FROM u_items) i
),
st AS (SELECT * FROM d_st UNION ALL SELECT * FROM f_st UNION ALL SELECT * FROM u_st)
SELECT provider, dataset, status,
       CASE WHEN status = 'loaded' THEN n_written ELSE 0 END AS rows_written,
       CASE WHEN status IN ('loaded', 'empty') THEN n_unplaced ELSE 0 END AS rows_unplaced,
       CASE WHEN status = 'failed' THEN cause END AS cause
FROM st"""


def _migrate_cte(provider: str, root: str, keep_existing: bool, tag: bool) -> str:
    exists = (f"AND NOT EXISTS (SELECT 1 FROM inv e WHERE e.provider = '{provider}' AND e.layout = 'partition' "
              f"AND e.dataset = s.dataset AND e.chr = r.chr)") if keep_existing else ""
    file_name = "s.dataset" if tag else "r.file_name"
    return f"""
mig_{provider} AS (
  SELECT '{root}/chr' || CAST(r.chr AS VARCHAR) || '/' || s.dataset || '.parquet' AS path, s.dataset,
         r.SNP, r.chr, r.pos, r.effect_allele, r.other_allele, r.eaf, r.beta, r.se, r.pval, r.mlogp,
         {file_name} AS file_name
  FROM lake_rows r JOIN inv s ON r.path = s.path
  WHERE s.provider = '{provider}' AND s.layout = 'flat' AND r.chr IS NOT NULL {exists}
)"""


MIGRATE_FLAT_DECODE_SQL = _with_inventory(_migrate_cte("decode", "lake/decode_soma", True, False)) + \
    "\nSELECT * FROM mig_decode"

MIGRATE_FLAT_UKB_SQL = _with_inventory(_migrate_cte("ukb", "lake/ukb_olink", True, False)) + \
    "\nSELECT * FROM mig_ukb"

MIGRATE_FLAT_FINNGEN_SQL = _with_inventory(_migrate_cte("finngen", "lake/finngen_r10", False, True)) + \
    "\nSELECT * FROM mig_finngen"

MIGRATE_ALL_FLAT_SQL = _with_inventory(
    _migrate_cte("decode", "lake/decode_soma", True, False),
    _migrate_cte("ukb", "lake/ukb_olink", True, False),
    _migrate_cte("finngen", "lake/finngen_r10", False, True),
) + """
SELECT 'decode' AS provider, * FROM mig_decode
UNION ALL SELECT 'ukb', * FROM mig_ukb
UNION ALL SELECT 'finngen', * FROM mig_finngen"""


def _upsert_sql() -> tuple[str, str]:
    from locuslake.plans.harmonised import HARMONISED_DECODE_CTE, HARMONISED_UKB_CTE
    cols = "SNP, chr, pos, effect_allele, other_allele, eaf, beta, se, pval, mlogp, file_name"
    overwrite = "WITH" + HARMONISED_DECODE_CTE + f""",
new AS (SELECT 'lake/decode_soma/chr' || CAST(chr AS VARCHAR) || '/' || file_name || '.parquet' AS path, {cols}
        FROM h_decode WHERE chr IS NOT NULL)
SELECT path, {cols} FROM lake_rows WHERE path NOT IN (SELECT path FROM new)
UNION ALL
SELECT path, {cols} FROM new"""
    insert = "WITH" + HARMONISED_UKB_CTE + f""",
new AS (SELECT 'lake/ukb_olink/chr' || CAST(chr AS VARCHAR) || '/' || dataset || '.parquet' AS path, {cols}
        FROM h_ukb WHERE chr IS NOT NULL)
SELECT path, {cols} FROM lake_rows
UNION ALL
SELECT path, {cols} FROM new WHERE path NOT IN (SELECT path FROM lake_objects)"""
    return overwrite, insert


LAKE_AFTER_OVERWRITE_SQL, LAKE_AFTER_INSERT_MISSING_SQL = _upsert_sql()
