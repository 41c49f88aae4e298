"""Map each provider's raw rows to the canonical association table.

Every step is a built-in expression, filter or equi-join, so the whole mapping stays inside
whole-stage code generation and no Python runs per row.

* deCODE: the chromosome comes from labels such as ``chr7``/``chrX``; only ``rs`` identifiers
  stay; allele frequencies come from the annotation lookup (left join: unmatched rows keep a
  null frequency, repeated lookup keys multiply rows). Files carrying any label that is neither
  X nor an integer (``chrY``, ``chrM``) are left out whole.
* FinnGen: renames only; only ``rs`` identifiers stay.
* UKB: identifiers and current-build positions come from the variant mapping; rows without an
  identifier go; p-values are derived from minus log10 p.

Joins carry no broadcast hint: lookups grow with the data, so adaptive execution chooses the
strategy from the sizes it measures at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.chromosome import chromosome_label, chromosome_number, is_valid_label
from locuslake.functions.naming import finngen_dataset, ukb_dataset
from locuslake.functions.stats import pval_from_mlogp, starts_with_rs
from locuslake.schema import CANONICAL_COLUMNS, FINNGEN_COLUMNS

ALL_PROVIDER_COLUMNS = ["provider", "dataset", *CANONICAL_COLUMNS]


def with_chromosome_check(stats: DataFrame) -> DataFrame:
    """Add ``_label`` (text after ``chr``), ``_label_bad`` and ``_chr`` to raw deCODE rows."""
    label = chromosome_label(F.col("Chrom"))
    return (
        stats.withColumn("_label", label)
        .withColumn("_label_bad", F.coalesce(~is_valid_label(F.col("_label")), F.lit(False)))
        .withColumn("_chr", chromosome_number(F.col("_label")))
    )


def decode_bad_files(stats: DataFrame, key: str = "url") -> DataFrame:
    """Keys (files, or datasets) with at least one chromosome label that cannot be read.

    A partial aggregate per key: the result has at most one row per file, which adaptive
    execution then broadcasts into the anti-join instead of shuffling the rows by file.
    """
    return (
        with_chromosome_check(stats.select(key, "Chrom"))
        .where(F.col("_label_bad"))
        .select(key)
        .distinct()
    )


def decode_annotation_lookup(annotation: DataFrame) -> DataFrame:
    """The annotation narrowed to ``(Name, eaf)``."""
    return annotation.select("Name", F.col("effectAlleleFreq").alias("eaf"))


def harmonise_decode_rows(stats: DataFrame, annotation: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Canonical rows from raw deCODE rows that already carry ``file_name``.

    Files must have passed :func:`decode_bad_files`. ``keep`` names extra input columns to carry.
    """
    keep = keep or []
    rows = with_chromosome_check(stats).where(starts_with_rs(F.col("rsids")))
    joined = rows.join(decode_annotation_lookup(annotation), "Name", "left")
    return joined.select(
        *[F.col(c) for c in keep],
        F.col("rsids").alias("SNP"),
        F.col("_chr").alias("chr"),
        F.col("Pos").alias("pos"),
        F.col("effectAllele").alias("effect_allele"),
        F.col("otherAllele").alias("other_allele"),
        F.col("eaf").cast("double").alias("eaf"),
        F.col("Beta").alias("beta"),
        F.col("SE").alias("se"),
        F.col("Pval").alias("pval"),
        F.col("minus_log10_pval").alias("mlogp"),
        F.col("file_name"),
    )


def decode_url_names(manifest: DataFrame) -> DataFrame:
    """``(url, file_name)`` pairs of manifest lines with a file name, identical lines once."""
    return (
        manifest.where(F.col("filename").isNotNull())
        .select(F.col("urls").alias("url"), F.col("filename").alias("file_name"))
        .distinct()
    )


def harmonise_decode(stats: DataFrame, manifest: DataFrame, annotation: DataFrame,
                     keep_url: bool = False) -> DataFrame:
    """Raw deCODE rows of every listed file to canonical rows.

    ``file_name`` is the manifest's ``filename`` for the row's URL; rows of unlisted URLs are
    dropped and files with unreadable chromosome labels are left out whole.
    """
    good = stats.join(decode_bad_files(stats), "url", "left_anti")
    named = good.join(decode_url_names(manifest), "url")
    return harmonise_decode_rows(named, annotation, keep=["url"] if keep_url else [])


def harmonise_finngen(stats: DataFrame) -> DataFrame:
    """Raw FinnGen rows with an ``rs`` identifier to ``dataset`` + the first ten canonical columns."""
    rows = stats.where(starts_with_rs(F.col("rsids")))
    return rows.select(
        finngen_dataset(F.col("url")).alias("dataset"),
        F.col("rsids").alias("SNP"),
        F.col("chrom").try_cast("int").alias("chr"),
        F.col("pos"),
        F.col("alt").alias("effect_allele"),
        F.col("ref").alias("other_allele"),
        F.col("af_alt").alias("eaf"),
        F.col("beta"),
        F.col("sebeta").alias("se"),
        F.col("pval"),
        F.col("mlogp"),
    )


def ukb_mapping_lookup(mapping: DataFrame) -> DataFrame:
    """Mapping lines that carry an identifier, narrowed to ``(ID, rsid, POS38)``.

    A row whose only matches lack an identifier is dropped after the join anyway, so keeping
    only these lines turns the left join into an inner join with the same result.
    """
    return mapping.where(F.col("rsid").isNotNull()).select("ID", "rsid", "POS38")


def harmonise_ukb(stats: DataFrame, mapping: DataFrame) -> DataFrame:
    """Raw UKB rows to ``dataset`` + canonical rows, via the variant mapping."""
    joined = stats.join(ukb_mapping_lookup(mapping), "ID")
    return joined.select(
        ukb_dataset(F.col("archive")).alias("dataset"),
        F.col("rsid").alias("SNP"),
        F.col("CHROM").try_cast("int").alias("chr"),
        F.col("POS38").alias("pos"),
        F.col("ALLELE1").alias("effect_allele"),
        F.col("ALLELE0").alias("other_allele"),
        F.col("A1FREQ").alias("eaf"),
        F.col("BETA").alias("beta"),
        F.col("SE").alias("se"),
        pval_from_mlogp(F.col("LOG10P")).alias("pval"),
        F.col("LOG10P").alias("mlogp"),
        F.col("archive").alias("file_name"),
    )


def _tagged(df: DataFrame, provider: str, dataset: Column, file_name: Column | None = None) -> DataFrame:
    cols = {c: F.col(c) for c in CANONICAL_COLUMNS if c in df.columns}
    cols["file_name"] = file_name if file_name is not None else F.col("file_name")
    return df.select(F.lit(provider).alias("provider"), dataset.alias("dataset"),
                     *[cols[c].alias(c) for c in CANONICAL_COLUMNS])


def harmonise_all_providers(decode_stats: DataFrame, decode_manifest: DataFrame, decode_annotation: DataFrame,
                            finngen_stats: DataFrame, ukb_stats: DataFrame, ukb_mapping: DataFrame) -> DataFrame:
    """One canonical table over the three providers, tagged by provider and dataset."""
    decode = harmonise_decode(decode_stats, decode_manifest, decode_annotation)
    finngen = harmonise_finngen(finngen_stats)
    ukb = harmonise_ukb(ukb_stats, ukb_mapping)
    return (
        _tagged(decode, "decode", F.col("file_name"))
        .unionByName(_tagged(finngen, "finngen", F.col("dataset"), F.col("dataset")))
        .unionByName(_tagged(ukb, "ukb", F.col("dataset")))
        .select(*ALL_PROVIDER_COLUMNS)
    )


__all__ = [
    "FINNGEN_COLUMNS",
    "ALL_PROVIDER_COLUMNS",
    "with_chromosome_check",
    "decode_bad_files",
    "decode_annotation_lookup",
    "harmonise_decode_rows",
    "decode_url_names",
    "harmonise_decode",
    "harmonise_finngen",
    "ukb_mapping_lookup",
    "harmonise_ukb",
    "harmonise_all_providers",
]
