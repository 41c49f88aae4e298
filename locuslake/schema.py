"""Schemas: the canonical association table, the raw inputs and the lake layout."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, B, T = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), TimestampType()

# The harmonised table: one row per variant and dataset, the same for every provider.
CANONICAL_SCHEMA = _struct(
    ("SNP", S), ("chr", I), ("pos", L), ("effect_allele", S), ("other_allele", S),
    ("eaf", D), ("beta", D), ("se", D), ("pval", D), ("mlogp", D), ("file_name", S),
)
CANONICAL_COLUMNS = CANONICAL_SCHEMA.fieldNames()
# FinnGen loads carry the first ten columns only.
FINNGEN_COLUMNS = CANONICAL_COLUMNS[:10]

# Chromosomes a complete dataset must hold: 1-22 and X (23).
EXPECTED_CHROMOSOMES = tuple(range(1, 24))

# Lake root of each provider, relative to the lake base.
DEFAULT_ROOTS = {
    "decode": "lake/decode_soma",
    "finngen": "lake/finngen_r10",
    "ukb": "lake/ukb_olink",
}
PROVIDERS = tuple(DEFAULT_ROOTS)

# UKB catalog folder that holds the discovery archives.
DEFAULT_UKB_PARENT = "syn40000001"

# ---- raw inputs, as the providers' files give them -------------------------------------------

DECODE_MANIFEST_SCHEMA = _struct(("line_no", L), ("urls", S), ("filename", S))

DECODE_STATS_FIELDS = _struct(
    ("Chrom", S), ("Pos", L), ("Name", S), ("rsids", S), ("effectAllele", S),
    ("otherAllele", S), ("Beta", D), ("Pval", D), ("minus_log10_pval", D), ("SE", D),
    ("ImpMAF", D),
)
DECODE_STATS_SCHEMA = StructType([StructField("url", S, True), *DECODE_STATS_FIELDS.fields])

DECODE_ANNOTATION_FIELDS = _struct(
    ("Name", S), ("rsids", S), ("Chrom", S), ("Pos", L), ("effectAllele", S),
    ("otherAllele", S), ("effectAlleleFreq", D),
)
DECODE_ANNOTATION_SCHEMA = StructType([*DECODE_ANNOTATION_FIELDS.fields, StructField("extra", S, True)])

FINNGEN_MANIFEST_SCHEMA = _struct(
    ("line_no", L), ("phenocode", S), ("phenotype", S), ("category", S),
    ("num_cases", L), ("num_controls", L), ("path_https", S),
)

FINNGEN_STATS_FIELDS = _struct(
    ("chrom", L), ("pos", L), ("ref", S), ("alt", S), ("rsids", S), ("nearest_genes", S),
    ("pval", D), ("mlogp", D), ("beta", D), ("sebeta", D), ("af_alt", D),
)
FINNGEN_STATS_SCHEMA = StructType([StructField("url", S, True), *FINNGEN_STATS_FIELDS.fields])
# FinnGen files name their first column "#chrom".
FINNGEN_HEADER_ALIASES = {"#chrom": "chrom"}

UKB_CATALOG_SCHEMA = _struct(
    ("id", S), ("name", S), ("parentId", S), ("concreteType", S), ("versionNumber", I),
    ("modifiedOn", T), ("dataFileSizeBytes", L),
)
UKB_MEMBERS_SCHEMA = _struct(("archive", S), ("member", S), ("kind", S), ("size", L))

UKB_STATS_FIELDS = _struct(
    ("CHROM", L), ("GENPOS", L), ("ID", S), ("ALLELE0", S), ("ALLELE1", S), ("A1FREQ", D),
    ("INFO", D), ("N", L), ("TEST", S), ("BETA", D), ("SE", D), ("CHISQ", D), ("LOG10P", D),
    ("EXTRA", S),
)
UKB_STATS_SCHEMA = StructType(
    [StructField("archive", S, True), StructField("member", S, True), *UKB_STATS_FIELDS.fields]
)
UKB_MAPPING_SCHEMA = _struct(
    ("ID", S), ("rsid", S), ("POS19", L), ("POS38", L), ("REF", S), ("ALT", S),
)

LAKE_OBJECTS_SCHEMA = _struct(("path", S), ("size", L), ("modified", T))
LAKE_ROWS_SCHEMA = StructType([StructField("path", S, True), *CANONICAL_SCHEMA.fields])

# Declared schema of every input table, by table name.
TABLE_SCHEMAS = {
    "decode_manifest": DECODE_MANIFEST_SCHEMA,
    "decode_stats": DECODE_STATS_SCHEMA,
    "decode_annotation": DECODE_ANNOTATION_SCHEMA,
    "finngen_manifest": FINNGEN_MANIFEST_SCHEMA,
    "finngen_stats": FINNGEN_STATS_SCHEMA,
    "ukb_catalog": UKB_CATALOG_SCHEMA,
    "ukb_members": UKB_MEMBERS_SCHEMA,
    "ukb_stats": UKB_STATS_SCHEMA,
    "ukb_mapping": UKB_MAPPING_SCHEMA,
    "lake_objects": LAKE_OBJECTS_SCHEMA,
    "lake_rows": LAKE_ROWS_SCHEMA,
}

# Ingest outcome per dataset.
STATUS_SCHEMA = _struct(
    ("provider", S), ("dataset", S), ("status", S), ("rows_written", L),
    ("rows_unplaced", L), ("cause", S),
)
