"""Edge rows of each provider's rules, the inventory classification and reader failure isolation.

All identifiers, values and files here are made up for the tests.
"""

from __future__ import annotations

import gzip
import math
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from locuslake.functions.naming import finngen_dataset, gz_file_name
from locuslake.operators.harmonise import harmonise_decode, harmonise_finngen, harmonise_ukb
from locuslake.schema import DECODE_STATS_SCHEMA, FINNGEN_STATS_SCHEMA, UKB_MAPPING_SCHEMA, UKB_STATS_SCHEMA
from locuslake.sources.lake import scan_inventory

U1, U2 = "https://x.example/p1.txt.gz", "https://x.example/p2.txt.gz"


def _decode_row(url, chrom, name, rsids, pos=1):
    return (url, chrom, pos, name, rsids, "A", "G", 0.5, 0.25, 0.6, 0.01, 0.1)


def test_decode_rules(spark):
    stats = spark.createDataFrame([
        _decode_row(U1, "chr1", "a", "rs1"),
        _decode_row(U1, "chrX", "b", "rs2"),
        _decode_row(U1, "chr2", "c", "rs3"),
        _decode_row(U1, "chr2", "d", "rs4"),
        _decode_row(U1, "chr3", "a", "rs5,rs6"),
        _decode_row(U1, "chr3", "a", None),
        _decode_row(U1, "chr3", "a", "."),
        _decode_row(U1, "chr3", "a", "NA"),
        _decode_row(U1, "chr3", "a", "RS7"),
        _decode_row(U1, "chr3", "a", " rs9"),
        _decode_row(U1, "7", "a", "rs8"),
        _decode_row(U2, "chr1", "a", "rs1"),
        _decode_row(U2, "chrY", "a", "."),
    ], DECODE_STATS_SCHEMA)
    manifest = spark.createDataFrame([(1, U1, "Prot_1"), (2, U2, "Prot_2"), (3, U1, "Prot_1")],
                                     "line_no bigint, urls string, filename string")
    annotation = spark.createDataFrame(
        [("a", 0.25), ("b", 0.5), ("d", 0.125), ("d", 0.375)], "Name string, effectAlleleFreq double")
    rows = sorted((r.SNP, r.chr, r.eaf, r.file_name) for r in harmonise_decode(stats, manifest, annotation).collect())
    assert rows == sorted([
        ("rs1", 1, 0.25, "Prot_1"), ("rs2", 23, 0.5, "Prot_1"), ("rs3", 2, None, "Prot_1"),
        ("rs4", 2, 0.125, "Prot_1"), ("rs4", 2, 0.375, "Prot_1"), ("rs5,rs6", 3, 0.25, "Prot_1"),
        ("rs8", None, 0.25, "Prot_1"),
    ])


def test_finngen_rules(spark):
    url = "https://x.example/r10/trait_1.gz"
    stats = spark.createDataFrame([
        (url, 23, 5, "A", "G", "rs1", "G1", 0.5, 9.0, 0.1, 0.01, 0.2),
        (url, 1, 6, "A", "G", "", "G1", 0.5, 9.0, 0.1, 0.01, 0.2),
        (url, 1, 7, "A", "G", "x,rs2", "G1", 0.5, 9.0, 0.1, 0.01, 0.2),
        (url, 1, 8, "A", "G", None, "G1", 0.5, 9.0, 0.1, 0.01, 0.2),
    ], FINNGEN_STATS_SCHEMA)
    rows = harmonise_finngen(stats).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.dataset, r.chr, r.effect_allele, r.other_allele, r.pval, r.mlogp) == ("trait_1", 23, "G", "A", 0.5, 9.0)
    names = spark.createDataFrame(
        [("https://x/a/trait_1.gz",), ("https://x/a/t.gz.tbi",), ("https://x/a/t.gz?x=1",), (None,)], "u string")
    got = [r[0] for r in names.select(finngen_dataset(gz_file_name(F.col("u")))).collect()]
    assert got == ["trait_1", None, None, None]


def test_ukb_rules(spark):
    mapping = spark.createDataFrame([
        ("a", "rs1", None, 100, None, None), ("b", "1:200_A_G", None, 200, None, None),
        ("c", None, None, 300, None, None), ("e", "rs5", None, None, None, None),
    ], UKB_MAPPING_SCHEMA)

    def row(i, log10p):
        return ("PROT1_v1.tar", "m1.gz", 1, 10, i, "A", "G", 0.1, 0.9, 100, "ADD", 0.1, 0.01, 1.0, log10p, None)

    stats = spark.createDataFrame([row("a", 2.0), row("a", 400.0), row("a", None), row("b", 0.0), row("c", 1.0),
                                   row("d", 1.0), row("e", 1.0)], UKB_STATS_SCHEMA)
    got = sorted(((r.SNP, r.pos, r.pval, r.mlogp, r.dataset, r.file_name) for r in harmonise_ukb(stats, mapping).collect()),
                 key=repr)
    expected = sorted([
        ("rs1", 100, 0.01, 2.0), ("rs1", 100, 0.0, 400.0), ("rs1", 100, None, None), ("1:200_A_G", 200, 1.0, 0.0),
        ("rs5", None, 0.1, 1.0),
    ], key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, sorted(expected, key=repr)):
        assert g[0] == e[0] and g[1] == e[1] and g[3] == e[3] and g[4:] == ("prot1_v1", "PROT1_v1.tar")
        assert (g[2] is None and e[2] is None) or math.isclose(g[2], e[2], rel_tol=1e-12, abs_tol=0.0)


def test_inventory_classification(spark):
    paths = [
        ("lake/ukb_olink/achr1_x.parquet", "ukb", "flat", "achr1_x", None),
        ("lake/decode_soma/chr1/x.parquet", "decode", "partition", "x", 1),
        ("lake/decode_soma/chrNone/x.parquet", "decode", "other", None, None),
        ("lake/decode_soma/", "decode", "other", None, None),
        ("lake/decode_soma/x.parquet.tmp", "decode", "other", None, None),
        ("lake/decode_soma/notes.tsv", "decode", "other", None, None),
        ("lake/finngen_r10/chr=3/dataset=a%3Ab+c/part-0.parquet", "finngen", "partition", "a:b+c", 3),
        ("lake/finngen_r10/dataset=t1/part-0.parquet", "finngen", "flat", "t1", None),
        ("elsewhere/x.parquet", None, "other", None, None),
    ]
    objects = spark.createDataFrame([(p[0],) for p in paths], "path string")
    got = {tuple(r) for r in scan_inventory(objects).collect()}
    assert got == set(paths)


def _gz(path: Path, text: str, truncate: bool = False) -> None:
    data = gzip.compress(text.encode())
    path.write_bytes(data[: len(data) // 2] if truncate else data)
