"""Work-list readers, the lake listing and reading back a written lake.

The manifest lines and URLs are made up for the tests.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from locuslake.plans import loads
from locuslake.sources import worklists as W
from locuslake.sources.lake import list_lake, read_lake_files, scan_inventory


def test_manifest_readers_use_declared_schemas(spark):
    folder = Path(tempfile.mkdtemp(prefix="locuslake-test-manifest-"))
    (folder / "decode.csv").write_text(
        "urls,filename\nhttps://x.example/a.txt.gz,A\nhttps://x.example/b.txt.gz,\nhttps://x.example/a.txt.gz,A\n")
    (folder / "finngen.tsv").write_text(
        "line_no\tphenocode\tphenotype\tcategory\tnum_cases\tnum_controls\tpath_https\n"
        "1\tP1\tTrait one\tC\t10\t20\thttps://x.example/r10/t1.gz\n"
        "2\tP2\tTrait two\tC\t10\t20\thttps://x.example/r10/t2.gz.tbi\n")
    decode = W.read_decode_manifest(spark, str(folder / "decode.csv"))
    assert [f.name for f in decode.schema.fields] == ["line_no", "urls", "filename"]
    items = W.work_items(W.decode_work_list(decode)).collect()
    assert [(r.dataset, r.source) for r in items] == [("A", "https://x.example/a.txt.gz")]
    finngen = W.read_finngen_manifest(spark, str(folder / "finngen.tsv"))
    work = W.finngen_work_list(finngen).collect()
    assert [(r.dataset, r.ordinal) for r in work] == [("t1", 1)]


def test_absent_lake_lists_empty(spark):
    missing = str(Path(tempfile.mkdtemp(prefix="locuslake-test-")) / "no-such-lake")
    assert list_lake(spark, missing).count() == 0
    assert read_lake_files(spark, missing).count() == 0


def test_written_lake_lists_and_reads_back(spark, sf_small):
    base = tempfile.mkdtemp(prefix="locuslake-test-lake-")
    written = loads.ingest_ukb_run(spark, sf_small, lake_base=base).written
    n = written.count()
    listing = list_lake(spark, base)
    inventory = scan_inventory(listing)
    assert inventory.where(F.col("layout") == "partition").count() > 0
    assert inventory.where(F.col("path").contains("_status") | F.col("path").contains("_listing")).count() == 0
    rows = read_lake_files(spark, base)
    assert rows.count() == n
    assert rows.where(~F.col("path").rlike(r"^lake/ukb_olink/chr[0-9]+/[^/]+\.parquet$")).count() == 0


def test_reading_some_chromosomes_gives_their_partition_rows(spark, sf_small):
    from locuslake.sources.lake import read_lake
    from locuslake.sources.tables import Tables

    rows = Tables(spark, sf_small).lake_rows
    got = read_lake(rows, chromosomes=[1, 6])
    expected = rows.where(F.col("path").rlike(r"^lake/[a-z0-9_]+/chr(1|6)/[^/]*\.parquet$"))
    assert got.count() == expected.count() > 0
    assert got.where(F.col("layout") != "partition").count() == 0


def test_objects_named_after_their_dataset_are_read(spark):
    from locuslake.schema import FINNGEN_COLUMNS

    base = Path(tempfile.mkdtemp(prefix="locuslake-test-lake-"))
    table = pa.table({c: pa.array([v]) for c, v in zip(FINNGEN_COLUMNS, ["rs1", 1, 5, "A", "G", 0.5, 0.1, 0.2, 0.3, 0.5])})
    keys = {"lake/finngen_r10/a b+c%.parquet", "lake/finngen_r10/chr1/x.parquet", "lake/decode_soma/chr12/y.parquet"}
    for key in keys | {"lake/finngen_r10/chrNone/x.parquet"}:
        (base / key).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, base / key)
    rows = read_lake_files(spark, str(base))
    assert {r.path for r in rows.collect()} == keys and rows.count() == len(keys)
    assert {(r.SNP, r.chr, r.pos, r.file_name) for r in rows.collect()} == {("rs1", 1, 5, None)}
    assert {r.path for r in list_lake(spark, str(base)).collect()} >= keys
