"""The number of tasks and files follows the cluster and the lake's partitions, not the number of sources."""

import glob

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from locuslake.operators.quality import rejected_rows, reject_counts
from locuslake.plans.lake_writes import read_partitions, write_partitions
from locuslake.plans.ledger import finish_writing, finished_datasets, read_ledger, start_writing
from locuslake.schema import (
    CANONICAL_SCHEMA,
    DECODE_STATS_SCHEMA,
    FINNGEN_STATS_SCHEMA,
    UKB_MAPPING_SCHEMA,
    UKB_STATS_SCHEMA,
)
from locuslake.session import grouped_listing
from locuslake.streaming.ukb import harmonise_ukb_stream

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _rows(spark, schema, *rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def _ukb(n, chrom=1, archive="A_v1.tar"):
    return {"archive": archive, "member": "m.gz", "CHROM": chrom, "GENPOS": n, "ID": f"{n}", "ALLELE0": "A", "ALLELE1": "C", "LOG10P": 1.0}


def test_folders_are_listed_in_groups(spark, tmp_path):
    datasets = [f"d{i}" for i in range(40)]
    rows = _rows(spark, CANONICAL_SCHEMA, {"SNP": "rs1", "chr": 1}).crossJoin(spark.createDataFrame([(d,) for d in datasets], "dataset string"))
    write_partitions(rows, str(tmp_path))
    before = spark.conf.get(LISTING)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        found = read_partitions(spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING) == before
    assert sorted(r.dataset for r in found.collect()) == sorted(datasets)
    with pytest.raises(ValueError), grouped_listing(spark):
        raise ValueError
    assert spark.conf.get(LISTING) == before


def test_a_partition_folder_holds_only_its_data(spark, tmp_path):
    """Side files cost more time than a small partition itself; a second write replaces the first."""
    for snp in ("rs1", "rs2"):
        rows = _rows(spark, CANONICAL_SCHEMA, {"SNP": snp, "chr": 1}, {"SNP": snp, "chr": 2}).selectExpr("*", "'d' AS dataset")
        write_partitions(rows, str(tmp_path))
        files = list(tmp_path.glob("chr=*/dataset=d/*"))
        assert len(files) == 2 and {f.suffix for f in files} == {".parquet"}
        assert [r.SNP for r in read_partitions(spark, str(tmp_path)).collect()] == [snp, snp]


def test_a_stream_writes_one_file_for_each_partition_of_a_batch(spark, tmp_path):
    _rows(spark, UKB_STATS_SCHEMA, *(_ukb(n, 1 + n % 2) for n in range(40))).repartition(4).write.parquet(str(tmp_path / "in"))
    mapping = _rows(spark, UKB_MAPPING_SCHEMA, *({"ID": f"{n}", "rsid": f"rs{n}", "POS38": n} for n in range(40)))
    stream = spark.readStream.schema(UKB_STATS_SCHEMA).parquet(str(tmp_path / "in"))
    lake = harmonise_ukb_stream(spark, stream, mapping, str(tmp_path / "lake"), str(tmp_path / "ckpt"))
    assert sorted(r.SNP for r in lake.collect()) == sorted(f"rs{n}" for n in range(40))
    assert len(glob.glob(f"{tmp_path}/lake/**/*.parquet", recursive=True)) == 2


def test_rejected_rows_read_and_join_the_statistics_once(spark, tmp_path):
    _rows(spark, UKB_STATS_SCHEMA, *map(_ukb, range(4)), _ukb(3)).write.parquet(str(tmp_path / "stats"))
    stats = spark.read.schema(UKB_STATS_SCHEMA).parquet(str(tmp_path / "stats"))
    # 0 has an rsID, 1 has one and two lines without, 2 has one line without, 3 has no line and comes twice.
    mapping = _rows(spark, UKB_MAPPING_SCHEMA, {"ID": "0", "rsid": "rs0"}, {"ID": "1", "rsid": "rs1"}, {"ID": "1"}, {"ID": "1"}, {"ID": "2"})
    rejects = rejected_rows(_rows(spark, DECODE_STATS_SCHEMA), _rows(spark, FINNGEN_STATS_SCHEMA), stats, mapping)
    assert {(r.reason, r.n_rows) for r in reject_counts(rejects).collect()} == {("rsid_missing", 3), ("unmapped", 2)}
    assert rejects._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_providers_keep_their_events_in_folders_of_their_own(spark, tmp_path):
    base = str(tmp_path)
    for provider in ("decode", "ukb"):
        objects = spark.createDataFrame([("d", 1)], "dataset string, chr int")
        run, targets = start_writing(objects, provider, base)
        finish_writing(targets, run, provider, base)
    assert {len(glob.glob(f"{base}/_ledger/{provider}/*.parquet")) for provider in ("decode", "ukb")} == {2}
    assert not glob.glob(f"{base}/_ledger/*.parquet")
    # A lake's older events lie in the ledger's own folder and still count.
    read_ledger(spark, base).where("provider = 'ukb'").replace("ukb", "finngen", "provider").coalesce(1).write.parquet(f"{base}/old")
    for file in glob.glob(f"{base}/old/*.parquet"):
        (tmp_path / "_ledger" / "part-old.parquet").write_bytes(open(file, "rb").read())
    assert sorted(r.provider for r in finished_datasets(read_ledger(spark, base)).collect()) == ["decode", "finngen", "ukb"]
