"""Physical plans: no Python in harmonisation, filters reach the scans, chromosome reads prune folders."""

from __future__ import annotations

import contextlib
import io
import tempfile

from pyspark.sql import functions as F

from locuslake.plans import harmonised, lake_reports, loads
from locuslake.sources.lake import read_lake, read_lake_files


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_harmonisation_runs_in_the_jvm(spark, sf_small):
    plan = _plan(harmonised.harmonise_all_providers_table(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "StringStartsWith(rsids,rs)" in plan


def test_region_filters_reach_the_scan(spark, sf_small):
    plan = _plan(lake_reports.region_associations_table(spark, sf_small))
    assert "EqualTo(chr,6)" in plan and "LessThanOrEqual(pos,5000000)" in plan


def test_written_lake_prunes_chromosome_folders(spark, sf_small):
    base = tempfile.mkdtemp(prefix="locuslake-test-lake-")
    loads.ingest_decode_run(spark, sf_small, lake_base=base)
    rows = read_lake_files(spark, base)
    df = read_lake(rows).where(F.col("chr") == 6)
    plan = _plan(df)
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert partition_filters and all("= 6)" in line for line in partition_filters)
    assert df.count() == rows.where(F.col("chr") == 6).count() > 0
