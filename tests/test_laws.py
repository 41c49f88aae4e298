"""Laws of the loads and migrations, and brute-force checks of the iterative analytics."""

from __future__ import annotations

import math
import random
import tempfile
from statistics import NormalDist, median

import pandas as pd
import pytest
from pyspark.sql import functions as F

from locuslake.operators.clumping import distance_clumping
from locuslake.operators.lake_analytics import genomic_inflation
from locuslake.plans import loads as LD
from locuslake.plans.lake_reports import partition_completeness_table
from locuslake.plans.lake_writes import read_partitions, write_partitions
from locuslake.plans.ledger import start_writing
from locuslake.schema import DEFAULT_ROOTS
from locuslake.sources.lake import PARTITION_READ_SCHEMA
from locuslake.sources.tables import Tables


def _lake():
    return tempfile.mkdtemp(prefix="locuslake-test-lake-")


def test_second_ukb_and_finngen_runs_write_nothing(spark, sf_small):
    base = _lake()
    first = LD.ingest_ukb_run(spark, sf_small, lake_base=base)
    assert first.written.count() > 0
    assert LD.ingest_ukb_run(spark, sf_small, lake_base=base).written.count() == 0
    first = LD.ingest_finngen_run(spark, sf_small, lake_base=base)
    assert first.written.count() > 0
    again = LD.ingest_finngen_run(spark, sf_small, lake_base=base)
    assert again.written.count() == 0
    # Datasets without an rsID row write nothing and are tried again on every run.
    assert {r.status for r in again.status.collect()} <= {"skipped", "failed", "empty"}


def test_second_decode_run_writes_nothing(spark, sf_small):
    base = _lake()
    first = LD.ingest_decode_run(spark, sf_small, lake_base=base)
    chromosomes = first.written.groupBy("dataset").agg(F.count_distinct("chr").alias("n")).collect()
    assert any(r.n < 23 for r in chromosomes)
    assert LD.ingest_decode_run(spark, sf_small, lake_base=base).written.count() == 0


def test_no_dataset_is_loaded_twice(spark, sf_small):
    rows = LD.ingest_second_run_table(spark, sf_small).collect()
    assert sum(r.rows_first for r in rows) > 0 == sum(r.rows_second for r in rows)


def test_half_written_partition_is_completed(spark, sf_small):
    base = _lake()
    folder = f"{base}/{DEFAULT_ROOTS['ukb']}"
    first = sorted(map(tuple, LD.ingest_ukb_run(spark, sf_small, lake_base=base).written.collect()), key=repr)
    dataset, chromosome = next((r[0], r[2]) for r in first)
    target = spark.createDataFrame([(dataset, chromosome)], "dataset string, chr int")
    part = read_partitions(spark, folder).join(target, ["dataset", "chr"], "left_semi").select(*PARTITION_READ_SCHEMA.names).limit(1).toPandas()
    # A job that names its target, writes a part of the rows and is stopped.
    start_writing(target, "ukb", base)
    write_partitions(spark.createDataFrame(part, PARTITION_READ_SCHEMA), folder)
    again = LD.ingest_ukb_run(spark, sf_small, lake_base=base).written.collect()
    assert sorted(map(tuple, again), key=repr) == [r for r in first if (r[0], r[2]) == (dataset, chromosome)]
    assert LD.ingest_ukb_run(spark, sf_small, lake_base=base).written.count() == 0


def test_failed_dataset_does_not_change_others(spark, sf_small):
    status = LD.ingest_decode_run(spark, sf_small).status.collect()
    causes = {r.cause for r in status if r.status == "failed"}
    assert "bad_chromosome" in causes
    assert any(r.status == "loaded" for r in status)


def test_partition_completeness_needs_23(spark, sf_small):
    for r in partition_completeness_table(spark, sf_small).collect():
        assert r.complete == all(c in r.present for c in range(1, 24))


def _greedy(cands, window):
    left = sorted(cands, key=lambda c: (-c[2], c[0], c[1], c[3]))
    leads = []
    removed = set()
    for i, (chr_, pos, mlogp, snp) in enumerate(left):
        if i in removed:
            continue
        members = [j for j, c in enumerate(left) if j not in removed and c[0] == chr_ and abs(c[1] - pos) <= window]
        removed.update(members)
        leads.append((chr_, pos, snp, len(members)))
    return sorted(leads)


def test_clumping_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        chr_ = rng.choice([1, 2, 6])
        rows.append(("p", "d", f"rs{rng.randint(1, 50)}", chr_, rng.randint(1, 3_000_000), float(rng.randint(0, 40)) / 2))
    rows += [("p", "d", "rs1", 1, 100, 20.0), ("p", "d", "rs1", 1, 100, 20.0)]  # an exact repeat
    view = spark.createDataFrame(rows, "provider string, dataset string, SNP string, chr int, pos bigint, mlogp double")
    got = sorted((r.chr, r.pos, r.SNP, r.n_members) for r in distance_clumping(view, 7.30103, 200_000).collect())
    cands = [(c, p, m, s) for _, _, s, c, p, m in rows if m >= 7.30103]
    assert got == _greedy(cands, 200_000)


def test_inflation_matches_exact_median(spark):
    rng = random.Random(3)
    rows = [("p", f"d{k}", rng.random() ** 2) for k in range(3) for _ in range(rng.randint(1, 300))]
    rows += [("p", "d0", 0.0), ("p", "d1", 1.0), ("p", "d1", None), ("p", "d2", 1.5)]
    view = spark.createDataFrame(rows, "provider string, dataset string, pval double")
    got = {r.dataset: (r.n_used, r["lambda"]) for r in genomic_inflation(view).collect()}
    nd = NormalDist()
    for ds, group in pd.DataFrame(rows, columns=["provider", "dataset", "pval"]).groupby("dataset"):
        p = [v for v in group["pval"] if v is not None and not math.isnan(v) and 0 <= v <= 1]
        x = [math.inf if v == 0 else 0.0 if v == 1 else nd.inv_cdf(v / 2) ** 2 for v in p]
        n_used, lam = got[ds]
        assert n_used == len(p)
        assert lam == pytest.approx(median(x) / 0.4549364, rel=1e-9)


def test_normal_quantile_matches_stdlib(spark):
    from locuslake.functions.stats import with_chi2_1df_isf, with_normal_quantile
    ps = [1e-300, 1e-20, 1e-8, 0.001, 0.02, 0.075, 0.3, 0.5, 0.7, 0.925, 0.99, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = with_chi2_1df_isf(with_normal_quantile(df, "p", "z"), "p", "x").collect()
    nd = NormalDist()
    for r in got:
        assert r.z == pytest.approx(nd.inv_cdf(r.p), rel=1e-13, abs=1e-15)
        assert r.x == pytest.approx(nd.inv_cdf(r.p / 2) ** 2, rel=1e-12)
    edge = with_chi2_1df_isf(spark.createDataFrame([(0.0,), (1.0,)], "p double"), "p", "x").collect()
    assert [e.x for e in edge] == [math.inf, 0.0]


def test_approx_distinct_within_five_percent(spark, sf_mid):
    from locuslake.plans import harmonised

    approx = {r.provider: r for r in harmonised.approx_distinct_variants_table(spark, sf_mid).collect()}
    rows = harmonised.harmonise_all_providers_table(spark, sf_mid)
    exact = {r.provider: (r.n, r.s) for r in rows.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("SNP").alias("s")).collect()}
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("SNP").alias("s")).first()
    exact["all"] = (total.n, total.s)
    assert set(approx) == set(exact)
    for provider, (n, s) in exact.items():
        assert approx[provider].n_rows == n
        assert abs(approx[provider].approx_snps - s) <= 0.05 * s
