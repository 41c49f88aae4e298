"""Release changes and trait correlations against SQL, and on rows made up for the tests."""

from __future__ import annotations

import pytest

from locuslake.operators.comparisons import release_changes, trait_correlations
from locuslake.plans import comparisons as P
from oracle import assert_same

ROWS = ("provider string, dataset string, SNP string, chr int, pos bigint, effect_allele string, other_allele string, "
        "beta double, se double, mlogp double")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_release_changes_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert assert_same(P.release_changes_table(spark, tables), tables, P.RELEASE_CHANGES_SQL) > 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_trait_correlations_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert assert_same(P.trait_correlations_table(spark, tables), tables, P.TRAIT_CORRELATIONS_SQL, digits=7) > 0


def test_swapped_alleles_and_repeated_rows_are_no_change(spark):
    old = [("p", "d", "rs1", 1, 10, "A", "G", 0.5, 0.1, 3.0), ("p", "d", "rs2", 1, 20, "C", None, 0.0, 0.1, None),
           ("p", "d", "rs3", 1, 30, "A", "T", 0.2, 0.1, 2.0), ("p", "d", "rs4", 1, 40, "A", "T", 0.2, 0.1, 2.0),
           ("p", "gone", "rs1", 1, 10, "A", "G", 0.5, 0.1, 3.0)]
    new = [("p", "d", "rs1", 1, 10, "G", "A", -0.5, 0.1, 3.0), ("p", "d", "rs1", 1, 10, "A", "G", 0.5, 0.1, 3.0),
           ("p", "d", "rs2", 1, 20, None, "C", 0.0, 0.1, None),
           ("p", "d", "rs3", 1, 30, "T", "A", 0.2, 0.1, 2.5), ("p", "d", None, None, None, None, None, None, None, None)]
    got = release_changes(spark.createDataFrame(old, ROWS), spark.createDataFrame(new, ROWS)).collect()
    assert {(r.SNP, r.allele_1, r.change, r.old_mlogp, r.new_mlogp) for r in got} == {
        ("rs3", "A", "changed", 2.0, 2.5), ("rs4", "A", "dropped", 2.0, None), (None, None, "added", None, None)}
    assert len(got) == 3 and {r.dataset for r in got} == {"d"}


def test_correlation_follows_the_effect_of_one_allele(spark):
    def row(dataset, snp, effect_allele, other_allele, beta, se=1.0):
        return "p", dataset, snp, 1, 1, effect_allele, other_allele, beta, se, None

    view = [row("a", "rs1", "A", "G", 1.0), row("a", "rs2", "A", "G", 2.0), row("a", "rs3", "A", "G", 4.0),
            row("b", "rs1", "G", "A", 1.0), row("b", "rs2", "G", "A", 2.0), row("b", "rs3", "A", "G", -4.0),
            row("b", "rs3", "G", "A", 4.0),  # the same effect again
            row("c", "rs1", "A", "G", 3.0), row("c", "rs2", "A", "G", 3.0),
            row("c", "rs3", "A", "G", 3.0), row("c", "rs3", "A", "G", 5.0),  # ambiguous, so it does not count
            row("d", "rs1", "A", "G", 1.0, 0.0), row("d", "rs2", "A", None, 1.0), row("d", None, "A", "G", 1.0)]
    got = {(r.dataset_a, r.dataset_b): (r.n_shared, r.correlation)
           for r in trait_correlations(spark.createDataFrame(view, ROWS)).collect()}
    assert got == {("a", "b"): (3, pytest.approx(-1.0)), ("a", "c"): (2, None), ("b", "c"): (2, None)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], ROWS)
    assert release_changes(empty, empty).isEmpty() and trait_correlations(empty).isEmpty()
