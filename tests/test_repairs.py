"""Repair of allele frequencies against SQL, and on rows made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from locuslake.plans import repairs
from locuslake.schema import DECODE_ANNOTATION_SCHEMA, LAKE_ROWS_SCHEMA
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_repaired_lake_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert assert_same(repairs.correct_effect_frequencies_table(spark, tables), tables, repairs.CORRECT_EFFECT_FREQUENCIES_SQL) > 0


def test_only_objects_with_wrong_frequencies_are_written(spark, tmp_path):
    def row(path, pos, effect_allele, other_allele, eaf):
        return path, f"rs{pos}", 1, pos, effect_allele, other_allele, eaf, 0.1, 0.1, 0.5, 0.3, "d"

    def line(pos, effect_allele, other_allele, eaf, chrom="chr1"):
        return f"{chrom}:{pos}", f"rs{pos}", chrom, pos, effect_allele, other_allele, eaf, None

    wrong, right = "lake/decode_soma/chr1/wrong.parquet", "lake/decode_soma/right.parquet"
    rows = [row(wrong, 1, "A", "G", 0.25), row(wrong, 2, "A", "G", 0.25), row(wrong, 2, "A", "G", 0.25), row(wrong, 3, "A", "G", None),
            row(right, 2, "A", "G", 0.25), row(right, 4, "A", "G", 0.25), row(right, 5, "A", "G", 1.5), row(right, 6, "A", "G", 0.25),
            row("lake/decode_soma/notes.txt", 1, "A", "G", 0.25), row("lake/ukb_olink/x.parquet", 1, "A", "G", 0.25)]
    lines = [line(1, "G", "A", 0.25), line(1, "G", "A", 0.25),  # the other allele's, given twice
             line(2, "G", "A", 0.25), line(2, "A", "G", 0.25),  # both alleles'
             line(3, "G", "A", None), line(4, "G", "T", 0.25), line(5, "G", "A", 1.5), line(6, "G", "A", 0.25, "chr1b")]
    got = repairs.correct_effect_frequencies(spark.createDataFrame(rows, LAKE_ROWS_SCHEMA),
                                             spark.createDataFrame(lines, DECODE_ANNOTATION_SCHEMA), str(tmp_path / "new"))
    assert sorted((r.path, r.pos, r.eaf or -1) for r in got.collect()) == [
        (wrong, 1, 0.75), (wrong, 2, 0.25), (wrong, 2, 0.25), (wrong, 3, -1),
        (right, 2, 0.25), (right, 4, 0.25), (right, 5, 1.5), (right, 6, 0.25)]
    assert [p.name.split("%2F")[-1] for p in Path(tmp_path / "new").glob("path=*")] == ["wrong.parquet"]
