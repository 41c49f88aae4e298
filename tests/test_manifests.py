"""Manifests bound by header, name clashes in a backfill, and empty quarantines; all rows are made up."""

from __future__ import annotations

import pytest
from locuslake.sources import worklists as W


def test_manifest_columns_are_bound_by_name(spark, tmp_path):
    (tmp_path / "d.csv").write_text("filename,note,urls\nA1,x,https://h.example/a.gz\n")
    row = W.read_decode_manifest(spark, str(tmp_path / "d.csv")).first()
    assert (row.filename, row.urls) == ("A1", "https://h.example/a.gz") and row.line_no is not None
    (tmp_path / "f.tsv").write_text("path_https\tphenocode\tnum_cases\nhttps://h.example/finngen_R10_X.gz\tX\t12\n")
    manifest = W.read_finngen_manifest(spark, str(tmp_path / "f.tsv"))
    assert (manifest.first().num_cases, manifest.first().category) == (12, None)
    assert W.finngen_work_list(manifest).count() == 1
    (tmp_path / "bad.csv").write_text("name,urls\nA1,u\n")
    with pytest.raises(ValueError, match="filename"):
        W.read_decode_manifest(spark, str(tmp_path / "bad.csv"))
