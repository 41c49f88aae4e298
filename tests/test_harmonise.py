"""Harmonised tables against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from locuslake.plans import harmonised as P
from oracle import assert_same

CASES = [
    (P.harmonise_decode_table, P.HARMONISE_DECODE_SQL),
    (P.harmonise_finngen_table, P.HARMONISE_FINNGEN_SQL),
    (P.harmonise_ukb_table, P.HARMONISE_UKB_SQL),
    (P.harmonise_all_providers_table, P.HARMONISE_ALL_PROVIDERS_SQL),
    (P.decode_chromosome_check_table, P.DECODE_CHROMOSOME_CHECK_SQL),
    (P.ingest_rejects_table, P.INGEST_REJECTS_SQL),
    (P.distinct_chromosomes_table, P.DISTINCT_CHROMOSOMES_SQL),
    (P.duplicate_row_audit_table, P.DUPLICATE_ROW_AUDIT_SQL),
    (P.position_consistency_table, P.POSITION_CONSISTENCY_SQL),
    (P.lookup_key_duplicates_table, P.LOOKUP_KEY_DUPLICATES_SQL),
    (P.annotation_coverage_table, P.ANNOTATION_COVERAGE_SQL),
    (P.mapping_coverage_table, P.MAPPING_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), tables, sql) >= 0
