"""Stored lookups: the same harmonised rows, and joins that read the lookup as it lies."""

from __future__ import annotations

import pytest

from locuslake.operators.harmonise import harmonise_decode, harmonise_ukb
from locuslake.schema import DECODE_ANNOTATION_SCHEMA
from locuslake.sources.lookups import open_lookup, store_lookup, table_name
from locuslake.sources.tables import Tables


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are when the lookup is too large to send to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles_by_name(rows) -> int:
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(Name#")


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_loads_join_a_stored_annotation_without_shuffling_it(spark, request, tmp_path, no_broadcast, which):
    t = Tables(spark, request.getfixturevalue(which))
    stored = store_lookup(t.decode_annotation, "Name", str(tmp_path / "annotation"), buckets=8)
    rows = harmonise_decode(t.decode_stats, t.decode_manifest, stored)
    plain = harmonise_decode(t.decode_stats, t.decode_manifest, t.decode_annotation)
    assert shuffles_by_name(plain) == 2 and shuffles_by_name(rows) == 1  # only the raw rows move
    assert same_rows(rows, plain)


def test_mapping_gives_the_same_rows(spark, sf_small, tmp_path, no_broadcast):
    t = Tables(spark, sf_small)
    stored = store_lookup(t.ukb_mapping, "ID", str(tmp_path / "mapping"), buckets=8)
    assert same_rows(harmonise_ukb(t.ukb_stats, stored), harmonise_ukb(t.ukb_stats, t.ukb_mapping))


def test_a_later_session_opens_the_stored_files(spark, sf_small, tmp_path):
    annotation, path = Tables(spark, sf_small).decode_annotation, str(tmp_path / "annotation")
    store_lookup(annotation, "Name", path, buckets=8)
    spark.sql(f"DROP TABLE {table_name(path)}")  # forgets the table, as a new session does, and keeps its files
    assert same_rows(open_lookup(spark, DECODE_ANNOTATION_SCHEMA, "Name", path, buckets=8), annotation)
