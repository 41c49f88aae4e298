"""Chromosome labels such as ``chr7`` or ``chrX`` and their numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chromosome_label(chrom: Column) -> Column:
    """Text after the first ``chr`` (case-sensitive); null when there is no ``chr``.

    ``chr7`` gives ``7``, ``chrX`` gives ``X``, a bare ``7`` gives null and ``chr`` alone gives
    the empty string.
    """
    return F.when(chrom.contains("chr"), F.regexp_extract(chrom, r"(?s)chr(.*)", 1))


def is_valid_label(label: Column) -> Column:
    """True for ``X`` or an optionally signed decimal integer that fits 32 bits.

    Null for a null label: a missing label is unplaced, not invalid.
    """
    integer = label.rlike(r"^[+-]?[0-9]+$") & label.try_cast("int").isNotNull()
    return F.when(label.isNotNull(), (label == "X") | integer)


def chromosome_number(label: Column) -> Column:
    """Integer chromosome from a valid label, X read as 23; null otherwise.

    The X branch is the string ``"23"`` so that the expression stays a string until the one
    cast; a numeric literal would widen the other branch.
    """
    return F.when(label == "X", F.lit("23")).otherwise(label).try_cast("int")
