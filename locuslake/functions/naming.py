"""Dataset names and lake object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gz_file_name(url: Column) -> Column:
    """The URL's last path segment when the whole URL ends in ``.gz``, else null.

    ``.../trait_1.gz`` gives ``trait_1.gz``; ``.gz.tbi`` index files and URLs with a query
    string give null.
    """
    return F.regexp_substr(url, F.lit(r"[^/]+\.gz$"))


def finngen_dataset(file_or_url: Column) -> Column:
    """FinnGen dataset: the last path segment with every ``.gz`` removed."""
    return F.regexp_replace(F.substring_index(file_or_url, "/", -1), r"\.gz", "")


def ukb_dataset(archive_name: Column) -> Column:
    """UKB dataset: the archive name with every ``.tar`` removed, lower-cased."""
    return F.lower(F.regexp_replace(archive_name, r"\.tar", ""))


def partition_key(root: str, chr_col: Column, dataset: Column) -> Column:
    """Logical key of a chromosome partition: ``<root>/chr<N>/<dataset>.parquet``."""
    return F.concat(F.lit(f"{root}/chr"), chr_col.cast("string"), F.lit("/"), dataset,
                    F.lit(".parquet"))


def flat_key(root: str, dataset: Column) -> Column:
    """Logical key of a flat dataset object: ``<root>/<dataset>.parquet``."""
    return F.concat(F.lit(f"{root}/"), dataset, F.lit(".parquet"))


def hive_unescape(value: Column) -> Column:
    """Undo Spark's ``%XX`` escaping of a partition value taken from a folder name.

    ``+`` is protected first because URL decoding would turn it into a blank.
    """
    return F.url_decode(F.regexp_replace(value, r"\+", "%2B"))
