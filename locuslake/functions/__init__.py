"""Column expressions shared by the readers, harmonisers and lake bookkeeping."""

from locuslake.functions.chromosome import (
    chromosome_label,
    chromosome_number,
    is_valid_label,
)
from locuslake.functions.naming import (
    finngen_dataset,
    gz_file_name,
    hive_unescape,
    partition_key,
    flat_key,
    ukb_dataset,
)
from locuslake.functions.stats import pval_from_mlogp, starts_with_rs

__all__ = [
    "chromosome_label",
    "chromosome_number",
    "is_valid_label",
    "finngen_dataset",
    "gz_file_name",
    "hive_unescape",
    "partition_key",
    "flat_key",
    "ukb_dataset",
    "pval_from_mlogp",
    "starts_with_rs",
]
