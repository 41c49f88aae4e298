"""Greedy distance-based clumping of significant associations into independent lead variants.

Greedy clumping is sequential by nature: the strongest remaining candidate becomes a lead and
removes its neighbours within ``window`` base pairs, then the next strongest remaining one is
taken. The work is split exactly before the sequential part runs:

1. Only candidates (``mlogp >= threshold`` with a chromosome and position) take part.
2. Leads never interact across chromosomes, and on one chromosome two candidates further than
   ``window`` apart can only meet through a chain of candidates each within ``window`` of the
   next. Sorting by position and cutting wherever the gap to the previous candidate exceeds
   ``window`` gives blocks that are independent of each other.
3. Each block is clumped on its own in an Arrow-batched pandas function, a small sort and scan.

So the sequential step only ever sees one block of mutually reachable candidates, not a whole
dataset.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.stats import GENOME_WIDE_MLOGP

CLUMP_SCHEMA = "provider string, dataset string, SNP string, chr int, pos bigint, mlogp double, n_members bigint"


def _clump_block(window: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        # Priority: largest mlogp, then smallest pos, then SNP by code point (chr is fixed here).
        snp_key = block["SNP"].fillna("\U0010ffff")
        order = sorted(range(len(block)), key=lambda i: (-block["mlogp"].iat[i], block["pos"].iat[i], snp_key.iat[i]))
        by_pos = np.argsort(block["pos"].to_numpy(), kind="stable")
        positions = block["pos"].to_numpy()[by_pos]
        removed = np.zeros(len(block), dtype=bool)
        alive = list(range(len(block)))  # indices into by_pos still unremoved, in position order
        leads = []
        for i in order:
            if removed[i]:
                continue
            p = block["pos"].iat[i]
            lo = bisect.bisect_left(positions, p - window)
            hi = bisect.bisect_right(positions, p + window)
            # Remove every remaining candidate in [p - window, p + window].
            a = bisect.bisect_left(alive, lo)
            b = bisect.bisect_left(alive, hi)
            members = alive[a:b]
            for j in members:
                removed[by_pos[j]] = True
            del alive[a:b]
            leads.append((i, len(members)))
        rows = block.iloc[[i for i, _ in leads]][["provider", "dataset", "SNP", "chr", "pos", "mlogp"]].copy()
        rows["n_members"] = [n for _, n in leads]
        return rows

    return run


def distance_clumping(view: DataFrame, threshold: float = GENOME_WIDE_MLOGP, window: int = 500_000) -> DataFrame:
    """One row per lead variant with the number of candidates it absorbed (itself included)."""
    cand = view.where(
        (F.col("mlogp") >= F.lit(threshold)) & F.col("chr").isNotNull() & F.col("pos").isNotNull()
    ).select("provider", "dataset", "SNP", "chr", "pos", "mlogp")
    by_pos = Window.partitionBy("provider", "dataset", "chr").orderBy("pos")
    gap = F.col("pos") - F.lag("pos").over(by_pos)
    starts = cand.withColumn("_start", F.when(gap.isNull() | (gap > F.lit(window)), 1).otherwise(0))
    blocks = starts.withColumn(
        "_block", F.sum("_start").over(by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return blocks.groupBy("provider", "dataset", "chr", "_block").applyInPandas(
        lambda pdf: _clump_block(window)(pdf.drop(columns=["_block", "_start"]).reset_index(drop=True)),
        CLUMP_SCHEMA,
    )
