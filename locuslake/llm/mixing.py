"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix has as many words as the corpus. Each source's target is its share by weight, at most
``max_repeats`` times its own size; what it cannot supply goes to the others. Targets become whole
blocks of equally many words: the blocks go one after another to the source with the highest quotient
target / (2 * blocks so far + 1). The same rule divides a source's blocks over its shards, which hold
about ``shard_words`` words each, so that no task orders a whole source. Within a shard, documents
stand in the order of a seeded hash and the quota takes its blocks from the start of that order, in
whole rounds first when it exceeds the shard.

A null or empty text has size 0 and is never taken. Documents without a source form a source of their
own, last in order. Rows that share a key are mixed one by one; equal rows are interchangeable. An
empty table gives an empty mix. The result depends on the rows and the seed only, not on how they are
partitioned.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_WORDS = 5_000_000
MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague seats for each vote count; earlier entries win ties.

    Rounding the exact shares gives a state that the sequence of highest quotients passes close to;
    the few missing seats are then added, or the excess removed, quotient by quotient.
    """
    votes = np.asarray(votes, float)
    total = votes.sum()
    if not seats or not total:
        return np.zeros(len(votes), np.int64)
    won = np.floor(votes * (seats / total) + 0.5).astype(np.int64)
    missing = seats - int(won.sum())
    if missing > 0:
        heap = [(-votes[i] / (2 * won[i] + 1), i) for i in np.flatnonzero(votes)]
        heapq.heapify(heap)
        for _ in range(missing):
            i = heap[0][1]
            won[i] += 1
            heapq.heapreplace(heap, (-votes[i] / (2 * won[i] + 1), i))
    elif missing < 0:
        heap = [(votes[i] / (2 * won[i] - 1), -i) for i in np.flatnonzero(won)]
        heapq.heapify(heap)
        for _ in range(-missing):
            i = -heapq.heappop(heap)[1]
            won[i] -= 1
            if won[i]:
                heapq.heappush(heap, (votes[i] / (2 * won[i] - 1), -i))
    return won


def share_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Shares of the total size by weight, none above ``max_repeats`` times its size."""
    limits = sizes * float(max_repeats)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = float(sizes.sum())
    while open_.any():
        shares = np.where(open_, weights * left / weights[open_].sum(), 0.0)
        full = open_ & (shares > limits)
        if not full.any():
            return np.where(open_, shares, targets)
        targets[full] = limits[full]
        left -= float(limits[full].sum())
        open_ &= ~full
    return targets


def source_quotas(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float, block_words: int,
                  shard_words: int) -> DataFrame:
    """Place in the order of sources, target, blocks and shards of each source (one row per source)."""

    def allot(rows: pd.DataFrame) -> pd.DataFrame:
        names = [None if pd.isna(name) else name for name in rows["source"]]
        rows = rows.iloc[sorted(range(len(rows)), key=lambda i: (names[i] is None, names[i] or ""))]
        size = rows["source_size"].to_numpy(float)
        target = share_targets(size, np.resize(np.asarray(weights, float), len(rows)), max_repeats)
        return rows.assign(
            place=np.arange(len(rows)), target=target, blocks=apportion(target, round(target.sum() / block_words)),
            shards=np.maximum(1, np.ceil(size / shard_words)).astype(np.int64))

    return sizes.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(
        lambda rows: allot(rows.drop(columns="all")), "source string, source_size bigint, place bigint, target double, blocks bigint, shards bigint")


def shard_quotas(cells: DataFrame) -> DataFrame:
    """Blocks of each shard, by the words it holds of its source (one row per shard)."""

    def allot(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        return rows.assign(quota=apportion(rows["shard_size"].to_numpy(), int(rows["blocks"].iloc[0])))

    return cells.groupBy("place").applyInPandas(
        allot, "place bigint, blocks bigint, shard bigint, shard_size bigint, quota bigint").drop("blocks")


def _mix(rows: DataFrame, seed: int, weights: tuple[float, ...], max_repeats: int, block_words: int,
         shard_words: int) -> DataFrame:
    """Adds source_size, target and taken to rows of (row, key, source, size)."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(source_quotas(sizes, weights, max_repeats, block_words, shard_words), "mix-sources")
    mixed_key = F.xxhash64(F.lit(seed), "key", "size")
    placed = (rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "key"), "shards")))
    cells = placed.groupBy("place", "blocks", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = written(shard_quotas(cells), "mix-shards")
    before = Window.partitionBy("place", "shard").orderBy(mixed_key, "key", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    rounds = F.coalesce(F.floor(F.try_divide(words, F.col("shard_size"))), F.lit(0))
    rest = words - rounds * F.col("shard_size") - F.coalesce(F.col("_before"), F.lit(0))
    return (placed.withColumn("_before", F.sum("size").over(before))
            .join(quotas, ["place", "shard"])
            .withColumn("taken", (rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("bigint")))


def _sized(documents: DataFrame, row: list[str], key: str, source: str, text: str) -> DataFrame:
    return documents.select(
        F.struct(*[F.col(f"`{name}`") for name in row]).alias("row"), F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def mixing_report(documents: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                  shard_words: int = SHARD_WORDS, key: str = "doc_id", source: str = "source",
                  text: str = "text") -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    mixed = _mix(_sized(documents, [key], key, source, text), seed, weights, max_repeats, block_words, shard_words)
    return mixed.select(F.col("key").alias(key), "size", "source_size", "target", "taken")


def _cuts(rows: DataFrame, sources: DataFrame, max_repeats: int, block_words: int) -> DataFrame:
    """For each shard, how often the mix takes all its documents, and the last place in the seeded order
    up to which it takes them once more.

    The document at the border is taken whole if that comes nearer to the quota, else not at all.
    """
    placed = _sharded(rows, sources)
    cells = placed.groupBy("place", "blocks", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = written(shard_quotas(cells), "mix-shards")
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    rounds = F.coalesce(F.floor(F.try_divide(words, F.col("shard_size"))), F.lit(0))
    until = Window.partitionBy("place", "shard").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = placed.withColumn("reached", F.sum("size").over(until)).join(quotas, ["place", "shard"])
    rest = words - rounds * F.col("shard_size")
    taken = F.col("reached") - F.col("size") / 2 <= rest
    return reached.groupBy("place", "shard").agg(F.max(rounds).alias("rounds"), F.max(F.when(taken & (rest > 0), F.col("order"))).alias("cut"))


def _sharded(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows of (source, order, ...) with the place of their source and their shard in it."""
    joined = rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("shard", F.pmod(F.xxhash64("order"), F.col("shards")))


def mix_documents(documents: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                  shard_words: int = SHARD_WORDS, key: str = "doc_id", source: str = "source",
                  text: str = "text") -> DataFrame:
    """The mix itself: one row for each time a document is taken, with all its columns and its whole text,
    and a column ``copy`` (1, 2, ...).

    Only hashes and sizes are ordered. Each shard's border goes into a small table, and every document
    compares its own hash with it, so no text is moved.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
    order = F.xxhash64(F.lit(seed), key, text)
    rows = written(documents.select(F.col(source).cast("string").alias("source"), order.alias("order"), size.alias("size")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(source_quotas(sizes, weights, max_repeats, block_words, shard_words), "mix-sources")
    cuts = written(_cuts(rows.where("size > 0"), sources, max_repeats, block_words), "mix-cuts")
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                              F.col(source).cast("string").alias("source"), order.alias("order"))
    copies = F.col("rounds") + (F.col("order") <= F.coalesce("cut", F.lit(-(1 << 63)))).cast("int")
    taken = (_sharded(packed, sources).join(cuts, ["place", "shard"]).where(F.regexp_like(F.col("row")[text], F.lit(r"[^\x20\x09-\x0D]")))
             .withColumn("copies", copies).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    return taken.select(*[F.col("row")[name].alias(name) for name in documents.columns], *[c for c in ("copy",) if c not in documents.columns])
