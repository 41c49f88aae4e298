"""Near copies found by SetSketch registers, estimated by likelihood and confirmed on the full sets.

A text's set holds its distinct runs of ``width`` words, or its whole word sequence if it is shorter. Each
of the 192 registers of its sketch takes an exponentially distributed number from every shingle, keeps the
smallest and stores only its magnitude, in steps of 0.1 %. The sketch of a union is the maximum of
the sketches, and a register agrees in two sets about as often as their Jaccard similarity says.

Six registers make a band. Sets that agree in a band share a bucket; at a similarity of 0.8 two sets
miss each other in all 32 bands once in 17,000 times. In each bucket all sets are first compared with one typical set,
the one that shares most buckets with others. What links to it is in one component and needs no further
comparison. Only where a bucket still holds several components are the others compared with each other
and with the large component, in tiles of bounded size. In a tile, the numbers of registers where one
set is above, equal to or below the other give the likelihood of each similarity, the sizes being known;
pairs for which the wanted similarity is out of the question are passed over, all others are confirmed on
their shingles.

Null and empty texts, and texts without words, have no shingles and no links. Texts with equal sets, among
them repeated rows, are compared once. A component is named by the smallest key in it; null keys are named
only if there is no other. An empty table gives an empty result. Texts count whole, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.components import connected_components
from locuslake.llm.near_duplicates import shingle_hashes
from locuslake.llm.storage import written

BANDS, BAND = 32, 6
REGISTERS = BANDS * BAND
BASE = 1.001
LIMIT = 65_534
MULTIPLIERS = np.random.default_rng(13).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
# Lowest rate of the exponential numbers, so that registers of single shingles stay above 0.
RATE = 20.0
TILE_WEIGHT = 400_000
SET_WEIGHT = 200
# A similarity is out of the question if it is e^16 times less likely than another one.
DOUBT = 16.0


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes: 1 - log(smallest exponential number), rounded down."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 512):
        mixed = shingles[start:start + 512, None] * MULTIPLIERS
        np.minimum(lowest, (mixed ^ (mixed >> np.uint64(32))).min(axis=0), out=lowest)
    uniform = (lowest.astype(float) + 0.5) / 2.0**64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT + 1).astype(np.uint16)


def log_likelihood(above: np.ndarray, equal: np.ndarray, below: np.ndarray, share: np.ndarray, jaccard: np.ndarray) -> np.ndarray:
    """Log-likelihood of a similarity, from the registers where the first set is above, equal and below.

    ``share`` is the first set's part of the summed sizes.
    """
    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    first, second = chance(share - (1 - share) * jaccard), chance(1 - share - share * jaccard)
    return above * np.log(first) + below * np.log(second) + equal * np.log(np.maximum(1 - first - second, 1e-9))


def likely(left: np.ndarray, right: np.ndarray, left_size: int, right_sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the sketches in the rows of ``right`` may belong to sets of the wanted similarity."""
    above, equal = (left > right).sum(axis=1)[:, None], (left == right).sum(axis=1)[:, None]
    share = (left_size / (left_size + right_sizes))[:, None]
    possible = np.minimum(share / (1 - share), (1 - share) / share)
    tried = log_likelihood(above, equal, REGISTERS - above - equal, share, possible * np.linspace(0, 1, 33))
    wanted = log_likelihood(above, equal, REGISTERS - above - equal, share, np.minimum(similarity, possible))[:, 0]
    best = tried.argmax(axis=1)
    return (possible[:, 0] * best / 32 >= similarity) | (tried.max(axis=1) - wanted <= DOUBT)


def measure(documents: DataFrame, width: int) -> DataFrame:
    """(doc, size, node, registers): size, digest and sketch of each text's set, from (doc, text)."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text.as_py() or "", width) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())], ["doc", "size", "node", "registers"])

    return documents.mapInArrow(measured, "doc bigint, size bigint, node binary, registers binary")


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """(doc, node, shingles) of each text that has words."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [shingle_hashes(text.as_py() or "", width).tobytes() for text in batch["text"]]
            rows = pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array([xxhash.xxh3_128_digest(d) for d in data], pa.binary()), pa.array(data, pa.binary())],
                ["doc", "node", "shingles"])
            yield rows.filter(pa.array([len(d) > 0 for d in data], pa.bool_()))

    return documents.mapInArrow(listed, "doc bigint, node binary, shingles binary")


def buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, band, node, weight, score, members) for each bucket that several nodes share.

    ``score`` counts how often a node meets others; the highest one in a bucket is the typical set.
    """
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.struct(
        band.alias("band"), F.xxhash64(band, F.substring("registers", band * 2 * BAND + 1, F.lit(2 * BAND))).alias("bucket")))
    rows = nodes.select("node", (F.col("size") + SET_WEIGHT).alias("weight"), F.explode(bands).alias("b")).select("b.*", "node", "weight")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    rows = written(rows.join(shared, "bucket"), "shared-buckets")
    return rows.join(rows.groupBy("node").agg(F.sum("members").alias("score")), "node")


def confirmed(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the nodes that meet in a tile, from (tile, band, side, component, node).

    Side 0 is compared with side 1, and side 2 with itself. Nodes of one component are not compared. With a
    band, a pair counts only where it meets first; without one each pair must come once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tiles(batches):
            yield _links(rows, percent)

    rows = tiles.join(sets, "node").select("tile", "band", "side", "component", "node", "size", "registers", "shingles")
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a binary, b binary")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, which follow each other but may be spread over batches."""
    held, current = [], None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1])), len(tiles)) if len(tiles) else [0]
        for start, end in zip(starts, starts[1:]):
            if tiles[start] != current and held:
                yield pa.Table.from_batches(held)
                held = []
            current = tiles[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _links(rows: pa.Table, percent: int) -> pa.RecordBatch:
    nodes, components = rows["node"].to_pylist(), np.unique(rows["component"].to_pylist(), return_inverse=True)[1]
    side, band, sizes = rows["side"].to_numpy(), rows["band"][0].as_py(), rows["size"].to_numpy()
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    sets = [np.frombuffer(data, np.uint64) for data in rows["shingles"].to_pylist()]
    found = []
    for i in np.flatnonzero(side != 1):
        others = np.flatnonzero(side == 1) if side[i] == 0 else np.arange(i + 1, len(nodes))[side[i + 1:] == 2]
        near = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        others = others[near & (components[others] != components[i])]
        if band is not None and len(others):
            same = (registers[others] == registers[i]).reshape(-1, BANDS, BAND).all(axis=2)
            others = others[same.argmax(axis=1) == band]
        if len(others):
            others = others[likely(registers[i], registers[others], sizes[i], sizes[others], percent / 100)]
        if len(others):
            joined = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
            common = np.add.reduceat((sets[i][at] == joined).astype(int), np.cumsum(sizes[others]) - sizes[others])
            found += [(nodes[i], nodes[j]) for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]]
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)], ["a", "b"])


def _piece(node: str, weight: Column) -> Column:
    """The part of a group that a node is in, so that a part weighs about as much as a tile may."""
    return F.pmod(F.xxhash64(node, F.lit(1)), F.ceil(weight / TILE_WEIGHT).cast("bigint"))


def star_tiles(shared: DataFrame) -> DataFrame:
    """Each node with the typical node of each of its buckets; a popular one is copied to several tiles."""
    typical = shared.groupBy("bucket").agg(F.max(F.struct("score", "node")).alias("t")).select("bucket", F.col("t.node").alias("typical"))
    pairs = written(shared.join(typical, "bucket").where("node <> typical").select("typical", "node", "weight").distinct(), "star-pairs")
    totals = pairs.groupBy("typical").agg(F.sum("weight").alias("total"))
    members = pairs.join(totals, "typical").select("typical", _piece("node", F.col("total")).alias("piece"), F.lit(1).alias("side"), "node")
    centres = totals.select("typical", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("total") / TILE_WEIGHT).cast("bigint") - 1)).alias("piece"),
                            F.lit(0).alias("side"), F.col("typical").alias("node"))
    return members.union(centres).select(F.xxhash64("typical", "piece").alias("tile"), F.lit(None).cast("int").alias("band"),
                                         "side", F.col("node").alias("component"), "node")


def rest_tiles(shared: DataFrame, known: DataFrame) -> DataFrame:
    """The nodes of buckets with several components. The typical node's component and the rest are cut
    into pieces; pieces of the rest meet all others, those of the large component meet only the rest."""
    rows = shared.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = written(rows.select("bucket", "band", "node", "weight", "score", "component"), "bucket-components")
    main = rows.groupBy("bucket").agg(F.max(F.struct("score", "node", "component"))["component"].alias("main"))
    inside = F.col("component") == F.col("main")
    totals = (rows.join(main, "bucket").groupBy("bucket", "main")
              .agg(F.sum(F.when(inside, F.col("weight")).otherwise(0)).alias("large"),
                   F.sum(F.when(inside, 0).otherwise(F.col("weight"))).alias("rest")).where("rest > 0"))

    def pieces(weight: str) -> Column:
        return F.ceil(F.col(weight) / TILE_WEIGHT).cast("bigint")

    # Pieces of the rest have the numbers 0 to r - 1, those of the large component follow.
    own = F.when(inside, pieces("rest") + _piece("node", F.col("large"))).otherwise(_piece("node", F.col("rest")))
    last = F.when(inside, pieces("rest")).otherwise(pieces("rest") + pieces("large")) - 1
    met = rows.join(totals, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    return met.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
                      "band", side.alias("side"), "component", "node")


def link_copies(documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, ``n_shingles``, ``component_id``, and ``kept``, which is true for the smallest key
    of each component."""
    texts = documents.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    measured = written(measure(texts, width), "sketches")
    order = F.struct(F.col("doc").isNull().alias("unnamed"), "doc")
    nodes = written(measured.where("node IS NOT NULL").groupBy("node").agg(
        F.min(order)["doc"].alias("doc"), F.first("size").alias("size"), F.first("registers").alias("registers")), "nodes")
    shared = written(buckets(nodes), "buckets")
    needed = nodes.join(shared.select("node").distinct(), "node", "left_semi")
    owners = needed.select(F.col("doc").alias("_doc"), F.col("node").alias("_node"), "size", "registers")
    listed = shingle_sets(texts, width)
    sets = written(listed.join(owners, (listed["node"] == owners["_node"]) & listed["doc"].eqNullSafe(owners["_doc"]))
                   .select("node", "size", "registers", "shingles"), "candidate-sets")
    first = connected_components(written(confirmed(star_tiles(shared), sets, percent), "star-links"))
    first = written(first, "star-components")
    links = written(confirmed(rest_tiles(shared, first), sets, percent), "other-links")

    def component(node: str) -> DataFrame:
        return first.select(F.col("node").alias(node), F.col("component").alias(f"{node}_component"))

    between = (links.join(component("a"), "a", "left").join(component("b"), "b", "left")
               .select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b")))
    second = connected_components(between).select(F.col("node").alias("_first"), F.col("component").alias("_second"))
    groups = (nodes.select("node", "doc").join(first, "node", "left").withColumn("_first", F.coalesce("component", "node"))
              .join(second, "_first", "left").select("node", "doc", F.coalesce("_second", "_first").alias("component")))
    names = groups.groupBy("component").agg(F.min(order)["doc"].alias("name"))
    named = groups.join(names, "component").select("node", "name")
    own = F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("name"))
    return measured.select("doc", "size", "node").join(named, "node", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), own.alias("component_id"), F.col("doc").eqNullSafe(own).alias("kept"))
