"""Merkle manifests: one digest that vouches for a whole data set, with a proof for every row.

Each row is a leaf. The leaves of a group, in order of their keys, form a tree: every ``WIDTH``
consecutive nodes become one, until one is left. The groups' last nodes form a tree in the same way, and
its last node is the root. A row's proof lists the other nodes of its run on each level; whoever has a
row, its proof and the root can tell whether the row is unchanged.

The trees are processed forward in time. A node's label is its tree, level and place, and labels rise from
the leaves to the root. Digests are messages to the node above, and Spark's sorted shuffle is the external
priority queue that hands them over in the order of labels, so no tree has to fit into memory. A task
takes ``CHUNK`` consecutive nodes, three levels, at a time. A second sweep in reversed order hands each
chunk the upper part of its proofs, which its nodes have in common, and ends at the leaves.

Null keys and groups come first. Rows with equal keys are ordered by their digests; equal rows are
interchangeable. An empty table gives an empty manifest. Texts of any length count whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.llm.storage import written

WIDTH = 16
LEVELS = 3
CHUNK = WIDTH**LEVELS
PROOF = "array<struct<before: string, after: string>>"
PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of a row: for each value its length in bytes, a colon and its text, or - for null."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``tree``, a number that rises with the group, ``place`` in the group and ``size`` of the group.

    The rows are stored in order with numbers that rise through all tasks, so that one group may be spread
    over many tasks; only the first number and the count of each piece are compared afterwards.
    """
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    stored = written(in_order.select(F.monotonically_increasing_id().alias("number"), "*"), "ordered-rows")
    part = F.shiftright("number", 33).alias("part")
    pieces = stored.groupBy(part, F.col(group).alias("_group")).agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("_group")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = written(pieces.select("part", "_group", "first", F.coalesce(before, F.lit(0)).alias("before"),
                                   F.min("first").over(whole).alias("tree"), F.sum("rows").over(whole).alias("size")), "ordered-pieces")
    joined = stored.withColumn("part", part).join(pieces, [stored[group].eqNullSafe(pieces["_group"]), part == pieces["part"]])
    return joined.select("tree", (F.col("number") - F.col("first") + F.col("before")).alias("place"), "size",
                         *[F.col(f"`{c}`") for c in rows.columns])


def _digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a chunk level by level: three levels, or as many as a smaller tree has."""
    levels = [digests]
    while len(levels) <= LEVELS and (size > CHUNK or len(levels[-1]) > 1):
        last = levels[-1]
        levels.append([_digest(last[i:i + WIDTH]) for i in range(0, len(last), WIDTH)])
    return levels


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each chunk, which follow each other but may be spread over batches."""
    held, current = [], None
    for batch in batches:
        keys = list(zip(batch["tree"].to_pylist(), batch["chunk"].to_pylist()))
        start = 0
        for i, key in enumerate(keys + [None]):
            if key is None or key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                    start = i
                if key is None:
                    break
                if held:
                    yield pa.Table.from_batches(held)
                held, current = [], key
    if held:
        yield pa.Table.from_batches(held)


def _delivered(messages: DataFrame) -> DataFrame:
    """Messages (tree, chunk, place, ...) for the tasks: whole chunks in the order of their labels."""
    return messages.repartition("tree", "chunk").sortWithinPartitions("tree", "chunk", F.col("place").asc_nulls_first())


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, size, digest) of each round: the leaves first, every tree's last node in the end."""

    def rise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            size = rows["size"][0].as_py()
            yield pa.RecordBatch.from_pydict({
                "tree": [rows["tree"][0].as_py()], "place": [rows["chunk"][0].as_py()], "size": [-(-size // CHUNK)],
                "digest": _levels(rows["digest"].to_pylist(), size)[-1]})

    rounds = [leaves]
    while not (open_ := rounds[-1].where("size > 1")).isEmpty():
        messages = _delivered(open_.select("tree", F.floor(F.col("place") / CHUNK).alias("chunk"), "place", "size", "digest"))
        rounds.append(written(messages.mapInArrow(rise, "tree bigint, place bigint, size bigint, digest string"), "tree-nodes"))
    return rounds


def last_nodes(rounds: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the node that is left of each tree."""
    return reduce(DataFrame.union, [nodes.where("size = 1").select("tree", "digest") for nodes in rounds])


def descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, place, digest, kept, top, proof) for all leaves, from (tree, top, proof) for the trees."""

    def fall(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            # The first message of a chunk is the proof that its nodes have in common.
            top, shared, nodes = rows["top"][0].as_py(), rows["proof"][0].as_py(), rows.slice(1)
            levels = _levels(nodes["digest"].to_pylist(), nodes["size"][0].as_py())
            proofs = [shared]
            for level in reversed(levels[:-1]):
                runs = [level[i:i + WIDTH] for i in range(0, len(level), WIDTH)]
                proofs = [[{"before": "".join(run[:i]), "after": "".join(run[i + 1:])}, *upper]
                          for run, upper in zip(runs, proofs) for i in range(len(run))]
            yield from pa.table({
                **{name: nodes[name] for name in ("tree", "place", "digest", "kept")},
                "top": pa.array([top] * len(nodes), pa.string()), "proof": pa.array(proofs, PROOF_TYPE)}).to_batches()

    done = None
    for nodes in reversed(rounds):
        if "kept" not in nodes.columns:
            nodes = nodes.withColumn("kept", F.lit(None).cast("string"))
        kept = nodes.schema["kept"].dataType.simpleString()
        single = nodes.where("size = 1").join(tops, "tree").select("tree", "place", "digest", "kept", "top", "proof")
        if done is None:
            done = single
            continue
        messages = nodes.where("size > 1").withColumn("chunk", F.floor(F.col("place") / CHUNK)).unionByName(
            done.select("tree", F.col("place").alias("chunk"), "top", "proof"), allowMissingColumns=True)
        below = _delivered(messages).mapInArrow(
            fall, f"tree bigint, place bigint, digest string, kept {kept}, top string, proof {PROOF}")
        done = single.union(below)
    return done


def merkle_manifest(documents: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: key, group and the columns to ``keep``, then ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``columns`` are the values that the leaf vouches for.
    """
    named = list(dict.fromkeys([key, group, *keep]))
    leaves = written(documents.select(
        F.col(group).alias("group"), F.col(key).alias("key"), row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in named]).alias("kept")), "leaves")
    trees = climb(placed(leaves, "group", ["key", "digest"]))
    subroots = last_nodes(trees).select(F.lit(0).alias("group"), F.col("tree").alias("kept"), "digest")
    forest = climb(placed(subroots, "group", ["kept"]))
    root = last_nodes(forest)
    above = descend(forest, root.select("tree", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof")))
    proved = descend(trees, above.select(F.col("kept").alias("tree"), F.col("digest").alias("top"), "proof"))
    value = root.first()
    return proved.select(*[F.col("kept")[c].alias(c) for c in named], F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
                         F.lit(value and value["digest"]).cast("string").alias("root"), "proof")
