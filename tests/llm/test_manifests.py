"""Merkle manifests against trees built level by level in plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from locuslake.llm import manifests

COLUMNS = ["doc_id", "source", "text"]


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The last node of a tree, and for each node the other nodes of its runs from the bottom up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + manifests.WIDTH, len(nodes))) for i in range(0, len(nodes), manifests.WIDTH)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [digest(nodes[i] for i in run) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("size", [150, 2 * manifests.CHUNK])
def test_manifest_matches_plain_trees(spark, size):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "é", None]), rng.choice([None, "", "Text é", "x" * 2000])) for i in range(size)]
    rows += [(7, "alone", "one leaf"), (None, "a", "no key"), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, source string, text string, proof string")
    found = manifests.merkle_manifest(table.repartition(5), COLUMNS)
    found = found.withColumn("folded", manifests.fold_proof(F.col("leaf"), F.col("proof")))
    found = found.withColumn("wrong", manifests.fold_proof(F.sha2(F.lit("changed"), 256), F.col("proof")))

    def leaf(row):
        return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subtrees = [tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, upper = tree([subroot for subroot, _ in subtrees])
    expected = sorted((leaf, subroot, root, digest(proof + above))
                      for name, (subroot, proofs), above in zip(names, subtrees, upper)
                      for (*_, leaf), proof in zip(sorted(groups[name]), proofs))
    result = found.withColumn("digest", manifests.proof_digest(F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.digest) for r in result) == expected
    assert all(r.folded == root != r.wrong for r in result)


def test_no_rows_have_an_empty_manifest(spark):
    assert manifests.merkle_manifest(spark.createDataFrame([], "doc_id bigint, source string, text string"), COLUMNS).count() == 0
