"""The manifest's digests against trees built one node at a time."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldmart.llm import merkle_manifest as merkle


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and each node's siblings, from below."""
    proofs: list[list[str]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, covered = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for at in range(len(run)):
                for leaf in below[start + at]:
                    proofs[leaf] += run[:at] + run[at + 1 :]
            parents.append(h("".join(run)))
            covered.append([leaf for part in below[start : start + 3] for leaf in part])
        nodes, below = parents, covered
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    """``(leaf, subroot, root, digest of the proof)`` of every row, with its number of repeats."""
    def leaf(row):
        return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([digest for _, digest in sorted(groups[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    found = []
    for name, top in zip(names, above):
        subroot, proofs = trees[name]
        for (_, digest), proof in zip(sorted(groups[name]), proofs):
            found.append((digest, subroot, root, h("".join(proof + top))))
    return sorted(found)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_tree_built_node_by_node(spark, levels):
    sizes = {None: 2, "": 1, "a": 61, "ä": 28, "b": 9, "c": 10, "z": 3}
    rows = [
        (None if i == 4 else i * 7 % 64, name, "en" if i % 2 else None, i, f"line {i}\nof {name}")
        for name, size in sizes.items()
        for i in range(size)
    ]
    rows += [rows[5], rows[5], (900, "a", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("root", F.lit("of an oak")).withColumn("leaf", F.lit("green"))
    found = merkle.manifest(merkle.document_leaves(docs, F.col("doc_id")), levels)
    got = found.select(
        "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")),
        merkle.folded(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle.folded(F.lit(h("another leaf")), F.col("proof")).alias("other"),
    ).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r.folded == r.root != r.other for r in got)


def test_single_leaf_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    only = merkle.manifest(merkle.document_leaves(docs, F.col("doc_id"))).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert merkle.manifest(merkle.document_leaves(docs.where("false"), F.col("doc_id"))).count() == 0
