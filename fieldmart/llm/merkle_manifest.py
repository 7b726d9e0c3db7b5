"""Merkle manifest of a dataset: one root digest, and for every row a proof that it is in it.

The rows of each group (for example a source) form a tree in key order, and the roots of the
groups form a tree in the order of their names.  A parent is the digest of up to ``FANOUT``
consecutive children; the last run of a level may be shorter, even a single node.

The leaves are cut into aligned partitions of ``FANOUT ** levels``.  A partition hashes its own
subtree.  The partitions then work like a butterfly network: in each round the aligned groups of
``FANOUT`` partitions swap the roots of the subtrees that they have finished, and every partition
hashes the common ancestor itself.  After the last round each partition knows the root and all
siblings on its way there, so nothing has to be handed down the tree again.  A round moves
one digest per partition and partner, never the rows.

A proof is an array of levels from the leaf up; each holds the digests left and right of the
proven node, joined as hex text.  ``folded`` recomputes the root from a leaf and its proof.

Defined cases: a NULL field counts as ``-``; a NULL group is a group of its own and comes first; a
NULL key comes first in its group; rows with equal keys are ordered by digest, so repeated rows are
repeated leaves; an empty table has no leaves and no root.  Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmart.llm.storage import stored

FANOUT = 3
PARTITION_LEVELS = 6

PROOF = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    encoded = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return digest(F.concat(*[F.coalesce(e, F.lit("-")) for e in encoded]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(
        proof, leaf, lambda node, level: digest(F.concat(level["before"], node, level["after"]))
    )


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests of a proof, level by level and left to right."""
    siblings = F.transform(proof, lambda level: F.concat(level["before"], level["after"]))
    return digest(F.array_join(siblings, ""))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``nth``, their number from 0 within ``grp``, and ``total``, the group's size.

    The rows are sorted across all tasks at once, so a group may be of any size.  A row's number is
    its place in its task plus what earlier tasks hold of the same group.
    """
    keys = ["grp", *order]
    placed = stored(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("place", F.monotonically_increasing_id()),
        "ordered-leaves",
    ).withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy("grp", "task").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    group = Window.partitionBy("grp")
    before = group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("grp").alias("run_grp"),
        F.col("task").alias("run_task"),
        (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(group).alias("total"),
    )
    same_run = F.col("grp").eqNullSafe(F.col("run_grp")) & (F.col("task") == F.col("run_task"))
    return placed.join(runs, same_run).select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("nth"), "total"
    )


def subtree_levels(leaves: Column, total: Column, levels: int) -> Column:
    """All levels of a partition's subtree, from its leaves up to its root."""

    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
        return F.transform(
            runs, lambda run: digest(F.array_join(F.slice(nodes, run * FANOUT + 1, FANOUT), ""))
        )

    widths = F.array(*[F.lit(FANOUT**level) for level in range(levels)])
    return F.aggregate(
        widths,
        F.array(leaves),
        lambda built, width: F.when(
            total > width, F.concat(built, F.array(parents(F.element_at(built, -1))))
        ).otherwise(built),
    )


def subtree_proof(built: Column, place: Column, levels: int) -> Column:
    """The siblings of leaf ``place`` on every level of its partition's subtree but the top one."""
    widths = F.lit([FANOUT**level for level in range(levels + 1)])

    def siblings(nodes: Column, level: Column) -> Column:
        node = F.floor(place / F.get(widths, level)).cast("int")
        first = (F.floor(node / FANOUT) * FANOUT).cast("int")
        return F.struct(
            F.array_join(F.slice(nodes, first + 1, node - first), "").alias("before"),
            F.array_join(F.slice(nodes, node + 2, first + FANOUT - 1 - node), "").alias("after"),
        )

    return F.transform(F.slice(built, F.lit(1), F.size(built) - 1), siblings)


def swapped(parts: DataFrame, width: int) -> DataFrame:
    """One round: partitions that share an ancestor over ``width`` partitions swap their roots.

    ``parts`` has ``grp, part, n_parts, root, proof``.  In a full tree each partition hears from the
    one at its own place in every sibling subtree.  The last subtree may be smaller; its partitions
    then serve several places.
    """
    part, n_parts = F.col("part"), F.col("n_parts")
    node = F.floor(part / width)
    last = F.floor((n_parts - 1) / width)
    place = part - node * width

    def size(of: Column) -> Column:
        return F.least(F.lit(width).cast("bigint"), n_parts - of * width)

    def partners(sibling: Column) -> Column:
        places = F.sequence(place, size(sibling) - 1, size(node))
        return (
            F.when(sibling == node, F.array(part))
            .when(place < size(sibling), F.transform(places, lambda p: sibling * width + p))
            .otherwise(F.array().cast("array<bigint>"))
        )

    first = F.floor(node / FANOUT) * FANOUT
    siblings = F.sequence(first, F.least(first + FANOUT - 1, last))
    own = F.col("to") == part
    heard = (
        parts.withColumn("to", F.explode(F.flatten(F.transform(siblings, partners))))
        .select("grp", "to", "n_parts", F.struct(node.alias("node"), "root").alias("sent"),
                F.when(own, F.col("proof")).alias("proof"))
        .groupBy("grp", "to", "n_parts")
        .agg(F.sort_array(F.collect_list("sent")).alias("heard"), F.max("proof").alias("proof"))
    )
    own_node = F.floor(F.col("to") / width)

    def joined(keep) -> Column:
        return F.array_join(F.filter("heard", keep)["root"], "")

    level = F.struct(
        joined(lambda sent: sent["node"] < own_node).alias("before"),
        joined(lambda sent: sent["node"] > own_node).alias("after"),
    )
    grows = F.col("n_parts") > width
    return heard.select(
        "grp",
        F.col("to").alias("part"),
        "n_parts",
        F.when(grows, digest(F.array_join(F.col("heard.root"), "")))
        .otherwise(F.col("heard.root")[0])
        .alias("root"),
        F.when(grows, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"),
    )


def butterfly(parts: DataFrame) -> DataFrame:
    """Roots and proofs of partitions ``grp, part, n_parts, root``, up to the root of each group."""
    widest = parts.agg(F.max("n_parts")).first()[0] or 0
    parts = parts.select("grp", "part", "n_parts", "root", F.array().cast(PROOF).alias("proof"))
    width = 1
    while width < widest:
        parts = swapped(parts, width)
        width *= FANOUT
    return stored(parts, "partition-proofs")


def manifest(leaves: DataFrame, levels: int = PARTITION_LEVELS) -> DataFrame:
    """The trees over ``leaves`` with columns ``grp``, ``key``, ``leaf`` and ``row``.

    ``row`` is whatever the caller wants back with a leaf.  Returns ``row``, ``leaf``, ``subroot``
    (the group's root), ``root`` and ``proof``.
    """
    size = FANOUT**levels
    parts = stored(
        ranked(leaves.select("grp", "key", "leaf", "row"), ["key", "leaf"])
        .groupBy("grp", F.floor(F.col("nth") / size).alias("part"), "total")
        .agg(F.sort_array(F.collect_list(F.struct("nth", "leaf", "row"))).alias("members"))
        .withColumn("levels", subtree_levels(F.col("members.leaf"), F.col("total"), levels)),
        "partition-subtrees",
    )
    below = butterfly(
        parts.select(
            "grp",
            "part",
            F.ceil(F.col("total") / size).alias("n_parts"),
            F.element_at("levels", -1)[0].alias("root"),
        )
    )
    groups = ranked(
        below.where("part = 0").select(F.lit(0).alias("grp"), F.col("grp").alias("name"), "root"),
        ["name"],
    )
    above = butterfly(
        groups.select("grp", F.col("nth").alias("part"), F.col("total").alias("n_parts"), "root")
    )
    tops = groups.select("name", "nth", F.col("root").alias("subroot")).join(
        above.select(F.col("part").alias("nth"), "root", F.col("proof").alias("top_proof")), "nth"
    )
    upper = (
        below.drop("root")
        .join(tops, F.col("grp").eqNullSafe(F.col("name")))
        .select(
            F.col("grp").alias("upper_grp"),
            F.col("part").alias("upper_part"),
            F.concat("proof", "top_proof").alias("upper_proof"),
            "subroot",
            "root",
        )
    )
    same_part = F.col("grp").eqNullSafe(F.col("upper_grp")) & (F.col("part") == F.col("upper_part"))
    proven = parts.join(upper, same_part).select(
        F.posexplode("members").alias("place", "member"),
        "levels",
        "subroot",
        "root",
        "upper_proof",
    )
    return proven.select(
        "member.row",
        "member.leaf",
        "subroot",
        "root",
        F.concat(subtree_proof(F.col("levels"), F.col("place"), levels), "upper_proof").alias("proof"),
    )


def document_leaves(docs: DataFrame, row: Column) -> DataFrame:
    """Leaves for ``manifest``: the documents of each source by ``doc_id``."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return docs.select(
        F.col("source").alias("grp"),
        F.col("doc_id").alias("key"),
        row_digest(*fields).alias("leaf"),
        row.alias("row"),
    )
