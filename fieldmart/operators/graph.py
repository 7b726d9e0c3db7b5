"""Iterative graph operators expressed as DataFrame joins and aggregations.

* ``follow_to_root`` finds, for every node of a forest given by parent pointers, its
  root and depth by pointer doubling: each round every unresolved node jumps to its
  pointer's pointer, so a chain of length L resolves in about log2(L) rounds.
* ``connected_components`` labels every node with the least node id of its component
  by min-label propagation along edges plus pointer shortcutting.
* ``influence`` scores nodes by who links to them (PageRank).

The loops cut lineage each round with ``checkpoint()`` into the session's checkpoint
folder, so a lost executor recomputes one round, not the whole history.  Only a row
count per round reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmart.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def follow_to_root(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of ``nodes(id, parent)``.

    A node is a root when its parent is NULL or not itself a node; its depth is 0.
    Nodes whose parent chain runs into a cycle get NULL root and depth.  ``id`` must be
    unique.  Depths along a chain are contiguous, so every round resolves at least the
    nodes nearest their roots; a round that resolves none leaves only cycle members.
    """
    ids = nodes.select(F.col("id").alias("_pid")).distinct()
    linked = nodes.join(ids, nodes["parent"] == ids["_pid"], "left").select(
        "id", F.when(F.col("_pid").isNotNull(), F.col("parent")).alias("parent")
    )
    state = checkpointed(
        linked.select(
            "id",
            F.coalesce("parent", "id").alias("ptr"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
            F.col("parent").isNull().alias("done"),
        )
    )
    pending = state.where(~F.col("done")).count()
    while pending > 0:
        todo = state.where(~F.col("done")).alias("s")
        target = state.select(
            F.col("id").alias("_tid"),
            F.col("ptr").alias("_tptr"),
            F.col("dist").alias("_tdist"),
            F.col("done").alias("_tdone"),
        )
        jumped = todo.join(target, F.col("s.ptr") == F.col("_tid"), "inner").select(
            F.col("s.id").alias("id"),
            F.col("_tptr").alias("ptr"),
            (F.col("s.dist") + F.col("_tdist")).alias("dist"),
            F.col("_tdone").alias("done"),
        )
        state = checkpointed(state.where(F.col("done")).unionByName(jumped))
        still = state.where(~F.col("done")).count()
        if still == pending:
            # Every node still unresolved is caught in a cycle: nothing moved closer.
            break
        pending = still
    return state.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node of ``nodes(node)`` with the least node of its component.

    ``edges(src, dst)`` are undirected; node ids must be comparable (numbers or text).
    Returns ``(node, component)``.  Rounds repeat until no label changes; every round
    that continues lowers at least one label, so the loop ends, and the shortcut step
    keeps the number of rounds near the logarithm of the longest label chain.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst"))
    both = checkpointed(both.distinct())
    labels = checkpointed(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        offers = both.join(labels, both["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label")
        )
        best = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        # Shortcut: adopt the label of one's label, which halves chains of labels.
        hop = best.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        shortcut = best.join(hop, best["label"] == hop["_n"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_l"), F.col("label"))).alias("label")
        )
        shortcut = checkpointed(shortcut)
        changed = (
            shortcut.alias("a")
            .join(labels.alias("b"), "node")
            .where(F.col("a.label") != F.col("b.label"))
            .count()
        )
        labels = shortcut
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


# Earlier rounds that a new guess of ``influence`` is mixed from.
MIXED_ROUNDS = 6


def _mixing_weights(products: list[list[float]]) -> list[float]:
    """Weights adding up to 1 for which the mixed misses are smallest; ``products`` are those of the misses."""
    gram = np.array(products)
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * (np.linalg.pinv(gram * np.outer(scale, scale), rcond=1e-13, hermitian=True) @ scale)
    return [float(w) for w in weights / weights.sum()]


def influence(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank ``id, influence`` of ``nodes(id)`` over ``links(source, target, weight)``; it adds up to 1.

    A node passes ``damping`` of its score on, by the weights of its links; without links, to all nodes
    alike.  What all nodes receive alike only scales the scores, so the loop leaves it out and the end
    divides by the total.  Each round passes the scores on once.  The next round starts from the mixture of
    the last few that comes nearest to staying the same (Anderson acceleration), which takes about a tenth of
    the rounds on sparse graphs.  The loop ends within ``tolerance`` of the solution, relative to the total.
    ``id`` and each pair of ``source`` and ``target`` must be unique.
    """
    sent = links.groupBy(F.col("source").alias("_sender")).agg(F.sum("weight").alias("_sent"))
    shares = checkpointed(
        links.join(sent, F.col("source") == F.col("_sender")).select(
            "source", "target", (F.lit(damping) * F.col("weight") / F.col("_sent")).alias("share")
        )
    )
    none = F.array().cast("array<double>")
    state = nodes.select("id", F.lit(1.0).alias("score"), none.alias("guesses"), none.alias("misses"))
    rounds = 0
    while True:
        received = (
            shares.join(state.select("id", "score"), F.col("source") == F.col("id"))
            .groupBy(F.col("target").alias("_receiver"))
            .agg(F.sum(F.col("share") * F.col("score")).alias("_received"))
        )
        guess = 1 + F.coalesce("_received", F.lit(0.0))
        rounds = min(rounds + 1, MIXED_ROUNDS)
        # The latest come first.
        state = checkpointed(
            state.join(received, F.col("id") == F.col("_receiver"), "left").select(
                "id",
                F.slice(F.array_prepend("guesses", guess), 1, rounds).alias("guesses"),
                F.slice(F.array_prepend("misses", guess - F.col("score")), 1, rounds).alias("misses"),
            )
        )
        pairs = [(i, j) for i in range(rounds) for j in range(i + 1)]
        total, missed, *sums = state.agg(
            F.sum(F.col("guesses")[0]),
            F.sum(F.abs(F.col("misses")[0])),
            *[F.sum(F.col("misses")[i] * F.col("misses")[j]) for i, j in pairs],
        ).first()
        if total is None or missed <= tolerance * (1 - damping) * total:
            return state.select("id", (F.col("guesses")[0] / F.lit(total)).alias("influence"))
        product = dict(zip(pairs, sums))
        weights = _mixing_weights(
            [[product[max(i, j), min(i, j)] for j in range(rounds)] for i in range(rounds)]
        )
        state = state.withColumn("score", sum(F.col("guesses")[i] * w for i, w in enumerate(weights)))
