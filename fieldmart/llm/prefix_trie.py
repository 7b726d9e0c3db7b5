"""Trie of the prefixes that conversations share, to see what a prefix cache would save.

Every distinct sequence of first turns is a node; conversations that start with it are its members.
The trie is built as a burst trie:

1. A turn becomes the digest of its role and text, and equal conversations become one sequence with
   its members counted, so thousands of copies weigh as much as one.
2. All sequences start in one container under the root.  A container with more than ``MOST``
   sequences bursts: its node becomes a trie head, and the sequences move into containers by their
   next turn.  This repeats until no container is oversized.
3. Each remaining container is sorted and swept once, which yields its nodes from the bottom up.
4. The heads are summed up from the containers below them.

Columns of the result: ``conv_id`` (least member), ``depth``, ``parent_conv_id``, ``n_convs``,
``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words that a cache
need not read again, over the subtree) and ``ends_sha256`` (digest of the sorted ids of members that
end at the node).

Defined cases: a NULL role or text is empty; turns are ordered by ``turn``, NULL first, ties by role
and text digest; repeated rows are repeated turns; rows without a ``conv_id`` belong to no
conversation and are left out; a conversation without turns ends at the root; an empty table has no
nodes.  A task holds the digests of one conversation, or of one container, at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmart.llm.storage import stored

MOST = 10_000
ID_CHARS = 32
PIECE_CHARS = 65_536

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()

PIECES = pa.schema(
    [("sequence", pa.string()), ("least", pa.int64()), ("members", pa.int64()), ("ids", pa.string())]
)
ENDS = pa.schema(
    [("sequence", pa.string()), ("least", pa.int64()), ("members", pa.int64()), ("ends", pa.string())]
)
NODES = pa.schema(
    [
        ("head", pa.string()),
        ("head_words", pa.list_(pa.int64())),
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
    ]
)
RESULT = [name for name in NODES.names if not name.startswith("head")]


def ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.string(): "string", pa.list_(pa.int64()): "array<bigint>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from batch.slice(at, 1024).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    ready = []
    for row in rows:
        ready.append(row)
        if len(ready) == 8192:
            yield pa.RecordBatch.from_pylist(ready, schema=schema)
            ready = []
    yield pa.RecordBatch.from_pylist(ready, schema=schema)


# -- equal conversations --------------------------------------------------------------


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted conversation ids as comma-joined pieces of bounded length."""

    def pieces() -> Iterator[dict]:
        for sequence, rows in groupby(_rows(batches), key=lambda r: r["sequence"]):
            ids, chars, least = [], 0, None
            for row in rows:
                least = row["conv_id"] if least is None else least
                ids.append(str(row["conv_id"]))
                chars += len(ids[-1]) + 1
                if chars > PIECE_CHARS:
                    yield {"sequence": sequence, "least": least, "members": len(ids), "ids": ",".join(ids)}
                    ids, chars, least = [], 0, None
            if ids:
                yield {"sequence": sequence, "least": least, "members": len(ids), "ids": ",".join(ids)}

    yield from _batches(pieces(), PIECES)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[dict]:
        for sequence, pieces in groupby(_rows(batches), key=lambda r: r["sequence"]):
            digest, members, least = hashlib.sha256(), 0, None
            for piece in pieces:
                if members:
                    digest.update(b",")
                else:
                    least = piece["least"]
                digest.update(piece["ids"].encode())
                members += piece["members"]
            yield {"sequence": sequence, "least": least, "members": members, "ends": digest.hexdigest()}

    yield from _batches(digests(), ENDS)


def turn_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The distinct turn sequences: ``ids``, ``words``, ``members``, ``least`` and ``ends``.

    The ids of a very common sequence are sorted across tasks and joined there into long pieces, so
    the task that digests them reads few rows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    said = turns.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            F.left(turn_id, F.lit(ID_CHARS)).alias("id"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
        ).alias("said"),
    )
    told = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    everyone = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    members = stored(
        everyone.join(told, "conv_id", "left")
        .select(
            "conv_id",
            F.coalesce("said.id", F.array().cast("array<string>")).alias("ids"),
            F.coalesce("said.words", F.array().cast("array<bigint>")).alias("words"),
        )
        .withColumn("sequence", F.sha2(F.array_join("ids", ""), 256)),
        "turn-sequences",
    )
    order = ["sequence", "conv_id"]
    ends = (
        members.select(order)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_join_ids, ddl(PIECES))
        .repartition("sequence")
        .sortWithinPartitions("sequence", "least")
        .mapInArrow(_digest_ids, ddl(ENDS))
    )
    distinct = members.groupBy("sequence").agg(F.first("ids").alias("ids"), F.first("words").alias("words"))
    return stored(distinct.join(ends, "sequence").drop("sequence"), "distinct-sequences")


# -- containers -----------------------------------------------------------------------


def first_turns(depth: int) -> Column:
    """The first ``depth`` turns of a sequence as one key."""
    return F.array_join(F.slice("ids", 1, depth), "")


def burst(sequences: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Containers of at most ``most`` sequences under ``head``, and the sequences that end at a
    burst head."""
    columns = [*sequences.columns, "head"]
    kept = ended = sequences.withColumn("head", F.lit("")).where("false")
    waiting, depth = sequences, 0
    while True:
        placed = waiting.withColumn("head", first_turns(depth)).select(columns)
        oversized = stored(
            placed.groupBy("head").agg(F.count("*").alias("n")).where(F.col("n") > most).select("head"),
            "oversized-containers",
        )
        if oversized.isEmpty():
            return kept.unionByName(placed), ended
        kept = kept.unionByName(placed.join(oversized, "head", "left_anti"))
        moving = stored(placed.join(oversized, "head", "left_semi"), "burst-containers")
        ended = ended.unionByName(moving.where(F.size("ids") == depth))
        waiting = moving.where(F.size("ids") > depth).drop("head")
        depth += 1


def sweep(head: str, sequences: Iterator[dict]) -> list[dict]:
    """The nodes of one container, whose sequences come in sorted order."""
    top = len(head) // ID_CHARS
    nodes: list[dict] = []
    path: list[dict] = []
    before: list[str] = []

    def close(depth: int) -> None:
        while path and path[-1]["depth"] > depth:
            node = path.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            if path:
                above = path[-1]
                node["parent"] = above
                above["n_children"] += 1
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    above[total] += node[total]
                above["conv_id"] = min(above["conv_id"], node["conv_id"])

    for sequence in sequences:
        ids, words = sequence["ids"], sequence["words"]
        shared = top - 1 if not path else top
        while path and shared < min(len(ids), len(before)) and ids[shared] == before[shared]:
            shared += 1
        close(shared)
        for depth in range(shared + 1, len(ids) + 1):
            path.append(
                {"depth": depth, "conv_id": sequence["least"], "n_convs": 0, "n_children": 0,
                 "n_leaves": 0, "saved_tokens": 0, "words": words[depth - 1] if depth else 0,
                 "ends_sha256": NO_ENDS, "parent": None}
            )
            nodes.append(path[-1])
        end = path[-1]
        end["n_convs"] += sequence["members"]
        end["conv_id"] = min(end["conv_id"], sequence["least"])
        end["ends_sha256"] = sequence["ends"]
        before = ids
    close(-1)
    nodes[0] |= {"head": head, "head_words": words[:top]}
    for node in nodes:
        node["parent_conv_id"] = node["parent"] and node["parent"]["conv_id"]
    return nodes


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    containers = groupby(_rows(batches), key=lambda r: r["head"])
    swept = (
        {name: node.get(name) for name in NODES.names}
        for head, sequences in containers
        for node in sweep(head, sequences)
    )
    yield from _batches(swept, NODES)


# -- heads ----------------------------------------------------------------------------


def head_nodes(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The burst heads, from the top nodes of the containers below them and what ends at them."""
    depth = (F.length("head") / ID_CHARS).cast("int")
    below = tops.select(
        "head", "head_words", depth.alias("at"), (depth - 1).alias("lowest"), "conv_id", "n_convs",
        "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"),
    ).unionByName(
        ended.select(
            "head", F.col("words").alias("head_words"), depth.alias("at"), depth.alias("lowest"),
            F.col("least").alias("conv_id"), F.col("members").alias("n_convs"),
            F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends",
        )
    )
    key = F.substring("head", F.lit(1), F.col("depth") * ID_CHARS)
    heads = stored(
        below.where("lowest >= 0")
        .withColumn("depth", F.explode(F.sequence(F.lit(0), "lowest")))
        .groupBy(key.alias("head"), "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.count_if((F.col("lowest") == F.col("depth")) & (F.col("at") > F.col("depth"))).alias("n_containers"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("below_saved"),
            F.max(F.get("head_words", F.col("depth") - 1)).alias("words"),
            F.coalesce(F.max(F.when(F.col("at") == F.col("depth"), F.col("ends"))), F.lit(NO_ENDS)).alias("ends"),
        )
        .withColumn("own_saved", (F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))),
        "trie-heads",
    )
    above = (
        heads.select("head", F.col("depth").alias("at"), "own_saved")
        .withColumn("depth", F.explode(F.sequence(F.lit(0), "at")))
        .groupBy(key.alias("head"))
        .agg(
            F.sum("own_saved").alias("heads_saved"),
            F.count_if(F.col("at") == F.col("depth") + 1).alias("n_heads"),
        )
    )
    return heads.join(above, "head").select(
        "head",
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        "n_convs",
        (F.col("n_containers") + F.col("n_heads")).alias("n_children"),
        "n_leaves",
        (F.col("below_saved") + F.col("heads_saved")).alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = MOST) -> DataFrame:
    """The nodes of the trie over ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` names all conversations, where some may have no turns.
    """
    sequences = turn_sequences(turns, turns if conversations is None else conversations)
    containers, ended = burst(sequences, most)
    swept = stored(
        containers.repartition("head")
        .sortWithinPartitions("head", "ids")
        .select("head", "ids", "words", "members", "least", "ends")
        .mapInArrow(_sweep_containers, ddl(NODES)),
        "swept-nodes",
    )
    tops = swept.where("head IS NOT NULL")
    heads = stored(head_nodes(tops, ended), "head-nodes")
    parents = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.expr(f"left(head, length(head) - {ID_CHARS})")
    topmost = tops.drop("parent_conv_id").unionByName(heads, allowMissingColumns=True)
    # The root has no parent; its own key would be the same as that of its children's parent.
    named = topmost.withColumn("parent", F.when(F.col("head") != "", parent)).join(parents, "parent", "left")
    return swept.where("head IS NULL").select(RESULT).unionByName(named.select(RESULT))
