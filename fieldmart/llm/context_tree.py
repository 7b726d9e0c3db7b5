"""How likely a text is under a context-tree model of the corpus, and under its word counts.

A text is coded byte by byte, each byte as eight binary decisions from its highest bit down.  Every
decision has a tree of contexts: the last 0 to ``DEPTH`` bytes.  Each context estimates the next bit by
the Krichevsky-Trofimov rule from what followed it in the training texts, and context-tree weighting
mixes the estimates of all depths by how well each of them would have coded those texts.  The score is
the base-10 logarithm of the text's probability, end included; divided by the length in bytes it gives
the code length per byte.

How it is computed, without a model or a vocabulary in any one place:

1. Texts are dealt into blocks of bounded size.  A block lists its distinct words and byte n-grams, each
   with its count in the block's training texts.
2. Counts are added up over all blocks.  The context trees are dealt out by the last two bytes of
   context and weighted level by level, from the longest contexts to the empty one and back.
3. Every block gets the counts and probabilities of just the words and n-grams it listed, and its texts
   are scored with them.

Beside it stands a simple base score: the logarithm of add-one word frequencies.

Defined cases: A to Z count as lower case; a NULL text is empty and has only its end; a row without
``doc_id`` is scored like any other; repeated rows stay repeated, and count as often for training; where a
context was never seen, the mix ends with the longest one that was; without any training text every bit
has probability one half; an empty table has no scores.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.llm.storage import stored
from fieldmart.plans.inputs import read_input

DEPTH = 5
BLOCK_BYTES = 32 << 20
SHARD_DEPTH = 2
SHARD_GRAMS = 1 << 18
COUNT_AT_ONCE = 1 << 20
LOOK_UP_AT_ONCE = 1 << 19

# A byte that UTF-8 never uses marks the end of a text, and fills the contexts before its start.
END = b"\xff"

ITEMS = pa.schema([("block", pa.int64()), ("word", pa.binary()), ("gram", pa.int64()), ("n", pa.int64())])
SCORES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("held_out", pa.bool_()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("word_log", pa.float64()),
        ("score", pa.float64()),
    ]
)
SUMMARY = pa.schema(
    [("node", pa.int64()), ("zeros", pa.float64()), ("ones", pa.float64()), ("log_mixed", pa.float64())]
)
CHANCES = pa.schema([("gram", pa.int64()), ("value", pa.float64())])


def grams(text: bytes) -> np.ndarray:
    """For every byte of ``text`` and its end: the ``DEPTH`` bytes before it and the byte itself."""
    padded = END * DEPTH + text + END + bytes(8)
    windows = np.ndarray((len(text) + 1,), dtype=">u8", buffer=padded, strides=(1,))
    return (windows >> np.uint64(8 * (7 - DEPTH))).astype(np.int64)


class GramCounts:
    """Distinct n-grams with their counts, merged whenever enough have been gathered."""

    def __init__(self) -> None:
        self.values, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, values: np.ndarray) -> None:
        self.waiting.append(values)
        self.size += len(values)
        if self.size > COUNT_AT_ONCE:
            self.merge()

    def merge(self) -> None:
        if self.waiting:
            values, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
            both = np.concatenate([self.values, values])
            self.values, place = np.unique(both, return_inverse=True)
            self.counts = np.bincount(place, np.concatenate([self.counts, counts])).astype(np.int64)
            self.waiting, self.size = [], 0


def _block_items(texts: pa.Table) -> pa.Table:
    """The distinct words and n-grams of a block, with their counts in its training texts."""
    words: Counter[bytes] = Counter()
    trained, others, other_words = GramCounts(), GramCounts(), set()
    for text, held_out in zip(texts["text"], texts["held_out"]):
        content = text.as_py().lower()
        if held_out.as_py():
            other_words.update(content.split())
            others.add(grams(content))
        else:
            words.update(content.split())
            words[b""] += 1
            trained.add(grams(content))
    for word in other_words | {b""}:
        words.setdefault(word, 0)
    trained.merge()
    others.merge()
    only_others = np.setdiff1d(others.values, trained.values, assume_unique=True)
    found = np.concatenate([trained.values, only_others])
    counts = np.concatenate([trained.counts, np.zeros(len(only_others), np.int64)])
    block = texts["block"][0].as_py()
    return pa.table(
        [
            pa.array(np.full(len(words) + len(found), block)),
            pa.array([*words, *[None] * len(found)], pa.binary()),
            pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(found)]),
            pa.concat_arrays([pa.array(words.values(), pa.int64()), pa.array(counts)]),
        ],
        schema=ITEMS,
    )


def gram_sums(texts: list[np.ndarray], listed: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """For each of up to 65,536 texts, the sum of its n-grams' ``logs``; ``listed`` is sorted.

    The n-grams of all texts are sorted together, each with its text's number in the lowest bits, so
    that equal ones are looked up once.
    """
    number = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(text) for text in texts])
    both = np.sort(np.concatenate(texts).astype(np.uint64) << np.uint64(16) | number)
    found = (both >> np.uint64(16)).astype(np.int64)
    new = np.diff(found, prepend=-1) != 0
    values = logs[np.searchsorted(listed, found[new])]
    return np.bincount((both & np.uint64(0xFFFF)).astype(np.int64), values[np.cumsum(new) - 1], len(texts))


def _block_scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Both scores of every text of a block, from the answers for what the block listed."""
    of_words = answers.select(["word", "value"]).filter(answers["word"].is_valid())
    log_of = dict(zip(of_words["word"].to_numpy(), of_words["value"].to_numpy().tolist()))
    of_grams = answers.select(["gram", "value"]).filter(answers["gram"].is_valid()).sort_by("gram")
    listed, logs = of_grams["gram"].to_numpy(), of_grams["value"].to_numpy()
    del of_words, of_grams
    rows, sums, waiting, size = [], [], [], 0
    for text in texts["text"]:
        content = text.as_py().lower()
        known = list(map(log_of.__getitem__, (*content.split(), b"")))
        rows.append((len(known), len(known) - known.count(0.0), math.fsum(known)))
        waiting.append(grams(content))
        size += len(content) + 1
        if size > LOOK_UP_AT_ONCE or len(waiting) == 1 << 16:
            sums.append(gram_sums(waiting, listed, logs))
            waiting, size = [], 0
    if waiting:
        sums.append(gram_sums(waiting, listed, logs))
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), list(SCORES)[2:])]
    return pa.table([texts["doc_id"], texts["held_out"], *columns, np.concatenate(sums)], schema=SCORES)


def ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.binary(): "binary", pa.bool_(): "boolean", pa.float64(): "double"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


# -- context trees --------------------------------------------------------------------


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for ``x`` > 0: Stirling's series at ``x + 8``, stepped down."""
    s, steps = x + 8, np.zeros_like(x)
    for step in range(8):
        steps += np.log(x + step)
    return (s - 0.5) * np.log(s) - s + 0.5 * math.log(2 * math.pi) + 1 / (12 * s) - 1 / (360 * s**3) - steps


class Level:
    """The nodes of one depth of the context trees, each with its bit counts and estimates.

    A node is a context and the bits of the next byte decided so far.  ``above`` gives for every node
    of the level below (or every decision, under the deepest level) its place in this level.
    """

    def __init__(self, depth: int, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_mixed: np.ndarray):
        suffix = ((1 << 8 * depth) - 1 << 8) | 255
        self.nodes, self.above = np.unique(nodes & suffix, return_inverse=True)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.above, values, len(self.nodes)).astype(float)

        self.zeros, self.ones, log_below = total(zeros), total(ones), total(log_mixed)
        # The Krichevsky-Trofimov probability of a series of bits with these counts.
        log_own = (
            log_gamma(self.zeros + 0.5)
            + log_gamma(self.ones + 0.5)
            - log_gamma(self.zeros + self.ones + 1)
            - math.log(math.pi)
        )
        if depth == DEPTH:
            self.log_mixed, self.weight = log_own, np.ones(len(self.nodes))
        else:
            self.log_mixed = np.logaddexp(log_own, log_below) - math.log(2)
            self.weight = np.exp(log_own - math.log(2) - self.log_mixed)

    def odds(self, settled: np.ndarray, left: np.ndarray, one: np.ndarray) -> list[np.ndarray]:
        """Mix this level into what shorter contexts have ``settled`` of the chance of a 1.

        ``left`` is the weight that they leave to longer ones, ``one`` the chance if nothing longer was
        seen.  Returns the three again, with this level's estimates in them.
        """
        seen = self.zeros + self.ones
        estimate = (self.ones + 0.5) / (seen + 1)
        return [
            settled + left * self.weight * estimate,
            left * (1 - self.weight),
            np.where(seen > 0, settled + left * estimate, one),
        ]


def build_levels(counts: pa.Table, decision: int, shallowest: int) -> tuple[list[Level], np.ndarray]:
    """Levels from the deepest to ``shallowest`` over n-grams, and the bit that each n-gram decides.

    Every n-gram stands for eight decisions, one for each bit of its last byte.  No two of them share a
    node, so each ``decision`` has levels of its own, an eighth of the memory at a time.
    """
    grams, seen = counts["gram"].to_numpy(), counts["n"].to_numpy()
    symbol = grams & 255
    nodes = grams >> 8 << 8 | 1 << decision | symbol >> 8 - decision
    bits = symbol >> 7 - decision & 1
    level = Level(DEPTH, nodes, seen * (1 - bits), seen * bits, np.zeros(len(nodes)))
    levels = [level]
    for depth in range(DEPTH - 1, shallowest - 1, -1):
        level = Level(depth, level.nodes, level.zeros, level.ones, level.log_mixed)
        levels.append(level)
    return levels, bits


def mix(levels: list[Level], odds: list[np.ndarray], places: np.ndarray) -> list[np.ndarray]:
    """The odds at the deepest level, from those above the levels, where each top node has its place."""
    for level in reversed(levels):
        odds = level.odds(*(values[places] for values in odds))
        places = level.above
    return odds


def _shard_summary(counts: pa.Table) -> pa.Table:
    """The nodes of the shard's trees at depth ``SHARD_DEPTH``, for the levels above."""
    parts = []
    for decision in range(8):
        top = build_levels(counts, decision, SHARD_DEPTH)[0][-1]
        parts.append(pa.table([top.nodes, top.zeros, top.ones, top.log_mixed], schema=SUMMARY))
    return pa.concat_tables(parts)


def _shard_odds(shallow: tuple[np.ndarray, ...]):
    """Function from a shard's n-grams to the logarithm of each last byte's probability."""

    def probabilities(counts: pa.Table) -> pa.Table:
        nodes, *odds = shallow
        logs = np.zeros(len(counts))
        for decision in range(8):
            levels, bits = build_levels(counts, decision, SHARD_DEPTH)
            places = np.searchsorted(nodes, levels[-1].nodes & ((1 << 8 * SHARD_DEPTH) - 1))
            one = mix(levels, odds, places)[-1][levels[0].above]
            logs += np.log10(np.where(bits == 1, one, 1 - one))
        return pa.table([counts["gram"], logs], schema=CHANCES)

    return probabilities


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """Base-10 logarithm of the probability of every ``gram``'s last byte after the bytes before it.

    ``counts`` has each gram once, with its training count ``n``; grams to be scored that were never
    seen in training have 0.  The trees are split by the last ``SHARD_DEPTH`` bytes of context.  Shorter
    contexts are few, whatever the corpus: at most 256 with 255 nodes each, so the driver weights them.
    """
    shards = math.ceil((counts.count() + 1) / SHARD_GRAMS)
    suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * SHARD_DEPTH) - 1 << 8))
    shard = F.pmod(F.xxhash64(suffix), F.lit(shards))
    sharded = counts.groupBy(shard.alias("shard"))
    above = F.col("node").bitwiseAND(F.lit((1 << 8 * SHARD_DEPTH) - 1))
    shallow = (
        sharded.applyInArrow(_shard_summary, ddl(SUMMARY))
        .groupBy(above.alias("node"))
        .agg(F.sum("zeros"), F.sum("ones"), F.sum("log_mixed"))
        .toArrow()
    )
    levels = [Level(SHARD_DEPTH - 1, *(column.to_numpy() for column in shallow.columns))]
    for depth in range(SHARD_DEPTH - 2, -1, -1):
        below = levels[-1]
        levels.append(Level(depth, below.nodes, below.zeros, below.ones, below.log_mixed))
    root = np.zeros(len(levels[-1].nodes), np.int64)
    odds = mix(levels, [np.array([start]) for start in (0.0, 1.0, 0.5)], root)
    return sharded.applyInArrow(_shard_odds((levels[0].nodes, *odds)), ddl(CHANCES))


def score(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Both scores of every document; those not ``held_out`` are the training texts.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score``.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((total + 1) / block_bytes)
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        content.alias("text"),
    )
    items = stored(texts.groupBy("block").applyInArrow(_block_items, ddl(ITEMS)), "block-items")
    words = stored(
        items.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("value")), "word-counts"
    )
    seen = words.where("value > 0").agg(F.coalesce(F.sum("value"), F.lit(0)), F.count("*")).first()
    counts = stored(
        items.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts"
    )
    answers = (
        items.select("block", "word")
        .join(words, "word")
        .select("block", "word", F.lit(None).cast("bigint").alias("gram"), F.log10(F.col("value") + 1).alias("value"))
        .unionByName(
            items.select("block", "gram")
            .join(gram_probabilities(counts), "gram")
            .select("block", F.lit(None).cast("binary").alias("word"), "gram", "value")
        )
    )
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_block_scores, ddl(SCORES))
    base = F.col("word_log") - F.col("n_tokens") * math.log10(seen[0] + seen[1] + 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(seen[0]).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )


def run_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(read_input(spark, tables_dir, "documents"), held_out)
