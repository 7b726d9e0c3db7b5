"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A document's fingerprint has 64 bits; each bit is the majority over the hashes of its
word shingles.  Two documents are linked when their fingerprints differ in at most
``MAX_BITS`` bits, and linked documents form a component.

Finding the links without comparing all pairs:

1. The 64 bits are cut into 32 segments of two bits, and a fingerprint is embedded as its
   32 bit counts.  The Manhattan distance of two embeddings never exceeds the number of
   differing bits.
2. The 32 counts are held in seven groups of four or five.  Embeddings within distance
   four agree on all counts of at least three of the seven groups.  So every fingerprint is
   put into one grid cell for each choice of three groups, and only cell mates are compared.
3. Cell mates must pass the Manhattan bound and then the exact bit distance.  A pair at most
   four bits apart has equal bits, not only equal counts, in at least three groups; it is
   reported in the first such grid only.

A cell that holds more than ``CROWDED`` fingerprints, as all do in a very large corpus, is
first split by the bits of its three groups.  What is still crowded then are near copies in
great number.  They are not compared pair by pair but joined through midpoints: each one
lists all values within half the maximum distance, and members listing the same value are
linked, since two fingerprints are at most four bits apart exactly when some value lies
within two bits of both.

Equal fingerprints are merged before any of this, so exact copies cost nothing more.

Defined cases: a NULL, empty or blank text has fingerprint zero and is linked like any
other; a text with fewer words than a shingle is one shingle; a NULL ``doc_id`` never
becomes a component's id unless the component has no other; repeated rows stay repeated.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from fieldmart.llm.storage import free_name, stored
from fieldmart.plans.inputs import read_input

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
CROWDED = 4096

GROUPS = 7
LOW_BITS = 0x5555555555555555


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words of the lower-cased text, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxh64_intdigest(joined, HASH_SEED)]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    return [
        xxh64_intdigest(joined[a:b], HASH_SEED)
        for a, b in zip(starts, ends[size - 1 :].tolist())
    ]


def majority_bits(hashes: list[int]) -> int:
    """Signed 64-bit number whose bits are those set in over half of ``hashes``."""
    if not hashes:
        return 0
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(octets), 65536):
        bits = np.unpackbits(octets[part : part + 65536], axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column, as a signed 64-bit number."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [majority_bits(shingle_hashes(t.as_py(), shingle_words)) for t in texts],
            type=pa.int64(),
        )

    return simhash(text)


def segment_counts(bits: Column) -> Column:
    """The bit count of each of the 32 two-bit segments, packed two bits each."""
    above = F.shiftrightunsigned(bits, 1)
    odd = bits.bitwiseXOR(above).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(above).bitwiseAND(F.lit(LOW_BITS))
    return odd.bitwiseOR(F.shiftleft(both, 1))


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed embeddings."""
    differing = a.bitwiseXOR(b)
    low = differing.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(differing, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.bit_count(low) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(low)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _grids() -> tuple[list[int], list[list[int]]]:
    """Per choice of groups that must agree: their mask, and that of each group skipped.

    A group's mask covers both its counts and its bits, as a segment's count is held in two
    bits.  A pair's first shared grid is the one where every skipped group differs.
    """
    edges = [round(32 * g / GROUPS) for g in range(GROUPS + 1)]
    groups = [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(edges, edges[1:])]
    masks, skipped = [], []
    for chosen in combinations(range(GROUPS), GROUPS - MAX_BITS):
        masks.append(_signed(sum(groups[g] for g in chosen)))
        skipped.append([_signed(groups[g]) for g in range(chosen[-1]) if g not in chosen])
    return masks, skipped


def crowded_cells(members: DataFrame, most: int) -> DataFrame:
    """The cells of ``members(fp, grid, cell)`` with more than ``most`` rows: few, by their size."""
    sizes = members.groupBy("grid", "cell").agg(F.count("*").alias("size"))
    return stored(sizes.where(F.col("size") > most).select("grid", "cell"), "crowded-cells")


def compared(members: DataFrame) -> DataFrame:
    """Links between cell mates at most ``MAX_BITS`` apart, each in its first shared grid.

    Each fingerprint has a row per grid, which Spark's size estimate leaves out.  The merge hint keeps
    it from broadcasting all these rows through the driver.
    """
    masks, skipped = _grids()
    a, b = members.alias("a"), members.alias("b")
    fp_a, fp_b = F.col("a.fp"), F.col("b.fp")
    differing = fp_a.bitwiseXOR(fp_b)
    number = F.col("a.grid") + 1
    first_shared = F.forall(
        F.element_at(F.lit(skipped), number), lambda group: differing.bitwiseAND(group) != 0
    )
    return a.join(
        b.hint("merge"),
        (F.col("a.grid") == F.col("b.grid"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (fp_a < fp_b)
        & (manhattan(segment_counts(fp_a), segment_counts(fp_b)) <= MAX_BITS)
        & (F.bit_count(differing) <= MAX_BITS)
        & (differing.bitwiseAND(F.element_at(F.lit(masks), number)) == 0)
        & first_shared,
    ).select(fp_a.alias("src"), fp_b.alias("dst"))


def near_pairs(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``(src, dst)`` between the distinct values ``fingerprints(fp)``.

    All values at most ``MAX_BITS`` bits apart are linked, directly or, among near copies in
    great number, through the least value near a shared midpoint.
    """
    masks, _ = _grids()
    cells = fingerprints.select("fp", F.posexplode(F.lit(masks)).alias("grid", "mask")).select(
        "fp", "grid", segment_counts(F.col("fp")).bitwiseAND(F.col("mask")).alias("cell")
    )
    place = ["grid", "cell"]
    crowded_counts = crowded_cells(cells, crowded)
    bits = F.col("fp").bitwiseAND(F.element_at(F.lit(masks), F.col("grid") + 1))
    split = cells.join(crowded_counts, place, "left_semi").select("fp", "grid", bits.alias("cell"))
    crowded_bits = crowded_cells(split, crowded)
    direct = compared(cells.join(crowded_counts, place, "left_anti")).unionByName(
        compared(split.join(crowded_bits, place, "left_anti"))
    )

    flips = [0]
    for n in range(1, MAX_BITS // 2 + 1):
        flips += [_signed(sum(1 << b for b in chosen)) for chosen in combinations(range(64), n)]
    midpoints = (
        split.join(crowded_bits, place, "left_semi")
        .select("fp")
        .distinct()
        .select("fp", F.explode(F.lit(flips)).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"))
    )
    nearest = midpoints.groupBy("midpoint").agg(F.min("fp").alias("src"))
    through = (
        midpoints.join(nearest.hint("merge"), "midpoint")
        .where(F.col("src") != F.col("fp"))
        .select("src", F.col("fp").alias("dst"))
        .distinct()
    )
    return direct.unionByName(through)


def contracted(links: DataFrame) -> DataFrame:
    """One value for every component of ``links(src, dst)``: ``(node, component)``.

    Each round every node joins its neighbour of least priority, and the graph shrinks to the
    nodes that were joined.  Links within a merged group disappear, so a dense group costs one
    pass over its links.  Priorities are hashed anew per round, which shrinks chains too.
    """
    members, round_no = None, 0
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))

        def priority(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(round_no), node), F.col(node).alias("node"))

        joined = stored(
            ends.groupBy("src")
            .agg(F.min(priority("dst")).alias("near"))
            .select(
                F.col("src").alias("node"), F.least("near", priority("src"))["node"].alias("into")
            ),
            "joined-nodes",
        )
        merged = joined.select(F.col("node").alias("component"), "into")
        if members is None:
            members = joined.withColumnRenamed("into", "component")
        else:
            members = members.join(merged, "component", "left").select(
                "node", F.coalesce("into", "component").alias("component")
            )
        members = stored(members, "components")
        left, right = joined.toDF("src", "a"), joined.toDF("dst", "b")
        links = stored(
            links.join(left, "src")
            .join(right, "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(),
            "contracted-links",
        )
        round_no += 1
    return members if members is not None else links.toDF("node", "component")


def components(prints: DataFrame) -> DataFrame:
    """``prints(doc_id, fp)`` with ``component_id``: the least ``doc_id`` that links reach."""
    classes = stored(
        prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "fingerprint-classes"
    )
    links = stored(near_pairs(classes.select("fp")), "near-fingerprints")
    linked = contracted(links).withColumnRenamed("node", "fp")
    grouped = classes.join(linked, "fp", "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_class = grouped.join(named, "component").select("fp", "component_id")
    return prints.join(of_class, "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id``, ``fp``, ``component_id``."""
    prints = docs.select("doc_id", fingerprint("text", shingle_words).alias("fp"))
    return components(stored(prints, "fingerprints")).select("doc_id", "fp", "component_id")


def keep_one_per_component(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each component of near-duplicates, in the columns of ``docs``.

    The document with the least ``doc_id`` stays; of several rows with that id, one.
    Documents without a ``doc_id`` stay only where nothing else of their component does.
    """
    row, fp = free_name(docs, "row_number"), free_name(docs, "fp")
    numbered = stored(
        docs.withColumn(row, F.monotonically_increasing_id()).withColumn(
            fp, fingerprint("text", shingle_words)
        ),
        "fingerprinted",
    )
    prints = numbered.select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row")).alias(
            "doc_id"
        ),
        F.col(fp).alias("fp"),
    )
    firsts = components(prints).select(F.col("component_id.row").alias("first")).distinct()
    return numbered.join(firsts, F.col(row) == F.col("first"), "left_semi").select(docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of ``documents``."""
    found = near_duplicates(read_input(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
