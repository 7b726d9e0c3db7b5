"""Packing tokenised documents into sequences of a fixed length, planned on a histogram.

1. Every text is tokenised, closed by an end id, and cut into pieces no longer than a
   sequence.  Only documents longer than a sequence are cut.
2. The plan needs only how many pieces there are of each length: at most one count per
   possible length.  Best-fit decreasing then runs over those counts.  Bins in the same
   state are handled as one group, so the work does not depend on the number of pieces.
3. A plan row says which ranks within a length go to which sequences and offsets.  Each
   piece finds its place by its length and its rank among the pieces of that length.

The plan has a bounded number of rows: every length opens at most a few groups, and each
use of a group at least halves its free space.

Defined cases: a NULL or empty text is the end id alone; repeated documents are packed
each; an empty table gives no pieces.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldmart.llm.storage import stored
from fieldmart.llm.tokenizer_files import byte_symbols, default_tokenizer
from fieldmart.plans.inputs import read_input

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 400_000

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.list_(pa.int32())),
        ("ids_crc32", pa.int64()),
        ("task", pa.int32()),
        ("nth", pa.int64()),
    ]
)
PIECES_DDL = (
    "doc_id bigint, piece int, start bigint, length bigint, ids array<int>, "
    "ids_crc32 bigint, task int, nth bigint"
)


class WordTokenizer:
    """Encodes texts word by word, for a tokenizer that never joins text across white space.

    Words repeat, so each is encoded once, by the tokenizer's own model, and remembered.
    The memory is emptied when full.
    """

    # The tokenizer's split of a word, after NFC and lower-casing letter by letter.
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    # White space to ``str.split`` but not to the tokenizer, and the start of special tokens.
    SET_APART = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(map(text.__contains__, self.SET_APART)):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.parts.clear()
        words, known = text.split(), self.words
        for word in words:
            if word not in known:
                known[word] = self._encode_word(word)
        return b"".join(map(known.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        parts, known = self.PARTS.findall(word.lower()), self.parts
        for part in parts:
            if part not in known:
                plain = part.isascii() and part.isprintable()
                symbols = part if plain else byte_symbols(part)
                known[part] = b"".join(
                    t.id.to_bytes(4, "little") for t in self.model.tokenize(symbols)
                )
        return b"".join(map(known.__getitem__, parts))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, loaded once."""
    return WordTokenizer(path)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document, numbered within their task and length (``task``, ``nth``)."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([END_ID], dtype="<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in range(0, batch.num_rows, 1024):
                rows, ids = [], []
                doc_ids, texts = (c.to_pylist() for c in batch.slice(part, 1024).columns)
                for doc_id, text in zip(doc_ids, texts):
                    encoded = tokenizer.encode(text or "") + end
                    for piece, at in enumerate(range(0, len(encoded), 4 * size)):
                        cut = encoded[at : at + 4 * size]
                        length = len(cut) // 4
                        rows.append(
                            (doc_id, piece, piece * size, length, zlib.crc32(cut), seen[length])
                        )
                        seen[length] += 1
                        ids.append(cut)
                doc, number, start, length, crc, nth = map(list, zip(*rows))
                offsets = pa.array(np.concatenate([[0], np.cumsum(length)]), type=pa.int32())
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                columns = [
                    doc, number, start, length, pa.ListArray.from_arrays(offsets, values), crc,
                    [task] * len(rows), nth,
                ]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                     for c, f in zip(columns, PIECES)],
                    schema=PIECES,
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tokenise, PIECES_DDL)


def plan_best_fit(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple]:
    """Best-fit decreasing over a histogram of lengths.

    Returns rows ``(length, first_rank, last_rank, first_sequence, offset, copies)``: the
    pieces of that length with those ranks fill sequences from ``first_sequence`` on,
    ``copies`` one after another in each, from ``offset``.
    """
    plan = []
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> runs of bins
    opened = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            fitting = [free for free, runs in groups.items() if free >= length and runs]
            if fitting:
                free = min(fitting)
                first, bins = groups[free].pop()
            else:
                free, first = size, opened
                bins = -(-left // (size // length))
                opened += bins
            copies = min(free // length, left)
            used = min(bins, left // copies)
            plan.append(
                (length, rank, rank + used * copies - 1, first, size - free, copies)
            )
            groups[free - copies * length].append((first, used))
            if used < bins:
                groups[free].append((first + used, bins - used))
            rank += used * copies
            left -= used * copies
    return plan


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; they must be stored, not recomputed."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = stored(
        counts.select(
            "length", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
        ),
        "piece-counts",
    )
    histogram = before.groupBy("length").agg(F.sum("n").alias("n")).collect()
    plan = spark.createDataFrame(
        plan_best_fit({r.length: r.n for r in histogram}, size),
        "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, "
        "first_offset bigint, copies bigint",
    )
    ranked = pieces.join(before.drop("n"), ["length", "task"]).withColumn(
        "rank", F.col("before") + F.col("nth")
    )
    slots = F.broadcast(plan.withColumnRenamed("length", "slot_length"))
    nth_slot = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(
            slots,
            (F.col("length") == F.col("slot_length"))
            & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
        )
        .withColumn(
            "sequence_id", F.col("first_sequence") + F.floor(nth_slot / F.col("copies"))
        )
        .withColumn(
            "offset", F.col("first_offset") + F.pmod(nth_slot, F.col("copies")) * F.col("length")
        )
        .select(
            "doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset"
        )
    )


def pack(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """All pieces of ``docs`` with their token ids and their place in a sequence."""
    path = tokenizer_path or default_tokenizer(TOKENIZER_FILE)
    return place(stored(cut_into_pieces(docs, path), "token-pieces"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document of ``documents``."""
    return pack(read_input(spark, tables_dir, "documents")).drop("ids")
