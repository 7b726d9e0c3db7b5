"""Byte-pair encoding over a trie of distinct words, and decoding.

The encoding of a word under byte-pair merges has a useful property: every prefix of the
word has its own encoding, and that encoding ends in exactly one *last token*.  The last
token of a prefix is the one vocabulary entry that ends there and stays apart from the last
token before it when the two are merged as a pair.

So the distinct words of a batch are put into a trie, held as a sorted list: neighbours in
it share their path from the root, and reading it in order visits the trie depth first.  On
the way down each prefix gets its last token from those of its ancestors.  Prefixes shared
with the word before are still on the stack, so they are encoded once, however many words
begin with them.  A word's ids follow from its end by stepping back one last token at a time.

Spark reads the texts in Arrow batches.  Each Python worker remembers the words it has
encoded, up to a bound, and forgets those that it has not met for longest, so memory does not
grow with the corpus.  Decoding needs only the tokens' bytes and loads nothing else.

Defined cases: a NULL text is empty and has no ids; special tokens written out in a text
become their ids; a text may be of any length; repeated rows stay repeated.
"""

from __future__ import annotations

import json
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmart.llm.tokenizer_files import BYTE_OF_SYMBOL, default_tokenizer
from fieldmart.plans.inputs import read_input

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 300_000
# Texts that are encoded or decoded together.
TEXTS_AT_ONCE = 512

# The byte-level vocabulary's split of a text; merges never cross these boundaries.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
IDS = T.ArrayType(T.IntegerType())


# Stands for the last token of the empty prefix.
START = -1
# Bytes of a long word that are walked at a time.
STEP = 128
# The rank of a merge that doesn't happen.
NEVER = float("inf")


class Vocabulary:
    """Tokens as bytes, their merge ranks, and whether two tokens stay apart."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        as_bytes = {
            token: bytes(map(BYTE_OF_SYMBOL.__getitem__, token))
            for token in content["model"]["vocab"]
        }
        self.ids = {as_bytes[token]: i for token, i in content["model"]["vocab"].items()}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.ranks: dict[tuple[bytes, bytes], int] = {}
        # The merge that makes each token.
        self.made_of: dict[bytes, tuple[bytes, bytes]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = (as_bytes[part] for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.ranks.setdefault((left, right), rank)
            self.made_of.setdefault(left + right, (left, right))
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.tokens[START] = b""
        self.lengths = self._lengths_by_ending()
        self.apart: dict[tuple[int, int], bool] = {}
        self.packed = {i: i.to_bytes(4, "little") for i in self.tokens if i != START}
        self.edges: tuple[dict, dict] = ({}, {})

    def _lengths_by_ending(self) -> dict[bytes, list[int]]:
        """Lengths of the tokens that end in three given bytes, or are shorter, longest first."""
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) >= 3:
                lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        return {ending: sorted(found, reverse=True) for ending, found in lengths.items()}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at one side of a token while it is put together, and the rank that ends it.

        Side 0 is the token's beginning, side 1 its end.
        """
        known = self.edges[side].get(token)
        if known is None:
            parts = self.made_of.get(token)
            earlier = self.edge(parts[side], side) if parts else []
            known = self.edges[side][token] = [
                *earlier[:-1], *((part, self.ranks[parts]) for part, _ in earlier[-1:]), (token, NEVER)
            ]
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes is just these tokens.

        Both are put together at the same time, merge by merge.  They join if a merge across their border
        ever comes before the next one on either side; of equal ranks the leftmost is first.
        """
        pair = (left, right)
        known = self.apart.get(pair)
        if known is None:
            known = left == START or not self._join(self.tokens[left], self.tokens[right])
            self.apart[pair] = known
        return known

    def _join(self, left: bytes, right: bytes) -> bool:
        ends, beginnings = iter(self.edge(left, 1)), iter(self.edge(right, 0))
        (end, end_rank), (beginning, beginning_rank) = next(ends), next(beginnings)
        while True:
            across = self.ranks.get((end, beginning), NEVER)
            if across < end_rank and across <= beginning_rank and across < NEVER:
                return True
            if end_rank == beginning_rank == NEVER:
                return False
            if end_rank <= beginning_rank:
                end, end_rank = next(ends)
            else:
                beginning, beginning_rank = next(beginnings)


def encode_words(words: set[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """The packed ids of distinct words, by a depth-first walk over the trie of their bytes.

    ``last`` holds the last token of every prefix on the way to the current word.  Where no token of a word
    can end, its prefix is passed over until a longer word asks for it.
    """
    token_of, tokens, packed = vocabulary.ids.get, vocabulary.tokens, vocabulary.packed
    lengths_of, apart = vocabulary.lengths.get, vocabulary.apart.get
    encoded = {}
    path, data, last = b"", b"", [START]

    def last_token(end: int) -> int:
        for length in lengths_of(data[end - 3 if end > 3 else 0 : end], (2, 1)):
            if length > end:
                continue
            token = token_of(data[end - length : end])
            if token is None:
                continue
            before = last[end - length]
            if before is None:
                before = last_token(end - length)
            separate = apart((before, token))
            if vocabulary.stay_apart(before, token) if separate is None else separate:
                last[end] = token
                return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    for data, word in sorted((w.encode("utf-8"), w) for w in words):
        shared = 0
        for a, b in zip(path, data):
            if a != b:
                break
            shared += 1
        last[shared + 1 :] = [None] * (len(data) - shared)
        # A very long word is walked in steps, so that no look-back goes deep.
        for end in range(shared + STEP, len(data), STEP):
            last_token(end)
        path, ids, end = data, [], len(data)
        while end:
            token = last[end]
            if token is None:
                token = last_token(end)
            ids.append(packed[token])
            end -= len(tokens[token])
        ids.reverse()
        encoded[word] = b"".join(ids)
    return encoded


class Encoder:
    """Encodes and decodes texts with one vocabulary, remembering words between batches."""

    def __init__(self, path: str) -> None:
        self.vocabulary = Vocabulary(path)
        special = "|".join(map(regex.escape, self.vocabulary.special))
        self.special = regex.compile(f"({special})") if special else None
        self.path = path
        # The words met lately, and those met before them.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of ``text``; special tokens written in it stay whole."""
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        parts = self.special.split(text)
        return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else WORDS.findall(p))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.words) > REMEMBERED_WORDS // 2:
            self.words, self.older = {}, self.words
        if len(self.vocabulary.apart) > REMEMBERED_PAIRS:
            self.vocabulary.apart.clear()
        packed, known, older = self.vocabulary.packed, self.words, self.older
        known |= {text: packed[i] for text, i in self.vocabulary.special.items()}
        split = [self.split(text) for text in texts]
        missing = set(chain.from_iterable(split)) - known.keys()
        known |= {word: older[word] for word in missing & older.keys()}
        known |= encode_words(missing - older.keys(), self.vocabulary)
        return [
            np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<i4") for words in split
        ]

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for; bytes that are no valid text become U+FFFD."""
        return decoder(self.path).decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


class Decoder:
    """Decodes lists of ids; it holds nothing but the bytes of every token."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        tokens = {
            i: bytes(map(BYTE_OF_SYMBOL.__getitem__, token))
            for token, i in content["model"]["vocab"].items()
        }
        tokens |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no valid text become U+FFFD."""
        found = self.tokens.take(rows.flatten())
        if found.null_count:
            raise ValueError("there are ids that stand for no token")
        _, offsets, data = found.buffers()
        starts = np.frombuffer(offsets, np.int32) if len(found) else np.zeros(1, np.int32)
        sizes = rows.value_lengths().fill_null(0).to_numpy()
        ends = starts[np.cumsum([0, *sizes])].tolist()
        content = memoryview(data or b"")
        texts = [str(content[start:end], "utf-8", "replace") for start, end in pairwise(ends)]
        return pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False))


@cache
def decoder(path: str) -> Decoder:
    """The decoder of this Python worker, loaded once."""
    return Decoder(path)


@cache
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, loaded once."""
    return Encoder(path)


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """The token ids of a text column."""

    @F.arrow_udf(IDS)
    def encoded(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            rows = [t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]
            ids = encoder(tokenizer_path).encode(rows)
            ends = np.cumsum([0, *map(len, ids)])
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Not deterministic for the optimiser only: else each use of the ids would encode again.
    return encoded.asNondeterministic()(text)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """The text of a column of token ids."""

    @F.arrow_udf(T.StringType())
    def decoded(rows: pa.Array) -> pa.Array:
        back = decoder(tokenizer_path).decode
        parts = [back(rows.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(rows), TEXTS_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decoded(ids)


def run_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document of ``documents``."""
    path = default_tokenizer(TOKENIZER_FILE)
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", encode("text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids", path), 256).alias("decoded_sha256"),
    )
