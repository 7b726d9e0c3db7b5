"""Credentials in texts, told apart from copied examples by who else holds them.

Three patterns always count as secrets: an assignment to a password-like name, an access
key id, and a long run of hexadecimal digits.  Beyond them, any long token that mixes
letters and digits, or capital and small letters, and does not read like words is a candidate.  A candidate says little on its own, so its hash is
counted over the whole corpus: a value held by several owners is an example that people
copy, while a value seen with a single owner looks like that owner's live credential and
is reported as ``owned``.

A repository is a document's ``source``; its owner is the part before the first ``/``.

Defined cases: a NULL text is empty and has no spans; a NULL source counts as one
repository of its own; a value repeated in one repository counts once; spans of different
kinds may overlap; a text may be of any length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from fieldmart.llm.storage import free_name, stored
from fieldmart.plans.inputs import read_input

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "owned")
MAX_OWNERS = 1

ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
RISE = re.compile(r"[a-z][A-Z]")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
MIN_LENGTH = 20
MIN_ENTROPY = 3.5
# So many digits make a token random however its letters read.
SURE_DIGITS = 4
# Capitals after a small letter in a token without digits; names in camel case have some too.
MIN_RISES = 3
# Letter pairs that make up about 87% of those in English prose, and 23% of random ones.
WORD_PAIRS = frozenset(
    (
        "ab ac ad ag ai al am an ap ar as at be bl bu ca ce ch ci ck cl co ct cu da de di do ea ec "
        "ed ee ef ei el em en ep er es et ex fa fi fo fr ge ha he hi ho ia ib ic id ie if ig il im in "
        "io ir is it iv ke la le lf li ll lo lt lu ly ma me mi mo mp na nc nd ne ng ni no ns nt ob oc "
        "od ol om on op or os ot ou ov ow pa pe pl po pr pt qu ra re rg ri rm rn ro rr rs rt ry sc se "
        "sh si so sp ss st su ta te th ti to tr ts tu ty ue ul um un ur us ut va ve wh wi wo xt yo"
    ).split()
)
MIN_WORD_SHARE = 0.6

SPAN = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("kind_no", T.IntegerType()),
        T.StructField("end", T.LongType()),
        T.StructField("value_start", T.LongType()),
        T.StructField("value_hash", T.LongType()),
    ]
)
SPANS = T.ArrayType(SPAN)


def reads_like_words(value: str) -> bool:
    """Whether most neighbouring letters are pairs that words are made of."""
    lowered = value.lower()
    pairs = [a + b for a, b in zip(lowered, lowered[1:]) if a.isalpha() and b.isalpha()]
    return sum(pair in WORD_PAIRS for pair in pairs) >= MIN_WORD_SHARE * len(pairs)


def mixes_kinds(value: str) -> bool:
    """Whether a token mixes letters with digits, or small letters with capitals, at random."""
    digits = sum(map(value.count, "0123456789"))
    if digits >= SURE_DIGITS:
        return any(c.isalpha() for c in value)
    if not digits and len(RISE.findall(value)) < MIN_RISES:
        return False
    # A name may stand before the value, as in ``name=value``.
    return any(len(v) >= MIN_LENGTH and not reads_like_words(v) for v in value.split("="))


def looks_random(value: str) -> bool:
    """Whether a token mixes kinds of characters and spreads over many of them."""
    if not mixes_kinds(value):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= MIN_ENTROPY


def find_spans(text: str | None) -> list[tuple[int, int, int, int, int]]:
    """Spans of secrets and candidates: start, kind, end, start of the value, its hash."""
    text = text or ""
    found = []

    def add(kind_no: int, start: int, end: int, value_start: int) -> None:
        value = text[value_start:end].encode()
        digest = xxh64_intdigest(value) - (1 << 63)
        found.append((start, kind_no, end, value_start, digest))

    lowered = text.encode("utf-8", "surrogatepass").lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 8:
                add(0, m.start(), m.end(), m.start(2))
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if m.end() - m.start() >= 16:
                add(1, m.start(), m.end(), m.start())
    for m in HEX.finditer(text):
        add(2, m.start(), m.end(), m.start())
    # Certain values by their end, each with the earliest start from it on: those that end
    # before a candidate are passed for good, and of the others one start decides.
    certain = sorted((end, value_start) for _, _, end, value_start, _ in found)
    earliest = list(accumulate((start for _, start in reversed(certain)), min))[::-1]
    passed = 0
    for m in CANDIDATE.finditer(text):
        while passed < len(certain) and certain[passed][0] <= m.start():
            passed += 1
        covered = passed < len(certain) and earliest[passed] < m.end()
        if not covered and looks_random(m.group()):
            add(3, m.start(), m.end(), m.start())
    return found


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    names = [f.name for f in SPAN]
    return pa.array(
        [[dict(zip(names, s)) for s in find_spans(t.as_py())] for t in texts],
        type=to_arrow_type(SPANS),
    )


def held_by_few(found: DataFrame, spans: str, source: str, max_owners: int) -> DataFrame:
    """Candidate hashes of the corpus with their numbers of repositories and owners.

    Distinct holders are counted after a map-side distinct, so a value copied into a large
    part of the corpus reaches the count as one row per repository.
    """
    repository = F.coalesce(F.col(source).cast("string"), F.lit(""))
    holders = (
        found.select(F.explode(spans).alias("s"), repository.alias("repository"))
        .select("s.value_hash", "repository")
        .distinct()
        .withColumn("owner", F.substring_index("repository", "/", 1))
    )
    return (
        holders.groupBy("value_hash", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .where(F.col("owners") <= max_owners)
    )


def scan(docs: DataFrame, into: str = "secrets", max_owners: int = MAX_OWNERS) -> DataFrame:
    """``docs`` with an array column ``into`` of the secrets in each text, by start and kind.

    Each has ``start``, ``kind_no`` (see ``KINDS``), ``end``, ``value_start``, ``value_hash``
    and ``owned``, true where a single owner holds the value.
    """
    row = free_name(docs, "row_id")
    source = "source" if "source" in docs.columns else free_name(docs, "source")
    if source not in docs.columns:
        docs = docs.withColumn(source, F.lit(None).cast("string"))
    spans_of = F.col("text")
    found = stored(
        docs.withColumn(row, F.monotonically_increasing_id()).withColumn(into, _spans(spans_of)),
        "secret-spans",
    )
    with_spans = found.where(F.size(into) > 0)
    owned = held_by_few(with_spans, into, source, max_owners).select(
        "value_hash", F.lit(True).alias("owned")
    )
    judged = (
        with_spans.select(F.col(row).alias("of_row"), F.explode(into).alias("s"))
        .select("of_row", "s.*")
        .join(owned, "value_hash", "left")
        .withColumn("owned", F.coalesce("owned", F.lit(False)))
        .where((F.col("kind_no") < KINDS.index("owned")) | F.col("owned"))
        .groupBy("of_row")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("start", "kind_no", "end", "value_start", "value_hash", "owned")
                )
            ).alias("judged_spans")
        )
    )
    none = F.array().cast(judged.schema["judged_spans"].dataType)
    return (
        found.join(judged, F.col(row) == F.col("of_row"), "left")
        .withColumn(into, F.coalesce("judged_spans", none))
        .drop(row, "of_row", "judged_spans", *([] if source == "source" else [source]))
    )


@F.arrow_udf(T.StringType())
def _blanked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def blank(text: str, found: list[dict]) -> str:
        parts, done = [], 0
        for s in sorted(found, key=lambda s: (s["value_start"], s["end"])):
            if s["value_start"] >= done:
                parts += [text[done : s["value_start"]], "[secret]"]
            done = max(done, s["end"])
        return "".join(parts) + text[done:]

    return pa.array(
        [blank(t.as_py(), s.as_py()) if len(s) else t.as_py() for t, s in zip(texts, spans)],
        type=pa.string(),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the value of every secret replaced by ``[secret]``, in the same columns.

    Texts without secrets stay as they are.  ``n_chars``, where there is such a column, is
    set to the new length of a changed text.
    """
    spans, old = free_name(docs, "secrets"), free_name(docs, "old_text")
    changed = (
        scan(docs, into=spans)
        .withColumnRenamed("text", old)
        .withColumn("text", _blanked.asNondeterministic()(F.col(old), F.col(spans)))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn(
            "n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars"))
        )
    return changed.select(docs.columns)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])
        ),
        ",",
    )


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document of ``documents``: counts by pattern and all spans."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text", "source")
    spans = F.col("secrets")

    def of_kind(name: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind_no"] == KINDS.index(name))).cast("bigint")

    base = F.filter(spans, lambda s: s["kind_no"] < KINDS.index("owned"))
    return scan(docs).select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["owned"])).cast("bigint").alias("n_single_owner"),
    )
