"""A training corpus from raw documents: clean, de-duplicate, redact, pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table.  ``run`` applies the stages
to the ``documents`` table, writing each result to the shared checkpoint folder, so that a
stage reads what the one before kept and nothing is computed twice.

Defined cases: every stage accepts NULLs in any column, empty and very long texts, repeated
rows, further columns and empty tables, as its operator states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldmart.llm import packing, quality_rules, secret_scan, simhash
from fieldmart.llm.storage import stored
from fieldmart.plans.inputs import read_input


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much text."""
    return quality_rules.keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_component(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and give every piece its place in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("clean_lines", clean_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = read_input(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
