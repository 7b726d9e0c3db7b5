"""Reading CSV files under a given schema.

The types come from the schema alone, so no pass over the data infers them and a line's values never
depend on other lines.  All files are parsed together, once, by Spark's CSV reader; columns pair with
the schema by position.  A line that doesn't fit goes to the quarantine with its file name and what is
wrong with it:

* ``fields``: it has more or fewer fields than the schema;
* otherwise the names of the columns whose text is not of their type.

A field that is empty or exactly the null text is NULL, quoted or not.  ``bigint`` takes an optional minus
sign and digits within range, ``double`` also a fraction or an exponent; text is kept exactly, line breaks
included.  Blank lines are no data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmart.sources.csv_files import CORRUPT, CsvRead
from fieldmart.sources.tables import TableStore

WHOLE = r"^-?[0-9]+\z"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
PATTERNS = {"bigint": WHOLE, "double": NUMBER}


def _typed(text: Column, type_name: str) -> tuple[Column, Column]:
    """A field's value, and whether its text is of the type."""
    if type_name == "string":
        return text, F.lit(True)
    if type_name not in PATTERNS:
        raise ValueError(f"a CSV schema takes string, bigint and double, not {type_name}")
    value = text.try_cast(type_name)
    readable = text.rlike(PATTERNS[type_name]) & value.isNotNull()
    if type_name == "double":
        readable &= F.abs(value) < float("inf")
    return value, text.isNull() | readable


def parse(
    spark: SparkSession,
    paths: list[str],
    schema: T.StructType,
    separator: str = ",",
    header: bool = True,
    null_text: str = "NA",
) -> DataFrame:
    """Every data line of the files: ``row`` in the types of ``schema``, ``file``, ``line``, ``problem``.

    ``problem`` is NULL for lines that fit.  ``line`` is a misfit's text: as it stands in the file if its
    number of fields is wrong, else written anew from its fields.
    """
    names = [f"field_{place}" for place in range(len(schema))]
    fields = [T.StructField(name, T.StringType()) for name in (*names, CORRUPT)]
    raw = (
        spark.read.schema(T.StructType(fields))
        .option("header", header)
        .option("sep", separator)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(paths)
    )
    values, problems = [], []
    for name, field in zip(names, schema):
        text = F.when(~F.col(name).isin("", null_text), F.col(name))
        value, fits = _typed(text, field.dataType.simpleString())
        values.append(value.alias(field.name))
        problems.append(F.when(~fits, F.lit(field.name)))
    problem = F.when(F.col(CORRUPT).isNotNull(), F.lit("fields")).otherwise(
        F.nullif(F.concat_ws(", ", *problems), F.lit(""))
    )
    as_read = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rewritten = F.to_csv(F.struct(*names), {"sep": separator, "escape": '"', **as_read})
    return raw.select(
        F.struct(*values).alias("row"),
        F.input_file_name().alias("file"),
        problem.alias("problem"),
        F.when(problem.isNotNull(), F.coalesce(CORRUPT, rewritten)).alias("line"),
    )


def split(parsed: DataFrame) -> CsvRead:
    """The rows that fit the schema, and the quarantine ``file, problem, line``."""
    return CsvRead(
        rows=parsed.where("problem IS NULL").select("row.*"),
        quarantine=parsed.where("problem IS NOT NULL").select("file", "problem", "line"),
    )


def load(
    store: TableStore,
    table: str,
    paths: list[str],
    schema: T.StructType,
    separator: str = ",",
    header: bool = True,
    null_text: str = "NA",
) -> DataFrame:
    """Replace ``table`` with the lines that fit, and ``<table>_csv_quarantine`` with the others.

    The parsed lines are kept on the executors until both tables are written, so each file is parsed
    once.  The quarantine is written first: a table is never newer than its quarantine.
    """
    parsed = parse(store.spark, paths, schema, separator, header, null_text).persist()
    try:
        read = split(parsed)
        origin = {"csv_file_paths": ",".join(paths), "num_source_files": str(len(paths))}
        store.replace(f"{table}_csv_quarantine", read.quarantine, origin=origin)
        return store.version(store.replace(table, read.rows, origin=origin))
    finally:
        parsed.unpersist()
