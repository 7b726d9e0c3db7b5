"""UNION ALL by column position with explicit type reconciliation.

Spark's ``union`` pairs columns by position but widens types its own way (it casts text
to numbers and rejects boolean with bigint).  Warehouse loads want the forgiving rule:
a position is text if any input holds text there, otherwise the widest type of a
simple ladder.  Names come from the first input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rank of each numeric-like type on the widening ladder boolean < bigint < double.
_NUMERIC_RANK = {
    "boolean": 0,
    "tinyint": 1,
    "smallint": 1,
    "int": 1,
    "bigint": 1,
    "float": 2,
    "double": 2,
}
_LADDER = {0: "boolean", 1: "bigint", 2: "double"}


def sql_type_name(dt: T.DataType) -> str:
    """Lower-case SQL name of a Spark type (``bigint``, ``double``, ``string``...)."""
    return dt.simpleString()


def common_type(types: list[str]) -> str:
    """The type one position takes in the stacked table.

    Text wins over everything; otherwise boolean < bigint < double, and date < timestamp.
    Decimals widen to double, nested types stay if they agree.  Any other mix falls back to text.
    """
    names = [t.lower() for t in types]
    if "<" in names[0] and len(set(names)) == 1:  # structs, arrays and maps of one type
        return types[0]
    if any(n == "string" or n.startswith("varchar") or n.startswith("char") for n in names):
        return "string"
    if all(n in ("date", "timestamp", "timestamp_ntz") for n in names):
        if all(n == "date" for n in names):
            return "date"
        return "timestamp_ntz" if all(n != "timestamp" for n in names) else "timestamp"
    ranks = []
    for n in names:
        if n.startswith("decimal"):
            ranks.append(2)
        elif n in _NUMERIC_RANK:
            ranks.append(_NUMERIC_RANK[n])
        else:
            return "string"
    return _LADDER[max(ranks)]


def _cast_to(c, source_type: str, target: str):
    if target == "string" and source_type == "boolean":
        # Keep booleans readable as the lenient flag reader expects.
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast(target)


def reconcile_schemas(frames: list[DataFrame]) -> list[tuple[int, list[str], list[str], str]]:
    """Per position: (position, names, type names, common type).

    Raises ``ValueError`` when the inputs do not all have the same number of columns.
    """
    widths = {len(df.columns) for df in frames}
    if len(widths) != 1:
        raise ValueError(f"cannot stack inputs with different column counts: {sorted(widths)}")
    out = []
    for pos in range(widths.pop()):
        fields = [df.schema.fields[pos] for df in frames]
        types = [sql_type_name(f.dataType) for f in fields]
        out.append((pos + 1, [f.name for f in fields], types, common_type(types)))
    return out


def union_by_position(frames: list[DataFrame]) -> DataFrame:
    """Stack DataFrames by column position, keeping duplicates.

    Output names come from the first input; each position is cast to its common type
    before the union, so the plan is a plain ``Union`` of projections with no shuffle.
    """
    if not frames:
        raise ValueError("union_by_position needs at least one input")
    plan = reconcile_schemas(frames)
    first_names = frames[0].columns
    aligned = []
    for df in frames:
        cols = []
        for (pos, _names, _types, target), field in zip(plan, df.schema.fields):
            src_type = sql_type_name(field.dataType)
            c = F.col(f"`{field.name}`")
            if src_type != target:
                c = _cast_to(c, src_type, target)
            cols.append(c.alias(first_names[pos - 1]))
        aligned.append(df.select(*cols))
    return reduce(DataFrame.union, aligned)


def schema_report(frames: list[DataFrame], spark: SparkSession) -> DataFrame:
    """Position-by-position report of two inputs' names and types and the common type."""
    if len(frames) != 2:
        raise ValueError("schema_report compares exactly two inputs")
    rows = [
        (pos, names[0], types[0], names[1], types[1], target, names[0].lower() == names[1].lower())
        for pos, names, types, target in reconcile_schemas(frames)
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("name_a", T.StringType()),
            T.StructField("type_a", T.StringType()),
            T.StructField("name_b", T.StringType()),
            T.StructField("type_b", T.StringType()),
            T.StructField("common_type", T.StringType()),
            T.StructField("same_name", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
