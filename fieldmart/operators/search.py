"""Case-insensitive substring search over chosen columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def search_rows(df: DataFrame, term: str, columns: list[str] | None = None) -> DataFrame:
    """Rows where any chosen column, written as text, contains ``term`` ignoring case.

    Both sides are lower-cased with Unicode rules; there is no trimming or accent
    folding.  NULL values never match, and an empty term matches every row.  The
    predicate is a plain filter, so it runs inside the scan's generated code.
    """
    if term == "":
        return df
    fields = {f.name: f for f in df.schema.fields}
    chosen = columns or df.columns
    needle = F.lit(term.lower())
    conds = [
        F.coalesce(F.lower(_as_text(fields[c])).contains(needle), F.lit(False)) for c in chosen
    ]
    return df.where(reduce(lambda a, b: a | b, conds))
