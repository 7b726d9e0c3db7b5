"""Comparing two tables row by row, whatever their columns are called and however they are typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Below this, every whole number has a double of its own.
EXACT_IN_DOUBLE = float(1 << 53)


def comparable(column: Column, data_type: T.DataType) -> Column:
    """Text that is the same for equal values of any type.

    Text stands for itself and whole numbers for their digits.  Values of other types carry a mark, so
    that they never equal text: 1.5 is not ``'1.5'``.
    """
    if isinstance(data_type, T.StringType):
        return F.concat(F.lit("="), column)
    if isinstance(data_type, T.IntegralType):
        return F.concat(F.lit("="), column.cast("string"))
    if isinstance(data_type, (T.FractionalType, T.DecimalType)):
        exact = column.try_cast("decimal(38,0)")
        fraction = F.concat(F.lit("number "), column.cast("double").cast("string"))
        whole = F.coalesce(exact == column, F.lit(False))
        text = F.when(whole, F.concat(F.lit("="), exact.cast("string"))).otherwise(fraction)
        if isinstance(data_type, T.DecimalType):
            return text
        # Most numbers fit a bigint exactly or are fractions, which is much faster to tell.
        short = column.try_cast("bigint")
        return (
            F.when(F.abs(column) >= EXACT_IN_DOUBLE, text)
            .when(short == column, F.concat(F.lit("="), short.cast("string")))
            .otherwise(fraction)
        )
    return F.concat(F.lit(f"{data_type.simpleString()} "), column.cast("string"))


def row_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every distinct row of two tables as ``row``, and how often each has it: ``in_first, in_second``.

    Columns pair by position.  ``row`` is an array of texts (see ``comparable``), NULL where the value is.
    """
    if len(first.columns) != len(second.columns):
        raise ValueError(f"{len(first.columns)} columns can't be compared with {len(second.columns)}")

    def rows(table: DataFrame, in_first: int) -> DataFrame:
        # Columns may repeat names, so they are renamed by position first.
        named = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
        texts = [comparable(F.col(f.name), f.dataType) for f in named.schema]
        return named.select(F.array(*texts).alias("row"), F.lit(in_first).alias("_in_first"))

    return (
        rows(first, 1).unionAll(rows(second, 0))
        .groupBy("row")
        .agg(F.sum("_in_first").alias("in_first"), F.sum(1 - F.col("_in_first")).alias("in_second"))
    )
