"""Preparing text for language-model training: cleaning, de-duplication, packing, search.

Each module holds one operator as plain functions of DataFrames, and a ``run_*`` function
of ``(spark, tables_dir)`` that applies it to a whole input table.  Row-wise text work
runs in Arrow batches inside Spark tasks; everything that compares, counts or orders rows
across the corpus is a Spark join, aggregation or sort.
"""
