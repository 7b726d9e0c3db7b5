"""Loads under a given schema and replication in key ranges, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import types as T

from fieldmart.plans import loading
from fieldmart.plans.inputs import read_input
from fieldmart.sources import typed_csv
from fieldmart.sources.replication import balanced_cuts, cut_predicates, delivered_ranges, read_in_ranges
from fieldmart.sources.tables import TableStore
from tests.conftest import tables_dir

SCHEMA = T.StructType().add("id", "string").add("n", "long").add("x", "double")


@pytest.fixture()
def store(spark):
    root = tempfile.mkdtemp(prefix="loads-", dir="/tmp")
    return TableStore(spark, root=root, database=f"l{os.path.basename(root).replace('-', '_')}")


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_lines_are_rows_or_in_quarantine(spark, store):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    first = write(
        folder, "a.csv",
        'ID,N,X\na,1,1.5\n"two\r\nlines, ""quoted""",-7,2e3\n"",NA,\n"NA","",NA\n a ,+1,1\nb,1.0,1\nc,2,.5\n'
        'd,9223372036854775808,1\ne,1,2,3\nf,1\na,1,1.5\ng, 4,1\nh,4,1e999\n',
    )
    second = write(folder, "b.csv", "other,names,here\nz,5,-0.25\ny,many,x\n")
    rows = typed_csv.load(store, "birds", [first, second], SCHEMA)
    assert dict(rows.dtypes) == {"id": "string", "n": "bigint", "x": "double"}
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [("a", 1, 1.5), ('two\r\nlines, "quoted"', -7, 2000.0), (None, None, None), (None, None, None),
         ("a", 1, 1.5), ("z", 5, -0.25)], key=str)
    bad = store.table("birds_csv_quarantine").collect()
    assert sorted((os.path.basename(r.file), r.problem, r.line.strip("\n")) for r in bad) == [
        ("a.csv", "fields", "e,1,2,3"), ("a.csv", "fields", "f,1"), ("a.csv", "n", " a ,+1,1"),
        ("a.csv", "n", "b,1.0,1"), ("a.csv", "n", "d,9223372036854775808,1"), ("a.csv", "n", "g, 4,1"),
        ("a.csv", "x", "c,2,.5"), ("a.csv", "x", "h,4,1e999"), ("b.csv", "n, x", "y,many,x")]


def test_separator_header_and_null_text_are_given(spark, store):
    path = write(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "a.txt", "a;1;-\nNA;-;2\n")
    rows = typed_csv.load(store, "t", [path], SCHEMA, separator=";", header=False, null_text="-")
    assert sorted(map(tuple, rows.collect())) == [("NA", None, 2.0), ("a", 1, None)]
    with pytest.raises(ValueError):
        typed_csv.load(store, "t", [path], T.StructType().add("day", "date"))


def test_typed_checklists_are_the_inferred_ones_with_whole_counts(spark):
    typed = loading.run_load_checklists_with_schema(spark, tables_dir("sf0.01"))
    misfits = TableStore(spark).table("birds_csv_quarantine").count()
    inferred = loading.run_combine_checklist_csvs(spark, tables_dir("sf0.01"))
    ragged = TableStore(spark).table("birds_csv_quarantine").count()
    assert typed.columns == inferred.columns and dict(typed.dtypes)["HOW_MANY"] == "bigint"
    assert typed.count() + misfits == inferred.count() + ragged
    assert 0 < typed.count() <= inferred.count()


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_no_range_is_overloaded_by_clustered_keys(spark, parts):
    random.seed(6)
    keys = [random.randint(0, 50) for _ in range(900)] + [7] * 400 + [random.randint(0, 10**15) for _ in range(300)]
    source = spark.createDataFrame([(k, str(k)) for k in keys], "id bigint, v string")
    cuts = balanced_cuts(source, "id", parts)
    read = read_in_ranges(source, cut_predicates("id", cuts))
    assert sorted(r.id for r in read.collect()) == sorted(keys)
    ranges = delivered_ranges(read, "id", cuts).orderBy("range_number").collect()
    assert [r.range_number for r in ranges] == list(range(1, len(ranges) + 1)) and len(ranges) <= parts
    assert all(a.upper_key < b.lower_key for a, b in zip(ranges, ranges[1:]))
    for r in ranges:
        inside = [k for k in keys if r.lower_key <= k <= r.upper_key]
        assert r.num_rows == len(inside) <= 2 * len(keys) / parts + max(map(keys.count, set(inside)))


def test_ranges_of_an_empty_source_and_of_null_keys(spark):
    source = spark.createDataFrame([(None,), (3,), (3,)], "id bigint")
    for rows, total in ((source, 3), (source.where("false"), 0)):
        cuts = balanced_cuts(rows, "id", 4)
        assert read_in_ranges(rows, cut_predicates("id", cuts)).count() == total
        assert sum(r.num_rows for r in delivered_ranges(rows, "id", cuts).collect()) == total


def test_replicated_tables_hold_the_source_rows(spark):
    folder = tables_dir("odd")
    report = loading.run_replicate_in_key_ranges(spark, folder).collect()
    for table in loading.REPLICATED:
        source = read_input(spark, folder, table)
        copy = TableStore(spark).table(table)
        assert copy.schema == source.schema and copy.exceptAll(source).isEmpty() and source.exceptAll(copy).isEmpty()
        assert sum(r.num_rows for r in report if r.table_name == table) == source.count()
    single = loading.run_replicate_tickets(spark, folder)
    assert single.exceptAll(read_input(spark, folder, "public_tickets")).isEmpty()
