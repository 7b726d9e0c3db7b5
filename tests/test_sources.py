"""Table store, CSV loading and archive handling: round trips and failure behaviour."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fieldmart.plans.tickets import upsert_tickets
from fieldmart.sources.replication import append_new_rows, range_predicates
from fieldmart.sources.tables import TableStore


@pytest.fixture()
def store(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    return TableStore(spark, root=root, database=f"t{os.path.basename(root).replace('-', '_')}")


def test_replace_is_idempotent_and_keeps_old_rows_on_failure(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    meta = store.replace("things", df)
    assert meta["num_rows"] == 3 and meta["column_count"] == 2
    store.replace("things", df)
    assert sorted(store.table("things").collect()) == sorted(df.collect())
    failing = df.select("k", F.when(F.col("k") == 2, F.raise_error("boom")).otherwise(F.col("v")).alias("v"))
    with pytest.raises(Exception):
        store.replace("things", failing)
    assert sorted(store.table("things").collect()) == sorted(df.collect())


def test_copy_is_independent_and_self_copy_keeps_rows(spark, store):
    src = spark.createDataFrame([(1, "a"), (3, None)], "k int, v string")
    store.replace("source_t", src)
    store.copy("source_t", "copy_t")
    store.replace("source_t", spark.createDataFrame([(9, "z")], "k int, v string"))
    assert sorted(store.table("copy_t").collect(), key=str) == sorted(src.collect(), key=str)
    store.copy("copy_t", "copy_t")
    assert sorted(store.table("copy_t").collect(), key=str) == sorted(src.collect(), key=str)
    prof = {r.table_name: r for r in store.profile(["copy_t"]).collect()}
    assert prof["copy_t"].num_rows == 2 and prof["copy_t"].column_count == 2


def test_a_stop_at_any_step_of_a_replacement_leaves_a_readable_table(spark, store, monkeypatch):
    old, new = spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([("a", 2)], "v string, k int")
    store.replace("things", old)

    class Stopped(BaseException):
        pass

    run, outcomes = store.spark.sql, set()
    for steps in range(12):
        left = iter(range(steps))

        def stopping(statement, *args, **kwargs):
            if next(left, None) is None:
                raise Stopped
            return run(statement, *args, **kwargs)

        monkeypatch.setattr(spark, "sql", stopping)
        try:
            store.replace("things", new if steps % 2 else old)
        except Stopped:
            pass
        monkeypatch.setattr(spark, "sql", run)
        outcomes.add(tuple(map(tuple, store.table("things").collect())))
    assert outcomes == {((1,),), (("a", 2),)}


def test_loads_with_different_columns_side_by_side(spark, store):
    frames = [spark.range(n + 1).selectExpr(*[f"id AS c{i}" for i in range(n + 1)]) for n in range(4)]
    with ThreadPoolExecutor(4) as pool:
        for _ in range(3):
            list(pool.map(lambda df: store.replace("shared", df), frames))
    found = store.table("shared")
    assert found.count() == len(found.columns)


def test_profile_counts_rows_and_columns_of_each_table(spark, store):
    folder = tempfile.mkdtemp(prefix="profiled-", dir="/tmp")
    spark.range(5).repartition(3).write.parquet(f"{folder}/a")
    spark.createDataFrame([], "x int, y string").write.parquet(f"{folder}/b")
    rows = store.profile_files({n: spark.read.parquet(f"{folder}/{n}") for n in "ab"}).collect()
    assert {(r.table_name, r.num_rows, r.column_count) for r in rows} == {("a", 5, 1), ("b", 0, 2)}


EVENT = "event_id bigint, received int, v string"


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_growing_source_is_copied_without_gaps_or_repeats(spark, store):
    first = [(1, 10, "a"), (5, 20, "b"), (5, 20, "b"), (6, None, "c")]
    # Stored late under a small key, delivered again, and again at no known time.
    second = first + [(2, 30, "d"), (5, 30, "b"), (6, None, "c")]
    third = second + [(2, 30, "d"), (3, 40, None)]
    for rows in (first, second, second, third, third):
        source = spark.createDataFrame(rows, EVENT)
        copied = append_new_rows(store, source, "ev", "received", "src")
        assert _sorted(copied) == _sorted(source)


def test_copy_makes_good_a_half_finished_commit_and_a_replaced_target(spark, store):
    rows = [(k, 10 * k, "x") for k in range(1, 7)]
    append_new_rows(store, spark.createDataFrame(rows[:2], EVENT), "ev", "received", "src")
    # A stopped run left the later rows but not 3 and 4, and recorded nothing.
    store.append("ev", spark.createDataFrame(rows[4:], EVENT))
    source = spark.createDataFrame(rows, EVENT)
    assert _sorted(append_new_rows(store, source, "ev", "received", "src")) == rows
    store.replace("ev", spark.createDataFrame(rows[3:4], EVENT))
    assert _sorted(append_new_rows(store, source, "ev", "received", "src")) == rows


def test_tickets_merge_to_the_latest_version_in_any_order(spark, store):
    versions = "ticket_id bigint, updated_at int, status string"
    batches = [[(1, 5, "open"), (2, None, "new")], [(1, 9, "closed"), (2, 3, "open")], [(3, 1, "new"), (1, 7, "held")]]
    for name, order in (("forward", [0, 1, 2, 2]), ("backward", [2, 1, 0])):
        for i in order:
            merged = upsert_tickets(store, name, spark.createDataFrame(batches[i], versions))
        assert _sorted(merged) == [(1, 9, "closed"), (2, 3, "open"), (3, 1, "new")]


@pytest.mark.parametrize("low, high, parts", [(1, 100, 4), (5, 5, 8), (-3, 3, 3), (1, 3, 10)])
def test_range_predicates_cover_every_key_once(spark, low, high, parts):
    keys = spark.createDataFrame([(k,) for k in [None, *range(low - 2, high + 3)]], "id bigint")
    ranges = range_predicates("id", low, high, parts)
    read = [r.id for where in ranges for r in keys.where(where).collect()]
    assert sorted(read, key=str) == sorted((r.id for r in keys.collect()), key=str)


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()
