"""Final hourly counts: any order of files, batches and restarts, against a plain count."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from fieldmart.plans.inputs import table_path
from fieldmart.session import new_run_id
from fieldmart.sources.tables import TableStore
from fieldmart.streaming.final_hours import final_hourly_event_counts, run_final_hourly_event_counts
from tests.conftest import tables_dir

SCHEMA = "event_id bigint, event_name string, occurred_at timestamp_ntz, received_at timestamp_ntz"


def plain_count(rows: list[tuple], allowed_days: int) -> list[tuple]:
    now = max(received for *_, received in rows)
    groups: dict = {}
    for event_id, name, occurred, received in rows:
        hour = occurred.replace(minute=0, second=0, microsecond=0)
        final_at = hour + dt.timedelta(hours=1, days=allowed_days)
        if received < final_at <= now:
            groups.setdefault((hour, name, final_at), set()).add(event_id)
    return sorted(((hour, name, len(ids), final_at) for (hour, name, final_at), ids in groups.items()), key=str)


def deliveries() -> list[tuple]:
    """Made-up events: some late within the allowance of 2 days, some too late, some delivered again."""
    random.seed(8)
    start, rows = dt.datetime(2023, 3, 1), []
    for event_id in range(120):
        occurred = start + dt.timedelta(minutes=random.randint(0, 600))
        for _ in range(random.choice([1, 1, 2, 3])):
            delay = dt.timedelta(hours=random.choice([0, 1, 30, 47, 49, 60]))
            rows.append((event_id, random.choice(["click", None]) if event_id % 9 else "view", occurred, occurred + delay))
    # The clock stands exactly where the hour from 1:00 becomes final.
    return [r for r in rows if r[3] <= start + dt.timedelta(days=2, hours=2)] + [
        (500, "view", start + dt.timedelta(hours=5), start + dt.timedelta(days=2, hours=2))
    ]


@pytest.mark.parametrize("order", ["by arrival", "reversed", "shuffled"])
def test_order_batches_and_restarts_change_nothing(spark, order):
    root = tempfile.mkdtemp(prefix="final-", dir="/tmp")
    store = TableStore(spark, root=root, database=f"f{new_run_id()}")
    rows = sorted(deliveries(), key=lambda r: r[3])
    if order != "by arrival":
        rows = rows[::-1] if order == "reversed" else random.sample(rows, len(rows))
    folder = os.path.join(root, "events")
    third = len(rows) // 3
    for first in (0, third, 2 * third):
        part = rows[first : first + third] if first < 2 * third else rows[first:]
        spark.createDataFrame(part, SCHEMA).repartition(2).write.mode("append").parquet(folder)
        found = final_hourly_event_counts(store, folder, f"{root}/state", 2, "hours", files_per_batch=1)
        known = rows[: first + len(part)]
        assert sorted(map(tuple, found.collect()), key=str) == plain_count(known, 2)
    again = final_hourly_event_counts(store, folder, f"{root}/state", 2, "hours")
    assert sorted(map(tuple, again.collect()), key=str) == plain_count(rows, 2)
    assert store.table("hours").count() == again.count()


def test_final_hours_of_the_events_table(spark):
    folder = tables_dir("sf0.01")
    events = spark.read.parquet(table_path(folder, "public_events"))
    rows = [tuple(r) for r in events.select("event_id", "event_name", "occurred_at", "received_at").collect()]
    found = run_final_hourly_event_counts(spark, folder)
    assert found.columns == ["window_start", "event_name", "n_events", "final_at"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_count(rows, 30)
