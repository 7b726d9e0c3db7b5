"""Credit for purchases on made-up events."""

from __future__ import annotations

import datetime as dt

from fieldmart.plans.attribution import purchase_attribution

SCHEMA = ("event_id bigint, user_id bigint, occurred_at timestamp_ntz, received_at timestamp_ntz, "
          "event_name string, properties string")


def event(number, user, day, name="view", ref=None, hour=0):
    at = dt.datetime(2023, 1, 1) + dt.timedelta(days=day, hours=hour)
    return number, user, at, at, name, None if ref is None else '{"ref":"%s","v":"1"} and more' % ref


def credits(spark, events):
    rows = purchase_attribution(spark.createDataFrame(events, SCHEMA)).collect()
    return {(r.purchase_month.month, r.ref): (round(r.credit, 9), r.n_purchases) for r in rows}


def test_credit_is_shared_within_the_window(spark):
    events = [
        event(1, 7, 0, ref="mail"), event(1, 7, 0, ref="mail"),  # delivered twice
        event(2, 7, 10, ref="mail"), event(3, 7, 10, ref="social"),
        event(4, 7, 30, "purchase"),  # exactly 30 days after the first visit
        event(5, 7, 40, "purchase", "search", hour=1),  # the visits of day 10 are an hour too old
        event(6, 8, 3, "purchase"), event(7, None, 3, "purchase", "mail"), event(8, 7, 90, "Purchase", "mail"),
    ]
    assert credits(spark, events) == {
        (1, "mail"): (round(2 / 3, 9), 1), (1, "social"): (round(1 / 3, 9), 1), (2, "search"): (1.0, 1), (1, None): (1.0, 1),
    }


def test_purchases_at_one_instant_and_visits_in_a_row(spark):
    visits = [event(n, 1, n % 5, ref="ab"[n % 2]) for n in range(20)]
    purchases = [event(100 + n, 1, 4, "purchase") for n in range(3)]
    assert credits(spark, visits + purchases) == {(1, "a"): (1.5, 3), (1, "b"): (1.5, 3)}
    assert credits(spark, []) == {}
