"""Operators that split a key by day must give the same answer as an unsplit pass."""

from __future__ import annotations

import datetime as dt

from storepulse.operators.asof import latest_event_at_or_before
from storepulse.operators.sessions import sessionize

T = dt.datetime


def test_session_crosses_midnight_and_splits_on_long_pauses(spark):
    # Made-up views of one heavy user and one light user.
    rows = [(1, 10, T(2016, 10, 1, 23, 50)), (1, 11, T(2016, 10, 2, 0, 15)), (1, 10, T(2016, 10, 2, 0, 45)),
            (1, 12, T(2016, 10, 2, 1, 16)), (1, None, T(2016, 10, 2, 1, 16)), (1, 10, T(2016, 10, 5, 9, 0)),
            (2, 10, T(2016, 10, 1, 12, 0)), (2, 10, T(2016, 10, 1, 12, 30)), (None, 10, T(2016, 10, 1, 12, 0)),
            (2, 10, None)]
    df = spark.createDataFrame(rows, "user_id long, shop_id long, time_stamp timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == [(1, T(2016, 10, 1, 23, 50), T(2016, 10, 2, 0, 45), 3, 2),
                   (1, T(2016, 10, 2, 1, 16), T(2016, 10, 2, 1, 16), 2, 1),
                   (1, T(2016, 10, 5, 9, 0), T(2016, 10, 5, 9, 0), 1, 1),
                   (2, T(2016, 10, 1, 12, 0), T(2016, 10, 1, 12, 30), 2, 1)]


def test_latest_event_can_be_days_earlier(spark):
    # Made-up payments (probes) and views (events) of two (user, shop) keys.
    probes = spark.createDataFrame([(1, 1, T(2016, 10, 5, 12)), (1, 1, T(2016, 10, 1, 9)),
                                    (1, 1, T(2016, 10, 1, 10)), (2, 1, T(2016, 10, 3, 8))],
                                   "user_id long, shop_id long, paid_at timestamp_ntz")
    events = spark.createDataFrame([(1, 1, T(2016, 10, 1, 10)), (1, 1, T(2016, 10, 1, 11)),
                                    (1, 1, T(2016, 10, 1, 10)), (2, 1, T(2016, 10, 3, 9)),
                                    (2, 2, T(2016, 10, 1, 1))],
                                   "user_id long, shop_id long, time_stamp timestamp_ntz")
    got = sorted(tuple(r) for r in latest_event_at_or_before(probes, events, ["user_id", "shop_id"],
                                                             "paid_at", "time_stamp", "last").collect())
    assert got == [(1, 1, T(2016, 10, 1, 9), None), (1, 1, T(2016, 10, 1, 10), T(2016, 10, 1, 10)),
                   (1, 1, T(2016, 10, 5, 12), T(2016, 10, 1, 11)), (2, 1, T(2016, 10, 3, 8), None)]
