"""Validation rules of feed messages, one made-up line per rule."""

from __future__ import annotations

import datetime as dt

from storepulse.plans import feed
from storepulse.sources.schemas import LOG_LINES

T0 = dt.datetime(2016, 11, 2, 10, 0, 0, 500000)

# Made-up feed lines: (value, expected reason or None when valid, parsed fields).
CASES = [
    ("1001,7,2016-11-01 10:00:00", None, (1001, 7, dt.datetime(2016, 11, 1, 10))),
    (" 1001\t, 7 ,2016-11-01 10:00:00\r", None, (1001, 7, dt.datetime(2016, 11, 1, 10))),
    (",7,2016-11-01 10:00:00", None, (None, 7, dt.datetime(2016, 11, 1, 10))),
    ("0012,007,2016-11-01 10:00:00", None, (12, 7, dt.datetime(2016, 11, 1, 10))),
    (None, "null", None),
    ("", "fields", None),
    ("1001,7,2016-11-01 10:00:00,", "fields", None),
    ("1001,7", "fields", None),
    ("user_id,shop_id,time_stamp", "user", None),
    ("99999999999999999999,7,2016-11-01 10:00:00", "user", None),
    ("-5,7,2016-11-01 10:00:00", "user", None),
    ("1001,１８４,2016-11-01 10:00:00", "shop", None),
    ("1001,NaN,2016-11-01 10:00:00", "shop", None),
    ("1001,,2016-11-01 10:00:00", "shop", None),
    ("1001,7,2016-11-31 10:00:00", "time", None),
    ("1001,7,2016/11/01 10:00:00", "time", None),
    ("1001,7,2016-11-01T10:00:00", "time", None),
    ("1001,7,2016-11-01 24:00:00", "time", None),
    ("1001,7,2016-11-01 10:00:60", "time", None),
    ("1001,7,2016-11-01 10:00", "time", None),
]


def test_each_rule(spark):
    rows = [("user_pay", 0, i, T0, v) for i, (v, _, _) in enumerate(CASES)]
    rows.append(rows[0])  # a redelivery of the first message
    df = spark.createDataFrame(rows, LOG_LINES)
    valid = {r.seq: (r.user_id, r.shop_id, r.time_stamp) for r in feed.valid_events(df).collect()}
    rejected = {r.seq: r.reason for r in feed.rejected_messages(df).collect()}
    assert not set(valid) & set(rejected)
    assert len(valid) + len(rejected) == len(CASES)
    for i, (_, reason, parsed) in enumerate(CASES):
        if reason is None:
            assert valid[i] == parsed, CASES[i]
        else:
            assert rejected[i] == reason, CASES[i]
