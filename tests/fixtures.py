"""A hand-built set of shops, payments and views with known answers.

The rows are made up for the tests.  They cover repeat payers, both edges of
a date range, one date in two years, a shop without a baseline-day payment,
ISO week 53 in January, a NULL user, a NULL view time, an index above 100%,
a city outside the ranked segment, a NULL payment time, a NULL score, a shop
without events and a shop id missing from the dimension.
"""

from __future__ import annotations

import datetime as dt

from storepulse.sources.schemas import EVENT_LOG, SHOP_INFO

SHOPS = [
    (1, "北京", 10, "奶茶", 1, 10, 5),
    (2, "上海", 21, "奶茶", 1, 20, 3),
    (3, "深圳", 755, "中式快餐", 2, 15, 4),
    (4, "杭州", 571, "奶茶", 1, 8, 4),
    (5, "广州", 20, "奶茶", 1, 12, None),
    (6, "北京", 10, "奶茶", 1, 9, 2),
]


def _t(text):
    return None if text is None else dt.datetime.fromisoformat(text)


PAYMENTS = [
    (1, 1, "2016-10-01 09:00:00"), (1, 1, "2016-10-01 18:00:00"), (2, 1, "2016-10-01 23:59:59"),
    (1, 1, "2016-10-02 00:00:00"), (3, 1, "2016-10-31 23:59:59"), (3, 1, "2016-11-01 00:00:00"),
    (1, 2, "2016-10-02 12:00:00"), (4, 2, "2016-10-02 13:00:00"),
    (5, 3, "2016-10-01 10:00:00"), (5, 3, "2016-10-03 10:00:00"), (5, 3, "2016-10-03 11:00:00"),
    (None, 3, "2016-10-03 12:00:00"),
    (6, 4, "2016-10-01 08:00:00"), (6, 4, None),
    (7, 5, "2016-10-05 08:00:00"),
    (8, 99, "2016-10-01 08:00:00"),
]

VIEWS = [
    (1, 1, "2015-10-01 10:00:00"), (1, 1, "2016-10-01 10:00:00"), (2, 1, "2016-10-01 11:00:00"),
    (2, 1, "2016-10-02 10:00:00"), (3, 1, "2016-10-02 11:00:00"), (4, 1, "2016-10-02 12:00:00"),
    (1, 2, "2016-01-01 10:00:00"), (1, 2, "2016-01-01 11:00:00"),
    (5, 3, "2016-02-01 10:00:00"), (5, 3, "2016-10-01 10:00:00"), (5, 3, None),
    (8, 99, "2016-10-01 10:00:00"),
]


def frames(spark):
    shops = spark.createDataFrame(SHOPS, SHOP_INFO)
    pay = spark.createDataFrame([(u, s, _t(t)) for u, s, t in PAYMENTS], EVENT_LOG)
    views = spark.createDataFrame([(u, s, _t(t)) for u, s, t in VIEWS], EVENT_LOG)
    return pay, views, shops
