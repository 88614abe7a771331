"""Paths from views to payments against a plain search."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from storepulse.plans.sessions import view_payment_paths

EVENTS = "user_id long, shop_id long, time_stamp timestamp_ntz"


def plain_paths(pay, views, shops):
    def known(rows):
        return [r for r in rows if r[0] is not None and r[2] is not None and shops.get(r[1]) is not None]

    pay, views, found = known(pay), known(views), Counter()
    for user, shop, time in pay:
        before = max((t for u, _, t in pay if u == user and t < time), default=dt.datetime.min)
        path = []
        for _, code in sorted((t, s) for u, s, t in views
                              if u == user and before < t <= time and time - t <= dt.timedelta(days=30)):
            if not path or path[-1] != shops[code]:
                path.append(shops[code])
        found[">".join(map(str, path)), shops[shop]] += 1
    return found


def test_paths_match_a_plain_search(spark):
    rng = random.Random(5)
    shops = {1: 1, 2: 1, 3: 2, 4: 3, 5: None}
    table = spark.createDataFrame(list(shops.items()), "shop_id long, cate_3_code int")

    def events(count):  # few different times, so that many are equal, at midnight or exactly 30 days apart
        start = dt.datetime(2016, 1, 1)
        return [(rng.choice([1, 2, 3, 4, None]), rng.choice([1, 2, 3, 4, 5, 6, None]),
                 rng.choice([None] + [start + dt.timedelta(days=10 * rng.randrange(30), hours=12 * rng.randrange(3))] * 9))
                for _ in range(count)]

    for n_pay, n_views in ((60, 300), (15, 200), (5, 0), (0, 5)):
        pay, views = events(n_pay), events(n_views)
        got = view_payment_paths(spark.createDataFrame(pay, EVENTS), spark.createDataFrame(views, EVENTS), table).collect()
        assert {(r.path, r.paid_category): r.payments for r in got} == plain_paths(pay, views, shops)
