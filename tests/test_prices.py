"""The history of shop prices: exports added in order, again, and with prices that come back."""

from __future__ import annotations

import datetime as dt

from storepulse.plans.shops import record_price_export, turnover_at_payment_price
from storepulse.sources.schemas import EVENT_LOG
from storepulse.sources.sinks import ParquetSink
from tests.compare import multiset

D = dt.date
# Made-up prices: shop 1 changes and changes back, 2 loses its price, 3 stays, 4 comes later.
EXPORTS = [(D(2016, 1, 1), [(1, 5), (2, 8), (3, None)]), (D(2016, 2, 1), [(1, 6), (2, None), (3, None)]),
           (D(2016, 3, 1), [(1, 5), (2, None), (3, None), (4, 9)])]
VERSIONS = [(1, D(2016, 1, 1), D(2016, 1, 31), 5), (1, D(2016, 2, 1), D(2016, 2, 29), 6), (1, D(2016, 3, 1), None, 5),
            (2, D(2016, 1, 1), D(2016, 1, 31), 8), (2, D(2016, 2, 1), None, None), (3, D(2016, 1, 1), None, None),
            (4, D(2016, 3, 1), None, 9)]


def test_a_price_change_affects_later_payments_only(spark, tmp_path):
    sink = ParquetSink(str(tmp_path))
    paid = [(1, 1, dt.datetime(2016, 1, 31, 23, 59, 59)), (None, 1, dt.datetime(2016, 2, 1)), (1, 1, dt.datetime(2016, 2, 1)),
            (1, 2, dt.datetime(2016, 5, 1)), (1, 1, None), (1, 1, dt.datetime(2015, 1, 1)), (1, 9, dt.datetime(2016, 5, 1))]
    pay = spark.createDataFrame(paid, EVENT_LOG)
    exports = [(day, spark.createDataFrame(rows, "shop_id long, price int")) for day, rows in EXPORTS]
    for i, (day, export) in enumerate(exports):
        versions = record_price_export(spark, export, day, sink, first=i == 0)
    assert multiset(versions.collect()) == multiset(VERSIONS)
    for day, export in exports:
        versions = record_price_export(spark, export, day, sink)
    assert multiset(versions.collect()) == multiset(VERSIONS)
    found = {(r.shop_id, r.valid_from): (r.payments, r.turnover) for r in turnover_at_payment_price(pay, versions).collect()}
    assert len(found) == len(VERSIONS)
    assert {k: v for k, v in found.items() if v[0]} == {
        (1, D(2016, 1, 1)): (1, 5), (1, D(2016, 2, 1)): (2, 12), (2, D(2016, 2, 1)): (1, None)}
