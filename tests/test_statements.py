"""The statement table: one month written again replaces that month only."""

from __future__ import annotations

import datetime as dt

from storepulse.plans.statements import monthly_statements, read_statements, write_statements
from storepulse.sources.lake import Inputs
from tests.compare import multiset
from tests.fixtures import frames

OCTOBER = dt.date(2016, 10, 1)


def test_one_month_is_replaced(spark, tmp_path):
    pay, views, shops = frames(spark)
    path = str(tmp_path / "statements")
    write_statements(Inputs(pay, views, shops), path)
    old = read_statements(spark, path).collect()
    assert multiset(old) == multiset(monthly_statements(Inputs(pay, views, shops)).collect())
    late = spark.createDataFrame([(77, 1, dt.datetime(2016, 10, 9)), (78, 1, dt.datetime(2016, 11, 9))], pay.schema)
    inputs = Inputs(pay.unionByName(late), views, shops)
    write_statements(inputs, path, OCTOBER)
    new = [r for r in monthly_statements(inputs).collect() if r.month_start == OCTOBER]
    assert multiset(read_statements(spark, path).collect()) == multiset(
        new + [r for r in old if r.month_start != OCTOBER])
    write_statements(Inputs(pay.limit(0), views, shops), path, OCTOBER)
    assert multiset(read_statements(spark, path).collect()) == multiset(r for r in old if r.month_start != OCTOBER)


def test_new_payers_add_up_to_all_payers(spark, tmp_path):
    pay, views, shops = frames(spark)
    found = {}
    for r in monthly_statements(Inputs(pay, views, shops)).collect():
        found[r.shop_id] = found.get(r.shop_id, 0) + r.new_payers
    assert found == {1: 3, 2: 2, 3: 1, 4: 1, 5: 1}
