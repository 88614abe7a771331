"""The event catalog's save modes, and a nightly refresh that is stopped and started again."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from storepulse.plans.refresh import published_rows, refresh_lake
from storepulse.plans.reports import build_reports
from storepulse.sources.catalog import load_event_catalog, replace_load
from storepulse.sources.journal import RunJournal
from storepulse.sources.lake import Inputs, ShopDatabase
from storepulse.sources.schemas import LOG_LINES
from storepulse.sources.sinks import CatalogSink, JdbcSink, jdbc_overwrite
from tests.compare import multiset
from tests.fixtures import frames

# Messages made up for the test: two valid ones, a copy of the first, and a broken line.
ARRIVED = dt.datetime(2016, 10, 3, 12)
FIRST_NIGHT = [("user_pay", 0, 1, ARRIVED, "1,2,2016-10-03 11:00:00"), ("user_pay", 0, 1, ARRIVED, "1,2,2016-10-03 11:00:00"),
               ("user_view", 0, 1, ARRIVED, ",3,2016-10-03 11:30:00"), ("user_view", 0, 2, ARRIVED, "no event")]
SECOND_NIGHT = [*FIRST_NIGHT, ("user_pay", 1, 1, ARRIVED, "9,1,2016-10-04 08:00:00")]
STEPS = ("feed_messages", "user_pay", "user_view", "quarantine", "shop_info", "reports", "done")


@pytest.fixture()
def database():
    return f"lake_{uuid.uuid4().hex}"


@pytest.fixture()
def inputs(spark):
    pay, views, shops = frames(spark)
    return Inputs(pay, views, shops)


@pytest.fixture()
def shops_db(inputs):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    jdbc_overwrite(inputs.shop_info, url, "shop_info")
    return ShopDatabase(url, properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})


def events(inputs):
    return multiset([("user_pay", *r) for r in inputs.user_pay.collect()] +
                    [("user_view", *r) for r in inputs.user_view.collect()])


def test_each_save_mode_on_existing_tables(spark, inputs, database):
    once = events(inputs)
    assert multiset(load_event_catalog(spark, inputs, database, "error").collect()) == once
    assert multiset(load_event_catalog(spark, inputs, database).collect()) == once
    with pytest.raises(ValueError):
        load_event_catalog(spark, inputs, database, "error")
    assert multiset(load_event_catalog(spark, inputs, database, "ignore").collect()) == once
    assert multiset(load_event_catalog(spark, inputs, database, "append").collect()) == once + once
    assert multiset(load_event_catalog(spark, inputs, database, "overwrite").collect()) == once
    with pytest.raises(ValueError):
        load_event_catalog(spark, inputs, database, "merge")


def test_a_table_without_loads_is_not_overwritten(spark, inputs, database):
    spark.sql(f"CREATE DATABASE {database}")
    inputs.user_pay.write.saveAsTable(f"{database}.user_pay")
    with pytest.raises(ValueError):
        replace_load(inputs.user_pay.limit(1), f"{database}.user_pay", "feed-1")
    assert spark.table(f"{database}.user_pay").count() == inputs.user_pay.count()


def expected_rows(spark, inputs, payments, views, database):
    """The reports over the history and the given new events, published on their own."""
    pay = inputs.user_pay.unionByName(spark.createDataFrame(payments, inputs.user_pay.schema))
    seen = inputs.user_view.unionByName(spark.createDataFrame(views, inputs.user_view.schema))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    sink = CatalogSink(database)
    for name, report in build_reports(Inputs(pay, seen, inputs.shop_info)).items():
        sink.replace(name, report)
    return multiset(published_rows(spark, sink).collect())


def test_stop_after_every_step_and_rerun(spark, inputs, shops_db, database, tmp_path, monkeypatch):
    """Each call does one more step, but stops before the journal learns of it."""
    load_event_catalog(spark, inputs, database)
    feed = spark.createDataFrame(FIRST_NIGHT, LOG_LINES)
    mark = RunJournal._mark
    for stop in STEPS:
        def stopping(journal, step):
            if step == stop:
                raise KeyboardInterrupt
            mark(journal, step)

        monkeypatch.setattr(RunJournal, "_mark", stopping)
        with pytest.raises(KeyboardInterrupt):
            refresh_lake(spark, feed, shops_db, database, str(tmp_path / "journal"))
    monkeypatch.setattr(RunJournal, "_mark", mark)
    found = multiset(refresh_lake(spark, feed, shops_db, database, str(tmp_path / "journal")).collect())
    new_payment = (1, 2, dt.datetime(2016, 10, 3, 11))
    new_view = (None, 3, dt.datetime(2016, 10, 3, 11, 30))
    assert found == expected_rows(spark, inputs, [new_payment], [new_view], f"{database}_expected")
    assert spark.table(f"{database}.user_pay").count() == inputs.user_pay.count() + 1
    assert spark.table(f"{database}.user_view").count() == inputs.user_view.count() + 1
    assert [r.reason for r in spark.table(f"{database}.quarantine").collect()] == ["fields"]


def test_later_nights_add_only_new_messages(spark, inputs, shops_db, database, tmp_path):
    load_event_catalog(spark, inputs, database)
    journal = str(tmp_path / "journal")
    sink = JdbcSink(shops_db.url)
    for feed in (FIRST_NIGHT, FIRST_NIGHT, SECOND_NIGHT):
        rows = refresh_lake(spark, spark.createDataFrame(feed, LOG_LINES), shops_db, database, journal, sink)
    new = [(1, 2, dt.datetime(2016, 10, 3, 11)), (9, 1, dt.datetime(2016, 10, 4, 8))]
    view = (None, 3, dt.datetime(2016, 10, 3, 11, 30))
    assert multiset(rows.collect()) == expected_rows(spark, inputs, new, [view], f"{database}_expected")
    assert spark.table(f"{database}.quarantine").count() == 1
