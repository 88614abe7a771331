"""Streams whose first batches have nothing to count, and rules at their exact limits.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from storepulse.functions.feed import parse_messages
from storepulse.operators.graph import connected_components
from storepulse.plans.sessions import view_pay_attribution
from storepulse.sources.schemas import TABLES
from storepulse.streaming import jobs, sessions

NOON = dt.datetime(2016, 11, 5, 12)
EVENTS = "topic string, user_id long, shop_id long, time_stamp timestamp_ntz, arrived_at timestamp_ntz"


def test_sessions_start_after_a_batch_without_views(spark, tmp_path):
    path = str(tmp_path / "sessions")
    views = spark.createDataFrame([("user_view", 1, 2, NOON, NOON)], EVENTS)
    sessions.merge_session_batch(views.limit(0), 0, path)
    assert sessions.read_sessions(spark, path).count() == 0
    sessions.merge_session_batch(views, 1, path)
    assert [tuple(r) for r in sessions.read_sessions(spark, path).collect()] == [(1, NOON, NOON, 1, 1)]


def test_rollup_goes_on_after_a_batch_without_users(spark, tmp_path):
    for batch, user in enumerate((None, 5, 5)):
        rows = spark.createDataFrame([("user_pay", user, 2, NOON, NOON)], EVENTS)
        jobs.merge_into_rollup(rows, batch, str(tmp_path))
    assert [tuple(r) for r in jobs.read_daily_rollup(spark, str(tmp_path)).collect()] == [
        ("user_pay", 2, NOON.date(), 3, 1, NOON)]


def test_streams_without_a_counted_event_are_empty(spark, tmp_path):
    for read in (jobs.read_window_views, jobs.read_daily_shop_counts, jobs.read_feed_progress):
        assert read(spark, str(tmp_path / "nothing")).count() == 0


def test_a_view_just_outside_the_window_does_not_count(spark):
    log = "user_id long, shop_id long, time_stamp timestamp_ntz"
    pay = spark.createDataFrame([(1, 1, NOON), (2, 1, NOON)], log)
    views = spark.createDataFrame([(1, 1, NOON - dt.timedelta(hours=2)), (2, 1, NOON - dt.timedelta(seconds=7200.5))], log)
    assert view_pay_attribution(pay, views).select("payments", "attributed").first() == (2, 1)


def test_a_line_separator_after_the_time_is_rejected(spark):
    rows = [("user_pay", 0, i, NOON, f"1,2,2016-11-05 12:00:00{end}") for i, end in enumerate(("", "\u0085"))]
    parsed = parse_messages(spark.createDataFrame(rows, TABLES["log_lines"])).orderBy("seq").collect()
    assert [r.reason for r in parsed] == [None, "time"]


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 400)], "src long, dst long")
    assert {r.component for r in connected_components(chain).collect()} == {1}
