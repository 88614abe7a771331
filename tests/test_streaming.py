"""Streaming jobs: stopping and resuming changes nothing, results equal the batch definitions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from storepulse.plans import feed
from storepulse.sources.lake import read_parquet_table
from storepulse.streaming import jobs as streams
from storepulse.streaming.source import feed_stream
from tests.compare import multiset

PARTS = 4


@pytest.fixture(scope="module")
def feed_parts(sf001):
    table = pq.read_table(os.path.join(sf001, "log_lines.parquet"))
    size = -(-table.num_rows // PARTS)
    return [table.slice(i * size, size) for i in range(PARTS)]


def _land(folder, parts, start):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"part-{start + i:03d}.parquet"))
        time.sleep(0.05)


def _run_in_two_halves(spark, feed_parts, start, read):
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = f"{lake}/out", f"{lake}/checkpoint"
    table_dir = f"{lake}/log_lines.parquet"
    _land(table_dir, feed_parts[:2], 0)
    first = start(feed_stream(spark, lake, max_files_per_trigger=1), out, ckpt)
    for q in first if isinstance(first, list) else [first]:
        q.awaitTermination()
    _land(table_dir, feed_parts[2:], 2)
    second = start(feed_stream(spark, lake, max_files_per_trigger=1), out, ckpt)
    for q in second if isinstance(second, list) else [second]:
        q.awaitTermination()
    return read(out), lake


def test_ingest_resumes_without_loss_or_repeats(spark, feed_parts, sf001):
    result, lake = _run_in_two_halves(spark, feed_parts, streams.start_ingest,
                                      lambda out: streams.read_ingested(spark, out))
    expected = feed.valid_events(read_parquet_table(spark, sf001, "log_lines"))
    assert multiset(result.collect()) == multiset(expected.collect())
    quarantine = streams.read_quarantine(spark, f"{lake}/out")
    assert multiset(quarantine.collect()) == multiset(
        feed.rejected_messages(read_parquet_table(spark, sf001, "log_lines")).collect())


def test_daily_counts_do_not_depend_on_batches(spark, feed_parts, sf001):
    result, _ = _run_in_two_halves(spark, feed_parts, streams.start_daily_shop_counts,
                                   lambda out: streams.read_daily_shop_counts(spark, out))
    whole = streams.daily_counts_partial(feed.valid_events(read_parquet_table(spark, sf001, "log_lines"))) \
        .drop("last_arrival")
    assert multiset(result.collect()) == multiset(whole.collect())


def test_rollup_merge_equals_one_pass(spark, feed_parts, sf001):
    result, lake = _run_in_two_halves(spark, feed_parts, streams.start_daily_rollup,
                                      lambda out: streams.read_daily_rollup(spark, out))
    from storepulse.plans.feed import DAILY_ROLLUP_MERGE_SQL
    from tests.compare import duckdb_rows
    _, expected = duckdb_rows(DAILY_ROLLUP_MERGE_SQL, sf001)
    assert multiset(result.collect()) == multiset(expected)


def test_sessions_resume_and_merge_across_batches(spark, feed_parts, sf001):
    result, _ = _run_in_two_halves(spark, feed_parts, streams.start_view_sessions,
                                   lambda out: streams.read_view_sessions(spark, out))
    from storepulse.plans.feed import STREAM_VIEW_SESSIONS_SQL
    from tests.compare import duckdb_rows
    _, expected = duckdb_rows(STREAM_VIEW_SESSIONS_SQL, sf001)
    assert multiset(result.collect()) == multiset(expected)


def test_feed_progress_resumes(spark, feed_parts, sf001):
    result, _ = _run_in_two_halves(spark, feed_parts, streams.start_feed_progress,
                                   lambda out: streams.read_feed_progress(spark, out))
    from storepulse.plans.feed import STREAM_FEED_PROGRESS_SQL
    from tests.compare import duckdb_rows
    _, expected = duckdb_rows(STREAM_FEED_PROGRESS_SQL, sf001)
    assert multiset(result.collect()) == multiset(expected)


def test_replayed_batch_is_not_counted_twice(spark):
    from storepulse.streaming.sinks import write_batch_partition
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/partials"
    df = spark.createDataFrame([(1, 5)], "shop_id long, payments long")
    write_batch_partition(df, path, 0)
    write_batch_partition(df, path, 1)
    write_batch_partition(df, path, 1)
    assert spark.read.parquet(path).groupBy().sum("payments").first()[0] == 10


def test_closed_days_have_final_counts(spark, feed_parts, sf001):
    result, lake = _run_in_two_halves(spark, feed_parts, streams.start_daily_shop_counts,
                                      lambda out: streams.read_daily_shop_counts(spark, out))
    closed = streams.write_closed_days(spark, f"{lake}/out", f"{lake}/closed_days")
    last = read_parquet_table(spark, sf001, "log_lines").agg({"arrived_at": "max"}).first()[0]
    assert closed.count() > 0
    assert closed.where(closed.day >= (last.date())).count() == 0
    assert multiset(closed.collect()) <= multiset(result.collect())


def test_rollup_batch_replay_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rollup"
    events = feed.valid_events(read_parquet_table(spark, sf001, "log_lines"))
    first, second = events.where("slot < 4"), events.where("slot >= 4")
    streams.merge_into_rollup(first, 0, out)
    streams.merge_into_rollup(second, 1, out)
    once = multiset(streams.read_daily_rollup(spark, out).collect())
    streams.merge_into_rollup(second, 1, out)
    streams.merge_into_rollup(first, 0, out)
    assert multiset(streams.read_daily_rollup(spark, out).collect()) == once
    from storepulse.plans.feed import DAILY_ROLLUP_MERGE_SQL
    from tests.compare import duckdb_rows
    assert once == multiset(duckdb_rows(DAILY_ROLLUP_MERGE_SQL, sf001)[1])


def test_late_view_bridges_two_sessions(spark):
    from storepulse.streaming.sessions import merge_session_batch, read_sessions
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sessions"
    schema = "user_id long, shop_id long, time_stamp timestamp_ntz"
    t = dt.datetime(2016, 11, 1, 10)
    minute = dt.timedelta(minutes=1)
    # Made-up views: two sessions 50 minutes apart, then a late view in between joins them.
    merge_session_batch(spark.createDataFrame([(1, 1, t), (1, 2, t + 10 * minute), (1, 3, t + 60 * minute)],
                                              schema), 0, path)
    first = sorted(tuple(r) for r in read_sessions(spark, path).collect())
    assert first == [(1, t, t + 10 * minute, 2, 2), (1, t + 60 * minute, t + 60 * minute, 1, 1)]
    merge_session_batch(spark.createDataFrame([(1, None, t + 35 * minute), (2, 5, t)], schema), 1, path)
    merge_session_batch(spark.createDataFrame([(1, None, t + 35 * minute), (2, 5, t)], schema), 1, path)
    got = sorted(tuple(r) for r in read_sessions(spark, path).collect())
    assert got == [(1, t, t + 60 * minute, 4, 3), (2, t, t, 1, 1)]
    merge_session_batch(spark.createDataFrame([(3, 1, t), (3, 1, t + 30 * minute), (3, 1, t + 61 * minute)],
                                              schema), 2, path)
    three = sorted(tuple(r)[3] for r in read_sessions(spark, path).where("user_id = 3").collect())
    assert three == [1, 2]
