"""Runnable jobs: each reads its tables from a lake folder and returns the result.

A job has the signature ``job(spark, lake_dir) -> DataFrame``.  ``lake_dir``
holds one Parquet dataset per table (``<lake_dir>/<table>.parquet``); jobs that
don't stream also take a ``Lake``, such as a catalog database.  The DataFrame is lazy; write it, count it or collect it as the caller needs.
Parameters take the documented defaults; call the functions in
``storepulse.plans`` directly for other values.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import (activity, approx, customers, feed, loyalty, models, network, quality, ranges, refresh, reports,
                              retention, sessions, shops, statements, traffic, turnover, users)
from storepulse.session import new_work_dir
from storepulse.sources.catalog import load_event_catalog as load_logs
from storepulse.sources.lake import Lake, LakeTable, load_inputs, read_parquet_table
from storepulse.sources.sinks import ParquetSink, VersionedSink
from storepulse.streaming import jobs as streams
from storepulse.streaming.source import feed_stream


def _t(spark: SparkSession, lake_dir: str | Lake, name: str) -> DataFrame:
    return lake_dir.read(spark, name) if isinstance(lake_dir, Lake) else read_parquet_table(spark, lake_dir, name)


# --- turnover ---------------------------------------------------------------

def active_days(spark, lake_dir):
    """Distinct payment dates per shop (the ``user_pay`` log)."""
    return turnover.active_days(_t(spark, lake_dir, "user_pay"))


def estimated_turnover(spark, lake_dir):
    return turnover.estimated_turnover(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def top_daily_turnover_report(spark, lake_dir):
    return turnover.top_daily_turnover(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def top_turnover_per_view_day(spark, lake_dir):
    return turnover.top_turnover_per_view_day(_t(spark, lake_dir, "user_pay"),
                                              _t(spark, lake_dir, "user_view"),
                                              _t(spark, lake_dir, "shop_info"))


def top_shops_per_city_category(spark, lake_dir):
    return turnover.top_shops_per_city_category(_t(spark, lake_dir, "user_pay"),
                                                _t(spark, lake_dir, "shop_info"))


def city_category_turnover_cube(spark, lake_dir):
    return turnover.city_category_turnover_cube(_t(spark, lake_dir, "user_pay"),
                                                _t(spark, lake_dir, "shop_info"))


def monthly_turnover_by_city(spark, lake_dir):
    return turnover.monthly_turnover_by_city(_t(spark, lake_dir, "user_pay"),
                                             _t(spark, lake_dir, "shop_info"))


def shop_rank_within_city(spark, lake_dir):
    return turnover.shop_rank_within_city(_t(spark, lake_dir, "user_pay"),
                                          _t(spark, lake_dir, "shop_info"))


# --- customers ----------------------------------------------------------------

def spend_per_payer(spark, lake_dir):
    return customers.spend_per_payer(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def shop_segment(spark, lake_dir):
    """The ranked segment: tea-drink shops of the four first-tier cities."""
    return customers.shop_segment(_t(spark, lake_dir, "shop_info"))


def customer_spend(spark, lake_dir):
    return customers.customer_spend(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def max_customer_spend(spark, lake_dir):
    return customers.max_customer_spend(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def popular_shops_report(spark, lake_dir):
    return customers.popularity_ranking(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def popularity_by_group(spark, lake_dir):
    return customers.popularity_by_group(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def repeat_payer_rate(spark, lake_dir):
    return customers.repeat_payer_rate(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def new_vs_returning_payers(spark, lake_dir):
    return customers.new_vs_returning_payers(_t(spark, lake_dir, "user_pay"))


def payments_per_payer_histogram(spark, lake_dir):
    return customers.payments_per_payer_histogram(_t(spark, lake_dir, "user_pay"))


# --- users --------------------------------------------------------------------

def user_payment_profile(spark, lake_dir):
    return users.user_payment_profile(_t(spark, lake_dir, "user_pay"))


def user_favorite_shop(spark, lake_dir):
    return users.user_favorite_shop(_t(spark, lake_dir, "user_pay"))


def top_users_by_payments(spark, lake_dir):
    return users.top_users_by_payments(_t(spark, lake_dir, "user_pay"))


def city_daily_active_users(spark, lake_dir):
    return users.city_daily_active_users(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"),
                                         _t(spark, lake_dir, "shop_info"))


# --- traffic --------------------------------------------------------------------

def calendar_views_report(spark, lake_dir):
    return traffic.calendar_views(_t(spark, lake_dir, "user_view"), _t(spark, lake_dir, "shop_info"))


def views_by_period_start(spark, lake_dir):
    return traffic.views_by_period_start(_t(spark, lake_dir, "user_view"), _t(spark, lake_dir, "shop_info"))


def most_viewed_shops(spark, lake_dir):
    return traffic.most_viewed_shops(_t(spark, lake_dir, "user_view"), _t(spark, lake_dir, "shop_info"))


def most_viewed_profile_report(spark, lake_dir):
    return traffic.most_viewed_profile(_t(spark, lake_dir, "user_view"), _t(spark, lake_dir, "user_pay"),
                                       _t(spark, lake_dir, "shop_info"))


def view_to_pay_conversion(spark, lake_dir):
    return traffic.view_to_pay_conversion(_t(spark, lake_dir, "user_view"), _t(spark, lake_dir, "user_pay"),
                                          _t(spark, lake_dir, "shop_info"))


# --- retention --------------------------------------------------------------------

def daily_activity(spark, lake_dir):
    """Payments per day in October 2016 of the top shops by turnover per viewed day."""
    pay, views, shops = (_t(spark, lake_dir, n) for n in ("user_pay", "user_view", "shop_info"))
    selected = turnover.top_turnover_per_view_day(pay, views, shops)
    return retention.daily_activity(pay, selected)


def retention_report(spark, lake_dir):
    return retention.retention_report(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"),
                                      _t(spark, lake_dir, "shop_info"))


def view_index_for_top_shops(spark, lake_dir):
    return retention.view_index_for_top_shops(_t(spark, lake_dir, "user_pay"),
                                              _t(spark, lake_dir, "user_view"),
                                              _t(spark, lake_dir, "shop_info"))


def cohort_retention(spark, lake_dir):
    return retention.cohort_retention(_t(spark, lake_dir, "user_view"))


def views_in_date_ranges(spark, lake_dir):
    """Store the view totals under a fresh folder of the checkpoint root and answer the usual ranges from there."""
    path = new_work_dir(spark, "view_totals")
    ranges.add_views(_t(spark, lake_dir, "user_view"), path)
    return ranges.views_in_date_ranges(spark, path, _t(spark, lake_dir, "shop_info"))


# --- activity series ------------------------------------------------------------


def daily_shop_payments(spark, lake_dir):
    return activity.daily_shop_payments(_t(spark, lake_dir, "user_pay"))


def daily_shop_views(spark, lake_dir):
    return activity.daily_shop_views(_t(spark, lake_dir, "user_view"))


def dense_daily_payment_series(spark, lake_dir):
    return activity.dense_daily_payment_series(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def rolling_7day_payments(spark, lake_dir):
    return activity.rolling_7day_payments(_t(spark, lake_dir, "user_pay"))


def week_over_week_growth(spark, lake_dir):
    return activity.week_over_week_growth(_t(spark, lake_dir, "user_pay"))


def hourly_payment_profile(spark, lake_dir):
    return activity.hourly_payment_profile(_t(spark, lake_dir, "user_pay"))


def peak_hour_per_shop(spark, lake_dir):
    return activity.peak_hour_per_shop(_t(spark, lake_dir, "user_pay"))


def weekday_payment_profile(spark, lake_dir):
    return activity.weekday_payment_profile(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"),
                                            _t(spark, lake_dir, "shop_info"))


def longest_inactive_gap(spark, lake_dir):
    return activity.longest_inactive_gap(_t(spark, lake_dir, "user_pay"))


def dormant_shops(spark, lake_dir):
    return activity.dormant_shops(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def payment_anomaly_days(spark, lake_dir):
    return activity.payment_anomaly_days(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


# --- customer scores ---------------------------------------------------------------

def customer_rfm_scores(spark, lake_dir):
    return loyalty.customer_rfm_scores(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def customer_return_scores(spark, lake_dir):
    return loyalty.customer_return_scores(_t(spark, lake_dir, "user_pay"))


# --- data quality ------------------------------------------------------------------

def load_shop_dimension(spark, lake_dir):
    return quality.load_shop_dimension(_t(spark, lake_dir, "shop_info"))


def conform_shop_dimension(spark, lake_dir):
    """The clean shop table, written under a fresh folder of the checkpoint root and read back."""
    sink = ParquetSink(new_work_dir(spark, "clean_shops"))
    return shops.publish_clean_shops(spark, _t(spark, lake_dir, "shop_info"), _t(spark, lake_dir, "city_ref"),
                                     _t(spark, lake_dir, "category_ref"), sink)


def shops_without_activity(spark, lake_dir):
    return quality.shops_without_activity(_t(spark, lake_dir, "shop_info"), _t(spark, lake_dir, "user_pay"),
                                          _t(spark, lake_dir, "user_view"))


def orphan_shop_events(spark, lake_dir):
    return quality.orphan_shop_events(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"),
                                      _t(spark, lake_dir, "shop_info"))


def duplicate_event_groups(spark, lake_dir):
    return quality.duplicate_event_groups(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"))


def event_quality_summary(spark, lake_dir):
    return quality.event_quality_summary(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"),
                                         _t(spark, lake_dir, "shop_info"))


def shop_info_violations(spark, lake_dir):
    return quality.shop_info_violations(_t(spark, lake_dir, "shop_info"), _t(spark, lake_dir, "city_ref"),
                                        _t(spark, lake_dir, "category_ref"))


# --- sessions and view-to-pay links --------------------------------------------------

def user_view_sessions(spark, lake_dir):
    return sessions.user_view_sessions(_t(spark, lake_dir, "user_view"))


def last_view_before_payment(spark, lake_dir):
    return sessions.last_view_before_payment(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"))


def view_pay_attribution(spark, lake_dir):
    return sessions.view_pay_attribution(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"))


def view_payment_paths(spark, lake_dir):
    """Which kinds of shops customers look at, and in which order, before they pay."""
    return sessions.view_payment_paths(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"),
                                       _t(spark, lake_dir, "shop_info"))


# --- the message feed, in batch -------------------------------------------------------

def ingest_log_lines(spark, lake_dir):
    """Valid feed messages, each once, as typed events."""
    return feed.valid_events(_t(spark, lake_dir, "log_lines"))


def quarantine_log_lines(spark, lake_dir):
    return feed.rejected_messages(_t(spark, lake_dir, "log_lines"))


def late_arrival_report(spark, lake_dir):
    return feed.late_arrival_report(_t(spark, lake_dir, "log_lines"))


# --- the message feed, streamed ---------------------------------------------------------
# Each job streams the whole feed table once into a fresh folder under the
# session's checkpoint root and returns the result read back from there.

def _stream_dirs(spark, name):
    work = new_work_dir(spark, name)
    return f"{work}/out", f"{work}/checkpoint"


def _await(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_ingest_log_lines(spark, lake_dir):
    out, ckpt = _stream_dirs(spark, "stream_ingest_log_lines")
    _await(streams.start_ingest(feed_stream(spark, lake_dir), out, ckpt))
    return streams.read_ingested(spark, out)


def stream_daily_shop_counts(spark, lake_dir):
    out, ckpt = _stream_dirs(spark, "stream_daily_shop_counts")
    _await(streams.start_daily_shop_counts(feed_stream(spark, lake_dir), out, ckpt))
    return streams.read_daily_shop_counts(spark, out)


def stream_hourly_views(spark, lake_dir):
    out, ckpt = _stream_dirs(spark, "stream_hourly_views")
    _await(streams.start_hourly_views(feed_stream(spark, lake_dir), out, ckpt))
    return streams.read_window_views(spark, out)


def stream_sliding_view_counts(spark, lake_dir):
    out, ckpt = _stream_dirs(spark, "stream_sliding_view_counts")
    _await(streams.start_sliding_views(feed_stream(spark, lake_dir), out, ckpt))
    return streams.read_window_views(spark, out)


def stream_running_turnover(spark, lake_dir):
    out, ckpt = _stream_dirs(spark, "stream_running_turnover")
    shop_info = _t(spark, lake_dir, "shop_info")
    _await(streams.start_running_turnover(feed_stream(spark, lake_dir), shop_info, out, ckpt))
    return streams.read_running_turnover(spark, out, shop_info)


def stream_feed_progress(spark, lake_dir):
    out, ckpt = _stream_dirs(spark, "stream_feed_progress")
    _await(streams.start_feed_progress(feed_stream(spark, lake_dir), out, ckpt))
    return streams.read_feed_progress(spark, out)


def stream_view_sessions(spark, lake_dir):
    out, ckpt = _stream_dirs(spark, "stream_view_sessions")
    _await(streams.start_view_sessions(feed_stream(spark, lake_dir), out, ckpt))
    return streams.read_view_sessions(spark, out)


def daily_rollup_merge(spark, lake_dir):
    out, ckpt = _stream_dirs(spark, "daily_rollup_merge")
    _await(streams.start_daily_rollup(feed_stream(spark, lake_dir), out, ckpt))
    return streams.read_daily_rollup(spark, out)


# --- approximate answers ---------------------------------------------------------------

def approx_distinct_payers(spark, lake_dir):
    return approx.approx_distinct_payers(_t(spark, lake_dir, "user_pay"))


def approx_daily_active_users(spark, lake_dir):
    return approx.approx_daily_active_users(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "user_view"))


def approx_median_daily_payments(spark, lake_dir):
    return approx.approx_median_daily_payments(_t(spark, lake_dir, "user_pay"))


def approx_heavy_hitter_shops(spark, lake_dir):
    return approx.approx_heavy_hitter_shops(_t(spark, lake_dir, "user_view"))


# --- the shared-customer graph ------------------------------------------------------------

def shop_co_customer_similarity(spark, lake_dir):
    return network.shop_co_customer_similarity(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def shop_customer_components(spark, lake_dir):
    return network.shop_customer_components(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def shop_graph_rank(spark, lake_dir):
    return network.shop_graph_rank(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


# --- models ------------------------------------------------------------------------------

def daily_payment_forecast(spark, lake_dir):
    return models.daily_payment_forecast(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


def shop_profile_clusters(spark, lake_dir):
    return models.shop_profile_clusters(_t(spark, lake_dir, "user_pay"))


def shop_recommendations(spark, lake_dir):
    return models.shop_recommendations(_t(spark, lake_dir, "user_pay"), _t(spark, lake_dir, "shop_info"))


# --- publishing ----------------------------------------------------------------------------

def report_suite_run(spark, lake_dir):
    """Publish the seven reports as Parquet tables under a fresh folder of the checkpoint root."""
    sink = ParquetSink(new_work_dir(spark, "reports"))
    return reports.run_report_suite(spark, Lake(location=lake_dir), sink)


def _new_database(purpose):
    return f"{purpose}_{uuid.uuid4().hex}"


def load_event_catalog(spark, lake_dir):
    """Both logs loaded into a new catalog database and read back by name."""
    return load_logs(spark, load_inputs(spark, Lake(location=lake_dir)), _new_database("events"))


def nightly_lake_refresh(spark, lake_dir):
    """Load the logs into a new catalog database, add the feed, and return the reports published from there."""
    database = _new_database("lake")
    load_logs(spark, load_inputs(spark, Lake(location=lake_dir)), database)
    return refresh.refresh_lake(spark, _t(spark, lake_dir, "log_lines"), LakeTable(lake_dir, "shop_info"), database,
                                new_work_dir(spark, "refresh_journal"))


def merchant_monthly_statement(spark, lake_dir):
    """Write the statements of all shops and months to a fresh folder and read them back."""
    path = new_work_dir(spark, "statements")
    statements.write_statements(load_inputs(spark, Lake(location=lake_dir)), path)
    return statements.read_statements(spark, path)


def report_changes(spark, lake_dir, last_day=dt.date(2016, 9, 30)):
    """Publish the seven reports as of ``last_day``, then from all events, and return what the second time changes."""
    root, inputs = new_work_dir(spark, "report_versions"), load_inputs(spark, Lake(location=lake_dir))
    for version, known in enumerate((inputs.until(last_day), inputs), start=1):
        reports.publish_reports(spark, known, VersionedSink(root, version))
    return refresh.report_changes(spark, VersionedSink(root, 2))
