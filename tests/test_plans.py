"""Physical plans: one scan of the payment log, filters at the scan, no Python in the core reports."""

from __future__ import annotations

from storepulse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet")


def test_turnover_report_scans_payments_once(spark, sf001):
    plan = _plan(jobs.top_daily_turnover_report(spark, sf001))
    assert _scans(plan, "user_pay") == 1
    assert "TakeOrderedAndProject" in plan


def test_popularity_scans_payments_once(spark, sf001):
    assert _scans(_plan(jobs.popular_shops_report(spark, sf001)), "user_pay") == 1


def test_date_range_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.cohort_retention(spark, sf001))
    assert "PushedFilters" in plan and "time_stamp" in plan.split("PushedFilters")[1][:400]


def test_core_reports_stay_in_the_jvm(spark, sf001):
    for job in (jobs.top_daily_turnover_report, jobs.popular_shops_report, jobs.retention_report,
                jobs.calendar_views_report, jobs.most_viewed_profile_report):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(jobs.most_viewed_shops(spark, sf001))
    view_scan = [line for line in plan.splitlines() if "user_view.parquet" in line][0]
    assert "time_stamp" not in view_scan and "user_id" not in view_scan
