"""Publications kept as changes: the listed changes and the tables equal a plain comparison of whole reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from storepulse import jobs
from storepulse.plans.refresh import REPORT_VALUES, report_changes
from storepulse.plans.reports import build_reports, publish_reports
from storepulse.sources.lake import Inputs, Lake, load_inputs
from storepulse.sources.sinks import VersionedSink
from tests.compare import multiset
from tests.conftest import data_root
from tests.fixtures import frames


def whole_rows(inputs):
    """Every report row by (report, shop_id, period)."""
    found = {}
    for name, report in build_reports(inputs).items():
        period = REPORT_VALUES[name][1]
        for row in report.collect():
            key = name, row.shop_id, str(row[period]) if period else ""
            assert key not in found
            found[key] = row
    return found


def plain_changes(old, new):
    for key in old.keys() | new.keys():
        before, after = old.get(key), new.get(key)
        if before != after:
            value = REPORT_VALUES[key[0]][0]
            change = "added" if before is None else "removed" if after is None else "changed"
            yield (*key, change, *(None if row is None or row[value] is None else float(row[value]) for row in (before, after)))


@pytest.mark.parametrize("lake", ["sf0.001", "odd"])
def test_changes_equal_a_plain_comparison(spark, lake):
    lake_dir = os.path.join(data_root(), lake)
    inputs = load_inputs(spark, Lake(location=lake_dir))
    early = {name: getattr(inputs, name).where("time_stamp is null or to_date(time_stamp) <= '2016-09-30'")
             for name in ("user_pay", "user_view")}
    expected = multiset(plain_changes(whole_rows(Inputs(**early, shop_info=inputs.shop_info)), whole_rows(inputs)))
    assert expected and multiset(jobs.report_changes(spark, lake_dir).collect()) == expected


def test_versions_are_whole_and_can_be_repeated(spark, tmp_path):
    pay, views, shops = frames(spark)
    inputs = Inputs(pay, views, shops)
    versions = [inputs.until(dt.date(2016, 10, 1)), inputs, inputs, Inputs(pay.limit(0), views, shops)]
    for number, known in enumerate(versions, start=1):
        sink = VersionedSink(str(tmp_path), number)
        for _ in range(2 if number == 2 else 1):
            publish_reports(spark, known, sink)
    for number, known in enumerate(versions, start=1):
        for name, report in build_reports(known).items():
            found = VersionedSink(str(tmp_path), number).read(spark, name)
            assert found.columns == report.columns and multiset(found.collect()) == multiset(report.collect())
    assert report_changes(spark, VersionedSink(str(tmp_path), 3)).count() == 0
