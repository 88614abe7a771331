"""Erasing users: what is cleared, what stays, and a run that is stopped after every step."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from storepulse.plans.erasure import erase_users, read_naming_rows, without_users
from storepulse.sources.catalog import load_event_catalog, replace_load
from storepulse.sources.journal import RunJournal
from storepulse.sources.lake import Inputs
from storepulse.sources.schemas import LOG_LINES
from tests.compare import multiset
from tests.fixtures import frames

# Feed values made up for the test, before and after users 1 and 30 are erased.
VALUES = {
    "1,2,2016-10-03 11:00:00": ",2,2016-10-03 11:00:00",
    " \t001\r\n,broken": ",broken",
    "30": "",
    "1": "",
    "1,1,1": ",1,1",
    "2,1,2016-10-03 11:00:00": None,
    "-1,2": None, "1 1,2": None, "+30,2": None, "1.0,2": None, " 1,2": None, "١,2": None,
    "18446744073709551617,2": None, "1 ": None, "": None, ",1": None, "user 1": None,
}
ARRIVED = dt.datetime(2016, 10, 3, 12)


@pytest.fixture()
def users(spark):
    return spark.createDataFrame([(1,), (30,), (1,), (None,)], "user_id bigint")


@pytest.fixture()
def lake(spark):
    """A database with a history, one later load without listed users, and the feed."""
    database = f"lake_{uuid.uuid4().hex}"
    load_event_catalog(spark, Inputs(*frames(spark)), database)
    later = spark.createDataFrame([(2, 1, ARRIVED), (None, 1, ARRIVED)], "user_id bigint, shop_id bigint, time_stamp timestamp_ntz")
    replace_load(later, f"{database}.user_pay", "later")
    lines = [("user_pay", 0, n, ARRIVED, value) for n, value in enumerate([*VALUES, None])]
    (spark.createDataFrame(lines, LOG_LINES).withColumn("load", F.lit("history"))
          .write.partitionBy("load").saveAsTable(f"{database}.log_lines"))
    return database


def expected(rows):
    return multiset((r[0], None if r.user_id in (1, 30) else r.user_id, *r[2:8],
                     r.value if VALUES.get(r.value) is None else VALUES[r.value]) for r in rows)


def test_only_the_user_field_of_listed_users_is_cleared(spark):
    lines = spark.createDataFrame([(v,) for v in [*VALUES, None]], "value string")
    listed = spark.createDataFrame([(1,), (30,)], "user_id bigint")
    found = [r.value for r in without_users(lines, listed).collect()]
    assert multiset((v,) for v in found) == multiset((v if new is None else new,) for v, new in [*VALUES.items(), (None, None)])


def test_untouched_loads_keep_their_files_and_a_second_run_changes_nothing(spark, lake, users, tmp_path):
    before = read_naming_rows(spark, lake).collect()

    def later_files():
        return {r[0] for r in spark.table(f"{lake}.user_pay").where("load = 'later'").select(F.input_file_name()).collect()}

    files = later_files()
    for _ in range(2):
        erase_users(spark, users, lake, str(tmp_path / "journal"))
        assert multiset(read_naming_rows(spark, lake).collect()) == expected(before)
        assert later_files() == files


def test_stop_after_every_step_and_rerun_with_another_list(spark, lake, users, tmp_path, monkeypatch):
    """Each call does one more step, but stops before the journal learns of it."""
    before, mark = read_naming_rows(spark, lake).collect(), RunJournal._mark
    steps = [step for name in ("user_pay", "user_view", "log_lines") for step in (f"{name}.cleaned", name)]
    for stop in ("users", *steps, "done"):
        def stopping(journal, step):
            if step == stop:
                raise KeyboardInterrupt
            mark(journal, step)

        monkeypatch.setattr(RunJournal, "_mark", stopping)
        with pytest.raises(KeyboardInterrupt):
            erase_users(spark, users.where("user_id = 1"), lake, str(tmp_path / "journal"))
    monkeypatch.setattr(RunJournal, "_mark", mark)
    erase_users(spark, users.where("user_id = 30"), lake, str(tmp_path / "journal"))
    assert multiset(read_naming_rows(spark, lake).collect()) == expected(before)
