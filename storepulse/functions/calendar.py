"""Dates and calendar labels derived from event timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(ts) -> Column:
    """Calendar date of a timestamp, as stored (no zone shift for naive input)."""
    return F.to_date(ts)


def date_lit(value: str | dt.date) -> Column:
    """A typed DATE literal, so comparisons stay date comparisons."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_label(ts) -> Column:
    """Unpadded ``year-month`` label, e.g. ``2016-2``; a NULL time gives ``''``."""
    return F.concat_ws("-", F.year(ts), F.month(ts))


def week_label(ts) -> Column:
    """Calendar year joined with the ISO week number: 2016-01-01 is ``2016-53``."""
    return F.concat_ws("-", F.year(ts), F.weekofyear(ts))


def day_label(ts) -> Column:
    """``month-day`` with no year, so equal dates of different years share a label."""
    return F.concat_ws("-", F.month(ts), F.dayofmonth(ts))


def month_start(ts) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def week_start(ts) -> Column:
    """Monday of the (ISO) week of a timestamp or date."""
    return F.trunc(F.to_date(ts), "week")


def iso_weekday(ts) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def hour_of_week(ts) -> Column:
    """Hour of the week, 0 to 167, Monday 00:00 first."""
    return (F.weekday(ts) * 24 + F.hour(ts)).cast("int")


def in_date_range(ts, start, end) -> Column:
    """Inclusive date range on the calendar date of ``ts`` (whole last day counts)."""
    return event_date(ts).between(date_lit(start), date_lit(end))
