"""Arithmetic with the NULL-on-bad-input behaviour the reports expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator, denominator) -> Column:
    """Fractional division that yields NULL for a zero or NULL divisor."""
    return F.try_divide(numerator, denominator)


def round_half_up(x, scale: int = 2) -> Column:
    """Round to ``scale`` places with halves away from zero (``ROUND``, not ``BROUND``)."""
    return F.round(x, scale)


def percent_text(x: Column) -> Column:
    """A double written as Spark's shortest round-trip text followed by ``%``.

    Examples: ``100.0%``, ``33.33333333333333%``, ``1.0E7%``.
    """
    return F.concat(x.cast("double").cast("string"), F.lit("%"))
