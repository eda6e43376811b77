"""Numeric helpers with the rounding and division rules dashboards use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column) -> Column:
    """Round to a whole number with halves going up, as browsers round.

    ``floor(x + 0.5)``: -2.5 becomes -2, where Spark's ``round`` gives -3.
    """
    return F.floor(c + F.lit(0.5))


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column, zero_when_empty: bool = False) -> Column:
    """100 * num / den; NULL (or 0 when asked) when den is 0."""
    value = F.lit(100.0) * safe_divide(num, den)
    return F.coalesce(value, F.lit(0.0)) if zero_when_empty else value
