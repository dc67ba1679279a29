"""Date expressions for month-end calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(col) -> Column:
    """Last day of the month of a date or timestamp."""
    return F.last_day(F.to_date(col) if not isinstance(col, Column) else F.to_date(col))


def months_back(col, n: int) -> Column:
    """Month end ``n`` months before (negative: after) the month of ``col``."""
    return F.last_day(F.add_months(col, -n))


def period_label(col) -> Column:
    """Monthly period id such as ``2024M05``."""
    return F.date_format(col, "yyyy'M'MM")


def quarter_label(col) -> Column:
    """Quarter label such as ``2024-Q2``."""
    return F.concat(F.year(col).cast("string"), F.lit("-Q"), F.quarter(col).cast("string"))


def days_between(later, earlier) -> Column:
    return F.datediff(later, earlier)
