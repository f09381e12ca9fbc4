"""Calendar days of order events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(ts: str | Column) -> Column:
    """The date of a timestamp, dropping the time of day; null stays null."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later``; may be negative."""
    return F.datediff(F.col(later) if isinstance(later, str) else later,
                      F.col(earlier) if isinstance(earlier, str) else earlier)
