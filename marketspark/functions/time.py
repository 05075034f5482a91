"""Time helpers: the ``as_of`` clock, effective times and calendar cut-offs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The platform's natural "now": activity in the tables runs to 2026-06-30.
DEFAULT_AS_OF = "2026-07-01 00:00:00"


def ts_literal(value: str | _dt.datetime | None = None) -> Column:
    """A TIMESTAMP_NTZ literal; strings are read without any time zone."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def effective_purchase_time(purchased_at: str = "purchased_at",
                            ingested_at: str = "ingested_at") -> Column:
    """A purchase without its own time takes its arrival (insert) time."""
    return F.coalesce(F.col(purchased_at), F.col(ingested_at))


def months_before(as_of: Column, months: int) -> Column:
    """``as_of`` minus whole calendar months, same time of day.

    The day is clipped to the target month's last day, so 2026-08-31 10:00
    minus six months is 2026-02-28 10:00.
    """
    return as_of - F.make_interval(F.lit(0), F.lit(int(months)))


def calendar_days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier``'s date to ``later``'s date."""
    return F.datediff(F.to_date(later), F.to_date(earlier))
