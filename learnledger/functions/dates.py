"""Calendar helpers on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """A zone-less timestamp; text that does not parse becomes NULL instead of failing."""
    return _c(c).try_cast("timestamp_ntz")


def week_start(c: Column | str) -> Column:
    """The Monday starting the Monday-to-Sunday week of a timestamp or date."""
    return F.trunc(F.to_date(_c(c)), "week")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(_c(c)), "month")


def week_label(start: Column | str) -> Column:
    """'2024-12-30/2025-01-05': the Monday and the Sunday of the week."""
    s = _c(start)
    return F.concat_ws("/", F.date_format(s, "yyyy-MM-dd"), F.date_format(F.date_add(s, 6), "yyyy-MM-dd"))


def month_label(start: Column | str) -> Column:
    """'2025-01'."""
    return F.date_format(_c(start), "yyyy-MM")


def midnight(d: dt.date) -> dt.datetime:
    """00:00:00 at the start of a day."""
    return dt.datetime(d.year, d.month, d.day)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole microseconds between two timestamps expressed in seconds, as a double."""
    return F.try_divide(micros_between(later, earlier).cast("double"), F.lit(1_000_000.0))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two zone-less timestamps in microseconds (a long), independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
