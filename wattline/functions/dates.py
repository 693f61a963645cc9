"""Date expressions: month truncation, feed date texts and run dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_TEXT = r"^[0-9]{4}-[0-9]{2}$"


def as_date(value) -> Column:
    """A date literal from text, a ``date`` or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def month_of(c: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def parse_day(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL when it is not exactly that form of a real day."""
    return F.when(c.rlike(DAY_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def valid_day(c: Column) -> Column:
    return parse_day(c).isNotNull()


def month_to_date(c: Column) -> Column:
    """A ``yyyy-MM`` text as the first day of that month; NULL unless it names a real month."""
    return F.when(c.rlike(MONTH_TEXT), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))


def valid_month(c: Column) -> Column:
    return month_to_date(c).isNotNull()


def target_date(logical_date: Column) -> Column:
    """The day a run loads: the day before its logical date."""
    return F.date_sub(logical_date, 1)


def day_prefix(c: Column) -> Column:
    """The date before the first 'T' of a timestamp text, with no time zone conversion."""
    return parse_day(F.substring_index(c, "T", 1))


def format_day(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")
