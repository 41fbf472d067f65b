"""Closed-form business day arithmetic (Monday to Friday). There is no holiday calendar: holidays count as weekdays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-05, the first Monday after the Unix epoch, in days since the epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


def is_weekday(date: Column | str) -> Column:
    return F.pmod(F.unix_date(date) - _FIRST_MONDAY_EPOCH_DAY, F.lit(7)) < 5


def weekday_number(date: Column | str) -> Column:
    """Convert a date to a sequential weekday number. Saturday and Sunday roll forward to the next Monday."""
    offset = F.unix_date(date) - _FIRST_MONDAY_EPOCH_DAY
    return 5 * F.floor(offset / 7) + F.least(F.pmod(offset, F.lit(7)), F.lit(5))


def weekday_number_to_date(number: Column) -> Column:
    """Convert a number from :func:`weekday_number` back to that weekday's date."""
    return F.date_from_unix_date(
        (
            7 * F.floor(number / 5) + F.pmod(number, F.lit(5)) + _FIRST_MONDAY_EPOCH_DAY
        ).cast("int")
    )


def business_days_between(date1: Column | str, date2: Column | str) -> Column:
    """Count weekdays between two dates in either order, including the earlier date and excluding the later."""
    return F.abs(weekday_number(date2) - weekday_number(date1))


def count_weekdays_inclusive(
    start_date: Column | str, end_date: Column | str
) -> Column:
    """Count weekdays from ``start_date`` to ``end_date``, inclusive."""
    return weekday_number(F.date_add(end_date, 1)) - weekday_number(start_date)
