"""Packed date and time keys of the pick log, and report-day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_KEY_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_pick_date(date_key: Column | str) -> Column:
    """``yyyyMMdd`` key, right-padded with ``0`` to eight characters, as a date.

    A NULL key, a key that is not all digits or one that names no calendar
    day (``0``, ``202501``, ``20250230``) gives NULL.
    """
    padded = F.rpad(_col(date_key), 8, "0")
    valid = (F.length(_col(date_key)) <= 8) & padded.rlike(r"^[0-9]{8}\z")
    return F.when(valid, F.try_to_date(padded, DATE_KEY_FORMAT))


def is_full_date_key(date_key: Column | str) -> Column:
    """True for a key of exactly eight digits that names a calendar day."""
    c = _col(date_key)
    return c.rlike(r"^[0-9]{8}\z") & F.try_to_date(c, DATE_KEY_FORMAT).isNotNull()


def date_key_of(day: Column | str) -> Column:
    """The stored ``yyyyMMdd`` key of a date, for filters on the raw key."""
    return F.date_format(_col(day), DATE_KEY_FORMAT)


def _padded_time(time_key: Column | str) -> Column:
    c = _col(time_key)
    return F.when(c.rlike(r"^[0-9]+\z"), F.lpad(c, 6, "0"))


def decode_pick_hour(time_key: Column | str) -> Column:
    """Hour of an unpadded ``HHMMSS`` key: characters 1-2 after left-padding to six."""
    return F.substring(_padded_time(time_key), 1, 2).cast("int")


def decode_pick_minute(time_key: Column | str) -> Column:
    """Minute of an unpadded ``HHMMSS`` key, as two-character text."""
    return F.substring(_padded_time(time_key), 3, 2)


def utc_date(at: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(at)) / 86400).cast("int"))


def business_date(run_at: Column | str) -> Column:
    """The day a report run reports: Monday runs the previous Friday, others yesterday.

    The run date is the UTC date of ``run_at``. There is no holiday calendar.
    """
    run_date = utc_date(run_at)
    return F.date_sub(run_date, F.when(F.dayofweek(run_date) == 2, 3).otherwise(1))


def prev_year_same_day(day: Column | str) -> Column:
    """The same day one year earlier; 29 February becomes 28 February."""
    return F.add_months(_col(day), -12)
