"""ISO-8601 text to a UTC TIMESTAMP_NTZ, as a pure column expression.

The text must match a strict ISO-8601 date-time pattern; it is then parsed as an instant by
Spark's own string-to-timestamp cast (`try_cast`; impossible dates such as Feb 30 or hour
25 give NULL) and placed on the UTC wall clock by adding its epoch microseconds to the NTZ
epoch. Nothing depends
on the session time zone, and everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# date 'T' time, optional seconds with an optional fraction of 1-9 digits, optional zone: Z or
# +HH:MM / -HH:MM. Text without a zone is taken as UTC, the feed's stated clock. \z, unlike $, doesn't
# match before a final line break.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?\z"


def iso_to_utc(text: Column | str) -> Column:
    """Parse ISO-8601 text to TIMESTAMP_NTZ in UTC; NULL when it is not a valid date-time.

    'Z' and numeric offsets are converted; fractions are kept to the microsecond and missing
    seconds or fractions are zero.
    """
    text = F.col(text) if isinstance(text, str) else text
    # The pattern fixes where the seconds and the zone's sign stand, so no second pattern is needed.
    full = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 6)))
    zoned = F.when(text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-"), full).otherwise(F.concat(full, F.lit("Z")))
    instant = zoned.try_cast("timestamp")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(text.rlike(ISO_PATTERN),
                  F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch))


def iso_is_valid(text: Column | str) -> Column:
    """TRUE when the text parses as an ISO-8601 date-time, FALSE otherwise (also for NULL)."""
    return F.coalesce(iso_to_utc(text).isNotNull(), F.lit(False))


def utc_date(text: Column | str) -> Column:
    """The UTC calendar date of ISO-8601 text, NULL when it does not parse."""
    return F.to_date(iso_to_utc(text))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one TIMESTAMP_NTZ to another with their fraction, in any session time zone."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return (end - start).cast("interval second").cast("decimal(18, 6)").cast("double")


def text_within(text: Column | str, lo: date, hi: date) -> Column:
    """Whether text that starts with a date starts with one in [lo, hi].

    A plain comparison of texts, which the scan can use to skip row groups.
    """
    text = F.col(text) if isinstance(text, str) else text
    return (text >= lo.isoformat()) & (text < (hi + timedelta(days=1)).isoformat())


def may_fall_within(text: Column | str, lo: date, hi: date) -> Column:
    """Whether ISO-8601 text can be a UTC time in [lo, hi]: its zone may shift it by a day."""
    return text_within(text, lo - timedelta(days=1), hi + timedelta(days=1))
