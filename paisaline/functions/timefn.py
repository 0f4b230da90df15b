"""Time expressions: instants are UTC ``timestamp_ntz``; business days are India days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business day is the India calendar day (UTC+05:30, no daylight saving).
BUSINESS_TZ = "Asia/Kolkata"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_utc_ntz(ts) -> Column:
    """A ``timestamp`` (an instant) as UTC wall time, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts))


def instant_from_text(text) -> Column:
    """ISO-8601 text with an offset ('+05:30' or 'Z') as a UTC ``timestamp_ntz``.

    Text that is no valid instant gives NULL. A direct cast to ``timestamp_ntz``
    would drop the offset, so the text is first read as an instant.
    """
    return to_utc_ntz(F.try_to_timestamp(_col(text)))


def business_date(utc_ntz, tz: str = BUSINESS_TZ) -> Column:
    """India calendar date of a UTC ``timestamp_ntz``."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(utc_ntz)))


def business_hour(utc_ntz, tz: str = BUSINESS_TZ) -> Column:
    """India clock hour (0-23) of a UTC ``timestamp_ntz``."""
    return F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(utc_ntz)))


def business_hour_start(utc_ntz, tz: str = BUSINESS_TZ) -> Column:
    """Start of the India hour holding the instant, shown as a UTC ``timestamp_ntz``."""
    local = F.date_trunc("hour", F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(utc_ntz)))
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), local.cast("timestamp_ntz"))


def micros_since_epoch(utc_ntz) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(utc_ntz))


def month_index(d) -> Column:
    """Months since year 0: year * 12 + month, for calendar-month arithmetic."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def months_between_calendar(later, earlier) -> Column:
    """Calendar months crossed from ``earlier`` to ``later`` (31 Jan to 1 Feb is 1)."""
    return (month_index(later) - month_index(earlier)).cast("int")


def minutes_between_boundaries(start, end) -> Column:
    """Minute boundaries crossed between two instants (10:00:59 to 10:01:00 is 1)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _col(start)).cast("timestamp_ntz"),
                            F.date_trunc("minute", _col(end)).cast("timestamp_ntz"))
