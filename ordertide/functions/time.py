"""Event-time parsing and business-calendar arithmetic.

Event times arrive as ISO-8601 text.  Only a full date-time with a ``T``
separator, an optional fraction and an explicit offset (``Z`` or ``+HH:MM``)
is accepted; anything else (null, empty, naive, junk, impossible dates or
clock values) yields null instead of failing the query, so bad rows can be
kept and set aside.

Instants are kept in UTC.  The chain trades at +05:30, so local dates and
hours are computed with explicit offset arithmetic that does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict shape of an accepted event time: date, 'T', clock, optional fraction,
# then 'Z' or a signed hour:minute offset.
ISO_OFFSET_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# The chain's business time zone, India Standard Time, is a fixed +05:30.
BUSINESS_OFFSET_SECONDS = 5 * 3600 + 30 * 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """ISO-8601 text with an offset to a UTC timestamp, or null."""
    c = _col(text)
    return F.when(c.rlike(ISO_OFFSET_DATETIME), F.try_to_timestamp(c, F.lit(ISO_OFFSET_FORMAT)))


def event_time_reason(text) -> Column:
    """Why an event-time text is unusable: 'missing', 'invalid', or null if it parses."""
    c = _col(text)
    return (
        F.when(c.isNull() | c.rlike(r"^\s*$"), F.lit("missing"))
        .when(parse_event_time(c).isNull(), F.lit("invalid"))
    )


def local_date(ts, offset_seconds: int = BUSINESS_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_seconds)
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def local_hour_start(ts, offset_seconds: int = BUSINESS_OFFSET_SECONDS) -> Column:
    """The instant at which the local hour (at a fixed offset) of ``ts`` begins."""
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_seconds)
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600) - F.lit(offset_seconds))


def millis_between(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    diff_us = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff_us / F.lit(1000)).cast("long")


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, at microsecond precision."""
    diff_us = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff_us.cast("double") / F.lit(1_000_000.0)
