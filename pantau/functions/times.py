"""Parsing the source's time text and deriving local calendar fields.

Local fields are computed from epoch seconds with a fixed offset, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The exact shape of the API's time text, e.g. ``Fri Mar 01 16:00:02 +0000 2024``:
# English weekday and month, two-digit day, clock time, signed four-digit offset, year.
CREATED_AT_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)

# Spark cannot parse the weekday name, so the pattern reads the text after it.
_AFTER_WEEKDAY = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(c) -> Column:
    """The time text as a UTC instant, honouring its offset; null for any other shape
    or an impossible date. The weekday name is not checked against the date."""
    c = _col(c)
    return F.when(
        c.rlike(CREATED_AT_SHAPE),
        F.try_to_timestamp(F.substring(c, 5, 26), F.lit(_AFTER_WEEKDAY)),
    )


def _local_seconds(ts, offset_hours: int) -> Column:
    return F.unix_seconds(_col(ts)) + F.lit(offset_hours * 3600)


def offset_date(ts, offset_hours: int = config.OFFSET_HOURS) -> Column:
    """Calendar date of an instant shifted by a fixed number of hours."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(ts, offset_hours) / 86400).cast("int")
    )


def offset_hour(ts, offset_hours: int = config.OFFSET_HOURS) -> Column:
    """Hour of day (0-23) of an instant shifted by a fixed number of hours."""
    return F.floor(F.pmod(_local_seconds(ts, offset_hours), F.lit(86400)) / 3600).cast("long")


def iso_weekday(ts, offset_hours: int = config.OFFSET_HOURS) -> Column:
    """ISO day of week (1 = Monday .. 7 = Sunday) of the shifted instant."""
    return (F.weekday(offset_date(ts, offset_hours)) + 1).cast("int")


def hour_start(ts) -> Column:
    """The instant truncated to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def local_date(ts, tz: str = config.TIME_ZONE) -> Column:
    """Calendar date in a named zone (assumes a UTC session)."""
    return F.to_date(F.from_utc_timestamp(_col(ts), tz))


def local_hour_start(ts, tz: str = config.TIME_ZONE) -> Column:
    """The full hour that clocks in a named zone show (assumes a UTC session)."""
    return F.date_trunc("hour", F.from_utc_timestamp(_col(ts), tz))


def minutes_shown(shown, tz: str) -> Column:
    """For how many minutes clocks in a named zone show the hour that starts at ``shown``: 60, but more
    where it is repeated and less where clocks skip part of it (assumes a UTC session)."""
    shown = _col(shown)
    day, minute = F.expr("INTERVAL 1 DAY"), F.expr("INTERVAL 1 MINUTE")
    # Clocks are ahead of UTC by what they were a day before or will be a day after.
    ahead = [F.unix_seconds(F.from_utc_timestamp(t, tz)) - F.unix_seconds(t) for t in (shown - day, shown + day)]
    first = F.timestamp_seconds(F.unix_seconds(shown) - F.greatest(*ahead))
    last = F.timestamp_seconds(F.unix_seconds(shown) - F.least(*ahead) + 3540)
    return F.size(F.filter(F.sequence(first, last, minute), lambda t: local_hour_start(t, tz) == shown))


def zone_midnight(d, tz: str) -> Column:
    """Epoch seconds of the start of a calendar date in a named zone (assumes a UTC session)."""
    return F.unix_seconds(F.to_utc_timestamp(_col(d).cast("timestamp"), tz))


def local_midnight_utc(d, offset_hours: int = config.OFFSET_HOURS) -> Column:
    """The UTC instant at which the local date ``d`` begins."""
    return F.timestamp_seconds(
        F.unix_date(_col(d)).cast("long") * 86400 - F.lit(offset_hours * 3600)
    )
