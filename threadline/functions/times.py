"""Time conversions that do not depend on the session time zone.

All instants are Spark ``TIMESTAMP`` values (microseconds since the epoch,
UTC). Conversions go through integer microseconds, so the result is the same
whatever ``spark.sql.session.timeZone`` says; local wall-clock times come back
as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch_seconds) -> Column:
    """Epoch seconds to an instant, rounded down to the whole second."""
    return F.timestamp_seconds(F.floor(_col(epoch_seconds)))


def epoch_to_timestamp_exact(epoch_seconds) -> Column:
    """Epoch seconds to an instant, keeping the fraction to the microsecond."""
    return F.timestamp_micros(F.round(_col(epoch_seconds) * MICROS_PER_SECOND).cast("long"))


def timestamp_to_epoch(ts) -> Column:
    """An instant as epoch seconds, microseconds as the fraction."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_DAY)))
    return F.date_from_unix_date(days.cast("int"))


def utc_date_of_epoch(epoch_seconds) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / F.lit(86_400.0)).cast("int"))


def minus_days(ts, days: int | float) -> Column:
    """An instant moved back by exactly ``days`` times 86,400 seconds."""
    micros = int(round(days * MICROS_PER_DAY))
    return F.timestamp_micros(F.unix_micros(_col(ts)) - F.lit(micros))


def _local_micros(ts, zone: str) -> Column:
    """Microseconds that the wall clock in ``zone`` shows since 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def to_local_time(ts, zone: str = "America/Toronto") -> Column:
    """The wall-clock time of an instant in ``zone`` (daylight saving applied)."""
    seconds = (_local_micros(ts, zone).cast("decimal(18,0)") / MICROS_PER_SECOND).cast("decimal(18,6)")
    none = F.lit(0)
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(none, none, none, seconds)


def local_date(ts, zone: str) -> Column:
    """The calendar date of an instant in ``zone``."""
    micros = _local_micros(ts, zone)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def day_start(ts, zone: str = "UTC") -> Column:
    """The instant of the midnight that begins the instant's day in ``zone``."""
    micros = _local_micros(ts, zone)
    return F.to_utc_timestamp(F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY))), zone)


def run_date_key(ts, zone: str = "America/Toronto") -> Column:
    """The local date of an instant as ``year/month/day`` without zero padding."""
    return F.date_format(local_date(ts, zone), "yyyy/M/d")


def same_local_date(a, b, zone: str = "UTC") -> Column:
    """True when two instants fall on the same calendar date in ``zone``."""
    if zone.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return utc_date(a) == utc_date(b)
    return local_date(a, zone) == local_date(b, zone)
