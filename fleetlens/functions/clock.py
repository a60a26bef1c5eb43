"""Clock helpers: epoch seconds to instants and local wall-clock times.

Every helper returns a plain Column built from Spark SQL built-ins, so it stays
inside whole-stage code generation. None of them depends on the session time
zone: wall-clock values are TIMESTAMP_NTZ and are computed with
``convert_timezone`` from an NTZ value that represents UTC.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "Europe/Warsaw"
"""Time zone of the fleet's city; wall-clock columns are expressed in it."""



def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_instant(epoch: str | Column) -> Column:
    """Epoch seconds to a TIMESTAMP (an instant)."""
    return F.timestamp_seconds(_col(epoch))


def epoch_to_utc_wallclock(epoch: str | Column) -> Column:
    """Epoch seconds to the UTC wall-clock time as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(epoch), _ntz_epoch())


def epoch_to_local(epoch: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Epoch seconds to the wall-clock time in ``tz`` without zone.

    In the autumn repeated hour two instants map to one local value; in the
    spring gap no instant maps into the skipped hour. ``from_utc_timestamp``
    shifts the instant by the zone's offset at that instant (independent of
    the session zone); the shifted microseconds are then read as an NTZ value.
    """
    if tz.upper() in ("UTC", "ETC/UTC", "Z"):
        return epoch_to_utc_wallclock(epoch)
    return instant_to_local(F.timestamp_seconds(_col(epoch)), tz)


def instant_to_local(ts: str | Column, tz: str = LOCAL_TZ) -> Column:
    """An instant to the wall-clock time in ``tz`` without zone."""
    shifted = F.from_utc_timestamp(_col(ts), tz)
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), _ntz_epoch())


def wallclock_literal(value: datetime | None) -> Column:
    """``value`` as a TIMESTAMP_NTZ; a plain literal would shift by the session's zone."""
    return F.lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def floor_hour(ntz: str | Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, staying NTZ.

    ``date_trunc`` would return a zoned TIMESTAMP and shift values that fall
    in a daylight-saving gap of the session zone.
    """
    c = _col(ntz)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def floor_minute(ntz: str | Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the minute, staying NTZ."""
    c = _col(ntz)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0)
    )


def wallclock_seconds(ntz: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00 on the wall clock to ``ntz`` (bigint)."""
    return (_col(ntz) - _ntz_epoch()).cast("interval second").cast("bigint")


def wallclock_minutes(ntz: str | Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 on the wall clock (floored)."""
    return F.floor(wallclock_seconds(ntz) / F.lit(60)).cast("bigint")


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of minute boundaries crossed between two wall-clock times.

    10:00:59 to 10:01:01 is 1; 10:00:01 to 10:00:59 is 0.
    """
    return wallclock_minutes(end) - wallclock_minutes(start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in wall-clock seconds (bigint, may be negative)."""
    return wallclock_seconds(end) - wallclock_seconds(start)


def utc_hour_instant(ts: str | Column) -> Column:
    """Truncate an instant to its UTC hour, returned as an instant."""
    return F.timestamp_seconds(
        (F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600)).cast("bigint")
    )

