"""Parse, format and bucket timestamps independently of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_MONTH_FIRST = rf"\A(\d\d?)/(\d\d?)/({_YEAR}) (\d\d?:\d\d:\d\d)\z"
_YEAR_FIRST = rf"\A{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_WITH_OFFSET = rf"\A{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{{4}}\z"


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``3/9/2024 7:05:00``, ``2024-03-09 07:05:00`` or ``2024-03-09T07:05:00`` as ``timestamp_ntz``.

    Leading and trailing spaces are ignored. Other formats and invalid dates or times return null.
    """
    trimmed = F.trim(text)
    reordered = F.regexp_replace(trimmed, _MONTH_FIRST, "$3-$1-$2 $4")
    year_first = F.when(trimmed.rlike(_MONTH_FIRST), reordered).when(
        trimmed.rlike(_YEAR_FIRST), trimmed
    )
    return year_first.try_cast("timestamp_ntz")


def parse_instant(text: Column) -> Column:
    """Parse a timestamp of the form ``2024-03-09T07:05:00+0530``; return null for any other input."""
    return F.when(text.rlike(_WITH_OFFSET), text.try_cast("timestamp"))


def format_utc(instant: Column) -> Column:
    """Format ``instant`` in UTC as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return _to_utc_ntz(instant).cast("string")


def format_instant(instant: Column) -> Column:
    """Format ``instant`` as ``yyyy-MM-ddTHH:mm:ss+0000``, which ``parse_instant`` accepts."""
    return F.concat(
        F.replace(format_utc(instant), F.lit(" "), F.lit("T")), F.lit("+0000")
    )


def utc_date(instant: Column) -> Column:
    """Return the date of ``instant`` in UTC."""
    return _to_utc_ntz(instant).cast("date")


def period_start(
    instant: Column, duration: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the start of the tumbling window containing ``instant``, aligned to the Unix epoch plus ``offset``."""
    if duration < timedelta(seconds=1) or duration.microseconds:
        raise ValueError(
            f"a period must be a positive whole number of seconds, not {duration}"
        )
    micros = F.unix_micros(instant)
    microsecond = timedelta(microseconds=1)
    return F.timestamp_micros(
        micros - F.pmod(micros - offset // microsecond, F.lit(duration // microsecond))
    )


def _to_utc_ntz(instant: Column) -> Column:
    # Add seconds to a timestamp_ntz epoch to avoid DST gaps and overlaps in the session time zone.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
