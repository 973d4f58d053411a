"""Instants, wall clocks and segment keys as column expressions.

Instants are epoch milliseconds (``long``). Wall clocks are ``TIMESTAMP_NTZ``.
Conversions go through ``convert_timezone`` with the zone taken from a column,
so every row may have its own zone and nothing depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wallclock(ms) -> Column:
    """Epoch milliseconds -> UTC wall clock (TIMESTAMP_NTZ, millisecond precision)."""
    return F.timestamp_add("MILLISECOND", col(ms), epoch_ntz())


def local_wallclock(ms, tz, whole_seconds: bool = True) -> Column:
    """Epoch milliseconds -> wall clock in zone ``tz``; truncated to the second by default."""
    m = col(ms)
    base = (
        F.timestamp_add("SECOND", F.floor(m / 1000), epoch_ntz())
        if whole_seconds
        else utc_wallclock(m)
    )
    return F.convert_timezone(F.lit("UTC"), col(tz), base)


def wallclock_to_ms(ntz, tz) -> Column:
    """Wall clock in zone ``tz`` -> epoch milliseconds.

    A repeated hour takes the earlier instant; a skipped hour moves forward.
    Use :func:`is_real_wallclock` to drop skipped times.
    """
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), F.convert_timezone(col(tz), F.lit("UTC"), col(ntz)))


def is_real_wallclock(ntz, tz) -> Column:
    """True when the wall clock exists in the zone (not inside a daylight-saving gap)."""
    back = local_wallclock(wallclock_to_ms(ntz, tz), tz, whole_seconds=False)
    return back == col(ntz)


def minute_of_day(ntz) -> Column:
    """Minutes since local midnight, with seconds as a fraction."""
    t = col(ntz)
    return F.hour(t) * 60 + F.minute(t) + F.second(t) / 60.0


def date_start(d) -> Column:
    """A date at 00:00:00 as TIMESTAMP_NTZ."""
    return col(d).cast("date").cast("timestamp_ntz")


def segment_key(label, start_ntz, end_ntz) -> Column:
    """``label#YYYY-MM-DD HH:MM:SS,YYYY-MM-DD HH:MM:SS``, the feature-table key of an instance."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return F.concat(
        col(label), F.lit("#"), F.date_format(col(start_ntz), fmt), F.lit(","), F.date_format(col(end_ntz), fmt)
    )


def daily_key(local_date) -> Column:
    """Segment key of the whole-day instance of a local date."""
    d = F.date_format(col(local_date), "yyyy-MM-dd")
    return F.concat(F.lit("daily#"), d, F.lit(" 00:00:00,"), d, F.lit(" 23:59:59"))


def parse_roster_datetime(text) -> Column:
    """Roster dates: ``YYYY-MM-DD`` (00:00:00) or ``YYYY-MM-DD HH:MM:SS``, as TIMESTAMP_NTZ."""
    t = F.trim(col(text))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("timestamp_ntz"),
    )


def duration_text_ms(text) -> Column:
    """``'1H 25M 0S'``-style text (any subset of H, M, S parts, or ``'0'``) -> milliseconds.

    Returns null when the text is not made only of such parts, or is longer than time can count.
    """
    t = F.trim(col(text))
    valid = t.rlike(r"^(0|[0-9]+[HMS]( [0-9]+[HMS])*)$")

    def part(unit):
        v = F.regexp_extract(t, rf"([0-9]+){unit}", 1)
        return F.when(v == "", F.lit(0)).otherwise(v.try_cast("long"))

    ms = (part("H").cast("double") * 3600 + part("M") * 60 + part("S")) * 1000
    return F.when(valid & (ms < 2.0**53), ms.cast("long"))
