"""Time segments: definitions, instances and assignment of rows to instances.

An instance is a typed row ``(pid, label, start_ms, end_ms, local bounds)``.
Its key in feature tables is ``local_segment = 'label#start,end'`` of the local
bounds to the second. Periodic instances are wall-clock ranges localised in
each zone seen in a participant's data; event instances have a fixed elapsed
length and are labelled in the participant's dominant zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import (
    DAY_MS,
    daily_key,
    date_start,
    duration_text_ms,
    local_wallclock,
    segment_key,
    wallclock_to_ms,
)
from .timezones import DEFAULT_TZ

SEGMENT_COLUMNS = [
    "local_segment",
    "local_segment_label",
    "local_segment_start_datetime",
    "local_segment_end_datetime",
]


# ---------------------------------------------------------------- daily ---------

def day_bounds(local_date, tz) -> tuple[Column, Column]:
    """Instants of 00:00:00.000 and 23:59:59.999 of a local date in a zone."""
    start = date_start(local_date)
    end = F.timestamp_add("MILLISECOND", F.lit(DAY_MS - 1), start)
    return wallclock_to_ms(start, tz), wallclock_to_ms(end, tz)


def with_daily_segment(rows: DataFrame, local_date: str = "local_date") -> DataFrame:
    """Assign localized rows to the whole-day instance of their local date.

    A row lies in the daily instance of its own zone exactly when its local
    date is the instance's date, so no range join is needed.
    """
    d = F.col(local_date)
    return (
        rows.withColumn("local_segment", daily_key(d))
        .withColumn("local_segment_label", F.lit("daily"))
        .withColumn("local_segment_start_datetime", date_start(d))
        .withColumn(
            "local_segment_end_datetime",
            F.timestamp_add("SECOND", F.lit(86399), date_start(d)),
        )
    )


def in_whole_day_windows(days: DataFrame, windows: dict[str, int], local_date: str = "local_date") -> DataFrame:
    """Rows of one day each, once for every window of whole days that holds the day.

    ``windows`` gives each label's length in days; one window starts on every date, so they overlap. A day goes to as many
    windows as they are long together, whatever lies between its rows and the next ones: aggregate to days first.
    """
    starts = [F.struct(F.lit(label).alias("_label"), F.lit(n).alias("_n"), F.lit(back).alias("_back")) for label, n in windows.items() for back in range(n)]
    d = days.withColumn("_w", F.explode(F.array(*starts))).select("*", "_w.*").drop("_w")
    first = date_start(F.date_sub(F.col(local_date), F.col("_back")))
    end = F.timestamp_add("SECOND", F.col("_n") * 86400 - 1, first)
    return (
        d.withColumn("local_segment", segment_key(F.col("_label"), first, end))
        .withColumn("local_segment_label", F.col("_label"))
        .withColumn("local_segment_start_datetime", first)
        .withColumn("local_segment_end_datetime", end)
        .drop("_label", "_n", "_back")
    )


def daily_segments(localized: DataFrame) -> DataFrame:
    """Daily instances per participant and zone, for every date from the first to the last local date.

    ``localized`` holds ``pid``, ``local_timezone`` and ``local_date``. One
    instance per (date, zone seen in the participant's data).
    """
    span = localized.groupBy("pid").agg(F.min("local_date").alias("d0"), F.max("local_date").alias("d1"))
    zones = localized.select("pid", "local_timezone").distinct()
    dates = span.select("pid", F.explode(F.sequence("d0", "d1")).alias("local_date"))
    inst = dates.join(zones, "pid")
    start_ms, end_ms = day_bounds(F.col("local_date"), F.col("local_timezone"))
    return with_daily_segment(inst).select(
        "pid",
        "local_timezone",
        *SEGMENT_COLUMNS,
        start_ms.alias("start_ms"),
        end_ms.alias("end_ms"),
    )


# ------------------------------------------------------------- periodic ---------

def frequency_segments(spark, label: str, minutes: int) -> DataFrame:
    """Periodic definitions tiling each day from midnight in ``minutes`` steps.

    Labels are ``label0000``, ``label0001``, ...; each lasts ``60*minutes - 1``
    seconds; a last tile that does not fit the day is dropped.
    """
    if not 1 <= minutes <= 1440:
        raise ValueError("minutes must be between 1 and 1440")
    n = 1440 // minutes
    return spark.range(n).select(
        F.concat(F.lit(label), F.lpad(F.col("id").cast("string"), 4, "0")).alias("label"),
        (F.col("id") * minutes * 60).alias("start_second"),
        F.lit(minutes * 60 - 1).cast("long").alias("length_seconds"),
        F.lit("every_day").alias("repeats_on"),
        F.lit(0).alias("repeats_value"),
    )


def periodic_definitions(defs: DataFrame) -> DataFrame:
    """Definitions ``(label, start_time 'HH:MM:SS', length text, repeats_on, repeats_value)`` -> typed."""
    st = F.split(F.col("start_time"), ":")
    return defs.select(
        "label",
        (st[0].cast("long") * 3600 + st[1].cast("long") * 60 + F.coalesce(st[2].cast("long"), F.lit(0))).alias("start_second"),
        (duration_text_ms("length") / 1000).cast("long").alias("length_seconds"),
        F.lower(F.trim("repeats_on")).alias("repeats_on"),
        F.col("repeats_value").cast("int").alias("repeats_value"),
    )


def _repeats(d: Column) -> Column:
    """What a date answers to, as an array of (repeats_on, repeats_value); ``every_day`` has the value 0."""
    quarter_start = F.make_date(F.year(d), (F.quarter(d) - 1) * 3 + 1, F.lit(1))
    values = {
        "every_day": F.lit(0),
        "wday": F.weekday(d) + 1,
        "mday": F.dayofmonth(d),
        "qday": F.datediff(d, quarter_start) + 1,
        "yday": F.dayofyear(d),
    }
    return F.array(*[F.struct(F.lit(on).alias("repeats_on"), v.alias("repeats_value")) for on, v in values.items()])


def periodic_segments(localized: DataFrame, definitions: DataFrame, include_past: bool = False) -> DataFrame:
    """Instances of periodic definitions for every date of each participant's data, per zone.

    ``localized`` holds ``pid``, ``local_timezone``, ``local_date``. Weekdays
    count Monday as 1. With ``include_past`` the first date moves back by the
    longest length so instances that started before the data are included.
    Overlapping instances of one label are put in lanes:
    instance ``i`` is in lane ``i mod (length div period + 1)``.
    """
    span = localized.groupBy("pid").agg(F.min("local_date").alias("d0"), F.max("local_date").alias("d1"))
    if include_past:
        longest = definitions.agg(F.max("length_seconds")).first()[0] or 0
        span = span.withColumn("d0", F.date_sub("d0", int(-(-longest // 86400))))
    zones = localized.select("pid", "local_timezone").distinct()
    dates = span.select("pid", F.explode(F.sequence("d0", "d1")).alias("d"))
    dates = dates.withColumn("_r", F.explode(_repeats(F.col("d")))).select("pid", "d", "_r.*")
    value = F.when(F.col("repeats_on") == "every_day", 0).otherwise(F.col("repeats_value"))
    inst = dates.join(definitions.withColumn("repeats_value", value), ["repeats_on", "repeats_value"])
    inst = inst.withColumn(
        "local_segment_start_datetime",
        F.timestamp_add("SECOND", F.col("start_second"), date_start(F.col("d"))),
    ).withColumn(
        "local_segment_end_datetime",
        F.timestamp_add("SECOND", F.col("length_seconds"), F.col("local_segment_start_datetime")),
    )
    inst = inst.join(zones, "pid")
    start_ms = wallclock_to_ms("local_segment_start_datetime", "local_timezone")
    end_ms = wallclock_to_ms("local_segment_end_datetime", "local_timezone") + 999
    period_days = F.when(F.col("repeats_on") == "every_day", 1).when(F.col("repeats_on") == "wday", 7).otherwise(28)
    lanes = F.floor(F.col("length_seconds") / (period_days * 86400)) + 1
    w = Window.partitionBy("pid", "local_timezone", "label").orderBy("d")
    return inst.select(
        "pid",
        "local_timezone",
        segment_key(F.col("label"), F.col("local_segment_start_datetime"), F.col("local_segment_end_datetime")).alias("local_segment"),
        F.col("label").alias("local_segment_label"),
        "local_segment_start_datetime",
        "local_segment_end_datetime",
        start_ms.alias("start_ms"),
        end_ms.alias("end_ms"),
        ((F.dense_rank().over(w) - 1) % lanes).alias("lane"),
    )


# ---------------------------------------------------------------- events --------

MIN_EVENT_MS = 10**12  # smaller numbers are taken for seconds


def validate_event_segments(events: DataFrame) -> DataFrame:
    """Every violation in an event table, one row per (row, violation).

    ``events`` must carry ``row_id`` (position in the source). Violations:
    null_timestamp, seconds_timestamp, bad_length, bad_shift, bad_direction,
    duplicate (same event ignoring label; later rows), overlap (shares time with
    another valid event of the same label and device that starts earlier, or at
    the same time and stands earlier). A duplicate is not compared with the
    rows it repeats, but with all others.
    """
    ts = F.col("event_timestamp")
    checks = {
        "null_timestamp": ts.isNull(),
        "seconds_timestamp": ts.isNotNull() & (ts < F.lit(MIN_EVENT_MS)),
        "bad_length": duration_text_ms("length").isNull(),
        "bad_shift": duration_text_ms("shift").isNull(),
        "bad_direction": ~F.coalesce(F.col("shift_direction").isin(-1, 0, 1), F.lit(False)),
    }
    flagged = events.select(
        "row_id",
        "label",
        "device_id",
        F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]).alias("_v"),
    ).select("row_id", "label", "device_id", F.explode(F.array_compact("_v")).alias("violation"))
    same = Window.partitionBy("event_timestamp", "length", "shift", "shift_direction", "device_id").orderBy("row_id")
    dups = (
        events.withColumn("_k", F.row_number().over(same))
        .filter(F.col("_k") > 1)
        .select("row_id", "label", "device_id", F.lit("duplicate").alias("violation"))
    )
    event = F.struct("event_timestamp", "length", "shift", "shift_direction")
    inst = event_bounds(events).filter(F.col("start_ms").isNotNull()).withColumn("_event", event)
    # Repeats of an event start together: any earlier start is another event, and
    # among equal starts the first row of another event decides.
    earlier = Window.partitionBy("label", "device_id").orderBy("start_ms").rangeBetween(Window.unboundedPreceding, -1)
    together = Window.partitionBy("label", "device_id", "start_ms")
    inst = inst.withColumn("_prev_end", F.max("end_ms").over(earlier)).withColumn(
        "_first", F.min(F.struct("row_id", "_event")).over(together)
    )
    other = F.col("_event") != F.col("_first._event")
    inst = inst.withColumn("_second", F.min(F.when(other, F.col("row_id"))).over(together))
    overlaps = (F.col("_prev_end") >= F.col("start_ms")) | other | (F.col("_second") < F.col("row_id"))
    over = inst.filter(overlaps).select("row_id", "label", "device_id", F.lit("overlap").alias("violation"))
    return flagged.unionByName(dups).unionByName(over)


def require_valid_events(events: DataFrame) -> DataFrame:
    """``events`` unchanged, or an error that counts the violations by kind."""
    found = validate_event_segments(events).groupBy("violation").count().orderBy("violation").collect()
    if found:
        raise ValueError("invalid event segments: " + ", ".join(f"{r['count']} x {r['violation']}" for r in found))
    return events


def event_bounds(events: DataFrame) -> DataFrame:
    """Add ``start_ms`` and ``end_ms`` to valid event rows (null for invalid rows).

    start = event +/- shift by direction; end = start + length + 999 ms.
    """
    ts = F.col("event_timestamp")
    length = duration_text_ms("length")
    shift = duration_text_ms("shift")
    ok = (
        ts.isNotNull()
        & (ts >= F.lit(MIN_EVENT_MS))
        & length.isNotNull()
        & shift.isNotNull()
        & F.col("shift_direction").isin(-1, 0, 1)
    )
    start = ts + F.col("shift_direction") * shift
    return events.withColumn("start_ms", F.when(ok, start)).withColumn(
        "end_ms", F.when(ok, start + length + 999)
    )


def event_segments(events: DataFrame, owners: DataFrame, zones: DataFrame, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Elapsed-time instances of valid events for the participant owning ``device_id``.

    ``zones`` is ``(pid, dominant_tz)``; local bounds are in that zone (or
    ``default_tz``), to the second.
    """
    e = event_bounds(events.dropDuplicates()).filter(F.col("start_ms").isNotNull())
    e = e.join(owners.select("device_id", "pid"), "device_id", "inner")
    e = e.join(zones.select("pid", "dominant_tz"), "pid", "left")
    tz = F.coalesce(F.col("dominant_tz"), F.lit(default_tz))
    e = e.withColumn("local_segment_start_datetime", local_wallclock("start_ms", tz)).withColumn(
        "local_segment_end_datetime", local_wallclock("end_ms", tz)
    )
    return e.select(
        "pid",
        segment_key(F.col("label"), F.col("local_segment_start_datetime"), F.col("local_segment_end_datetime")).alias("local_segment"),
        F.col("label").alias("local_segment_label"),
        "local_segment_start_datetime",
        "local_segment_end_datetime",
        "start_ms",
        "end_ms",
    ).dropDuplicates(["pid", "local_segment"])


# ------------------------------------------------------------ assignment --------

def assign_segments(rows: DataFrame, instances: DataFrame, ts: str = "timestamp", bin_ms: int = DAY_MS) -> DataFrame:
    """Join each row to every instance with ``start_ms <= ts <= end_ms``.

    Periodic instances carry ``local_timezone`` and match rows of that zone;
    event instances match any zone. The range join is an equi-join on
    ``(pid, zone, time bin)`` with instances cut into bins, plus a range check.
    """
    inst = instances
    has_zone = "local_timezone" in inst.columns
    cols = ["pid"] + (["local_timezone"] if has_zone else [])
    binned = inst.select(
        *[F.col(c).alias("_i_" + c) for c in cols],
        *SEGMENT_COLUMNS,
        F.col("start_ms").alias("_s"),
        F.col("end_ms").alias("_e"),
        F.explode(F.sequence(F.floor(F.col("start_ms") / bin_ms), F.floor(F.col("end_ms") / bin_ms))).alias("_bin"),
    )
    r = rows.withColumn("_rbin", F.floor(F.col(ts) / bin_ms))
    cond = (F.col("_rbin") == F.col("_bin")) & (F.col(ts) >= F.col("_s")) & (F.col(ts) <= F.col("_e"))
    for c in cols:
        cond = cond & (F.col(c) == F.col("_i_" + c))
    out = r.join(binned, cond, "inner")
    return out.drop("_rbin", "_bin", "_s", "_e", *["_i_" + c for c in cols])


def filter_study_dates(rows: DataFrame, devices: DataFrame, family: str = "phone") -> DataFrame:
    """Keep rows with ``start_date <= local_date_time <= end_date`` of their participant; absent bounds do not restrict."""
    bounds = devices.filter(F.col("family") == family).groupBy("pid").agg(
        F.first("start_date", ignorenulls=True).alias("_sd"), F.first("end_date", ignorenulls=True).alias("_ed")
    )
    r = rows.join(bounds, "pid", "left")
    keep = (F.col("_sd").isNull() | (F.col("local_date_time") >= F.col("_sd"))) & (
        F.col("_ed").isNull() | (F.col("local_date_time") <= F.col("_ed"))
    )
    return r.filter(keep).drop("_sd", "_ed")


def whole_day_instances(df: DataFrame) -> DataFrame:
    """Keep instances running from 00:00:00 to 23:59:59 (one or more whole days)."""
    return df.filter(
        (F.date_format("local_segment_start_datetime", "HH:mm:ss") == "00:00:00")
        & (F.date_format("local_segment_end_datetime", "HH:mm:ss") == "23:59:59")
    )


__all__ = [
    "assign_segments",
    "daily_segments",
    "day_bounds",
    "event_bounds",
    "event_segments",
    "filter_study_dates",
    "frequency_segments",
    "in_whole_day_windows",
    "periodic_definitions",
    "periodic_segments",
    "require_valid_events",
    "validate_event_segments",
    "whole_day_instances",
    "with_daily_segment",
]
