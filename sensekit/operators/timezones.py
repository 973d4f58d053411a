"""Zone histories and local time.

A phone reports its zone from time to time; a zone holds from its report until
the next different report of the same device. Rows are given the zone in force
at their instant (an as-of match) and then their local wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import DAY_MS, is_real_wallclock, local_wallclock, wallclock_to_ms

DEFAULT_TZ = "America/New_York"

# An IANA zone name: Area/Location, possibly with more parts (America/Argentina/Salta).
IANA_PATTERN = r"([A-Za-z][A-Za-z_]*(?:/[A-Za-z0-9_+\-]+)+)"


def timezone_history(log: DataFrame) -> DataFrame:
    """Zone log ``(device_id, timestamp, timezone)`` -> ``(device_id, tzcode, valid_from, valid_to)``.

    The IANA name is taken from free text (``'GMT-04:00 (America/New_York)'``);
    rows without one are dropped; runs of the same zone collapse into one
    interval; ``valid_to`` is the next interval's start, null for the last.
    Zone logs hold one row per report, so a device-wide window is small.
    """
    clean = (
        log.select(
            "device_id",
            "timestamp",
            F.trim(F.regexp_extract(F.col("timezone"), IANA_PATTERN, 1)).alias("tzcode"),
        )
        .filter(F.col("tzcode") != "")
        .filter(F.col("timestamp").isNotNull())
        .dropDuplicates(["device_id", "timestamp", "tzcode"])
    )
    w = Window.partitionBy("device_id").orderBy("timestamp", "tzcode")
    starts = clean.withColumn("_prev", F.lag("tzcode").over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("tzcode"))
    )
    return starts.select(
        "device_id",
        "tzcode",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(w).alias("valid_to"),
    )


def dominant_timezone(history: DataFrame, as_of: int = 1775433600000, key: str = "device_id") -> DataFrame:
    """Zone of the longest single interval per ``key`` (not the longest total).

    The last interval ends at ``as_of``; intervals starting after it are
    ignored; ties go to the earlier interval.
    """
    h = history.filter(F.col("valid_from") <= F.lit(as_of)).withColumn(
        "_end", F.least(F.coalesce(F.col("valid_to"), F.lit(as_of)), F.lit(as_of))
    ).withColumn("_len", F.col("_end") - F.col("valid_from"))
    best = h.groupBy(key).agg(
        F.max_by(F.struct("tzcode", "_len"), F.struct(F.col("_len"), -F.col("valid_from"))).alias("b")
    )
    return best.select(key, F.col("b.tzcode").alias("dominant_tz"), F.col("b._len").alias("longest_ms"))


def assign_timezone_wallclock(rows: DataFrame, history: DataFrame, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Give rows with a wall clock only (``pid``, ``local_date_time``) their ``local_timezone`` and ``timestamp``.

    ``history`` holds the zone intervals of all phones of each ``pid``. An interval holds from its start on the wall clock
    of its own zone until a later one starts on its own. Rows before the first interval and times that daylight saving
    skips are dropped; a participant without history takes ``default_tz``.
    """
    # A participant's reports of a new zone are few, so a window over them is small.
    w = Window.partitionBy("pid").orderBy("valid_from", "tzcode")
    spans = history.select("pid", "valid_from", "tzcode", local_wallclock("valid_from", F.col("tzcode"), False).alias("_from"))
    spans = spans.withColumn("_until", F.min("_from").over(w.rowsBetween(1, Window.unboundedFollowing)))
    day = F.to_date("local_date_time")
    seen = rows.groupBy("pid").agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    spans = seen.join(spans, "pid", "left").select(
        "pid",
        F.coalesce("tzcode", F.lit(default_tz)).alias("local_timezone"),
        F.coalesce("_from", F.col("_first").cast("timestamp_ntz")).alias("_from"),
        F.coalesce("_until", F.date_add("_last", 1).cast("timestamp_ntz")).alias("_until"),
    ).filter(F.col("_from") < F.col("_until"))
    spans = spans.withColumn("_day", F.explode(F.sequence(F.to_date("_from"), F.to_date("_until"))))
    t = F.col("local_date_time")
    found = rows.drop("timestamp").withColumn("_day", day).join(spans, ["pid", "_day"])
    found = found.filter((t >= F.col("_from")) & (t < F.col("_until"))).drop("_day", "_from", "_until")
    found = found.filter(is_real_wallclock("local_date_time", "local_timezone"))
    return found.withColumn("timestamp", wallclock_to_ms("local_date_time", "local_timezone"))


def assign_timezone(
    rows: DataFrame,
    history: DataFrame,
    default_tz: str = DEFAULT_TZ,
    ts: str = "timestamp",
    device: str = "device_id",
) -> DataFrame:
    """Add ``local_timezone``: the device's zone at the row's instant.

    Rows before the device's first zone report are dropped; devices without
    history take ``default_tz``. The as-of match is an equi-join on
    ``(device, day)`` against intervals cut into UTC days, plus a range
    check, so no device's rows meet in one task; the open last interval and the
    start of history come from a one-row-per-device table.
    """
    per_dev = history.groupBy("device_id").agg(
        F.min("valid_from").alias("_first_from"),
        F.max_by(F.struct("valid_from", "tzcode"), "valid_from").alias("_last"),
    )
    closed = history.filter(F.col("valid_to").isNotNull()).select(
        F.col("device_id").alias("_dev"),
        F.col("tzcode").alias("_tz"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.explode(
            F.sequence(
                F.floor(F.col("valid_from") / DAY_MS),
                F.floor((F.col("valid_to") - 1) / DAY_MS),
            )
        ).alias("_day"),
    ).filter(F.col("_to") > F.col("_from"))
    r = rows.join(per_dev.withColumnRenamed("device_id", device), device, "left")
    r = r.filter(F.col("_first_from").isNull() | (F.col(ts) >= F.col("_first_from")))
    inside = F.col("_first_from").isNotNull() & (F.col(ts) < F.col("_last.valid_from"))
    r = r.withColumn("_rday", F.when(inside, F.floor(F.col(ts) / DAY_MS)))
    cond = (
        (F.col(device) == F.col("_dev"))
        & (F.col("_rday") == F.col("_day"))
        & (F.col(ts) >= F.col("_from"))
        & (F.col(ts) < F.col("_to"))
    )
    r = r.join(closed, cond, "left")
    tz = (
        F.when(F.col("_first_from").isNull(), F.lit(default_tz))
        .when(F.col(ts) >= F.col("_last.valid_from"), F.col("_last.tzcode"))
        .otherwise(F.col("_tz"))
    )
    return r.withColumn("local_timezone", tz).drop(
        "_first_from", "_last", "_rday", "_dev", "_tz", "_from", "_to", "_day"
    )


def localize(rows: DataFrame, ts: str = "timestamp", tz: str = "local_timezone") -> DataFrame:
    """Add ``local_date_time`` (whole seconds), ``local_date``, ``local_hour``, ``local_minute``."""
    ldt = local_wallclock(ts, tz)
    return (
        rows.withColumn("local_date_time", ldt)
        .withColumn("local_date", F.to_date("local_date_time"))
        .withColumn("local_hour", F.hour("local_date_time"))
        .withColumn("local_minute", F.minute("local_date_time"))
    )


def participant_dominant_timezone(history: DataFrame, owners: DataFrame, as_of: int = 1775433600000) -> DataFrame:
    """Dominant zone per participant over the intervals of all their phones."""
    h = history.join(owners.select("device_id", "pid"), "device_id", "inner")
    return dominant_timezone(h, as_of=as_of, key="pid")
