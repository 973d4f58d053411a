"""Episodes: intervals built from point events, and their clipping to instances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import with_neighbours, with_row_numbers, with_run_ids
from ..functions.time import DAY_MS, local_wallclock
from .segments import day_bounds, with_daily_segment

SCREEN_OFF, SCREEN_ON, SCREEN_LOCKED, SCREEN_UNLOCKED = 0, 1, 2, 3


def ios_screen(rows: DataFrame) -> DataFrame:
    """iOS phones log only unlock (3) and lock (2): keep adjacent 3 -> 2 pairs and recode 2 as off (0)."""
    d = with_neighbours(rows, ["device_id"], ["timestamp", "screen_status"], ["screen_status"])
    keep = ((F.col("screen_status") == 3) & (F.col("next.screen_status") == 2)) | (
        (F.col("screen_status") == 2) & (F.col("prev.screen_status") == 3)
    )
    return d.filter(keep).withColumn(
        "screen_status", F.when(F.col("screen_status") == 2, F.lit(0)).otherwise(F.col("screen_status"))
    ).drop("prev", "next")


def unify_screen(rows: DataFrame) -> DataFrame:
    """Recode iOS rows (``platform = 'ios'``) to Android codes; other rows pass unchanged."""
    ios = F.coalesce(F.col("platform") == "ios", F.lit(False))
    return rows.filter(~ios).unionByName(ios_screen(rows.filter(ios)))


def screen_episodes(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Unlock episodes ``(pid, device_id, episode_id, start_timestamp, end_timestamp)``.

    Per device in (timestamp, status) order: a lock within 50 ms after an on or
    off is dropped; an unlock logged < 800 ms before an on takes the on's place;
    on events are dropped; an episode is an unlock directly followed by an off.
    Columns named in ``carry`` are taken from the episode's first row.
    """
    order = ["timestamp", "screen_status"]
    d = with_neighbours(rows, ["device_id"], order, ["timestamp", "screen_status"])
    s, ts = F.col("screen_status"), F.col("timestamp")
    p_s, p_ts = F.col("prev.screen_status"), F.col("prev.timestamp")
    n_s, n_ts = F.col("next.screen_status"), F.col("next.timestamp")
    spurious_lock = (s == 2) & p_s.isin(0, 1) & (ts - p_ts < 50)
    # an unlock followed by an on within 800 ms swaps places with it: the unlock
    # moves to the on's time and the on (now at the unlock's time) is dropped
    unlock_before_on = (s == 3) & (n_s == 1) & (n_ts - ts < 800)
    on_after_unlock = (s == 1) & (p_s == 3) & (ts - p_ts < 800)
    status = F.when(on_after_unlock, F.lit(3)).when(unlock_before_on, F.lit(1)).otherwise(s)
    kept = (
        d.filter(~F.coalesce(spurious_lock, F.lit(False)))
        .withColumn("_status", status)
        .filter(F.col("_status") != 1)
        .select("pid", "device_id", "timestamp", "screen_status", "_status", *carry)
    )
    k = with_neighbours(kept, ["device_id"], order, ["timestamp", "_status"])
    eps = k.filter((F.col("_status") == 3) & (F.col("next._status") == 0)).select(
        "pid",
        "device_id",
        F.col("timestamp").alias("start_timestamp"),
        F.col("next.timestamp").alias("end_timestamp"),
        *carry,
    )
    return with_row_numbers(eps, ["device_id"], ["start_timestamp"], name="episode_id").select(
        "pid", "device_id", "episode_id", "start_timestamp", "end_timestamp", *carry
    )


def resample_episodes(episodes: DataFrame) -> DataFrame:
    """Cut episodes into minute slices: ``n = 1 + (e - s) div 60001`` slices, 60 000 ms apart, each at most 59 999 ms."""
    s, e = F.col("start_timestamp"), F.col("end_timestamp")
    n = F.floor((e - s) / 60001) + 1
    sl = episodes.withColumn("slice", F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))))
    start = s + F.col("slice") * 60000
    return sl.withColumn("_s", start).withColumn("end_timestamp", F.least(e, F.col("_s") + 59999)).withColumn(
        "start_timestamp", F.col("_s")
    ).drop("_s")


def clipped_minutes(a, b) -> F.Column:
    """Minutes of ``[a, b]`` counted as minute slices from ``a`` that each lose 1 ms."""
    span = b - a
    return (span - F.floor(span / 60000)) / 60000.0


def clip_to_daily(episodes: DataFrame, tz: str = "local_timezone") -> DataFrame:
    """Cut episodes at the bounds of the daily instances of their zone.

    Each episode is paired with each local date it touches (at most a few),
    so no join is needed. Adds the segment columns, clipped
    ``start_timestamp``/``end_timestamp`` and ``duration`` in minutes.
    """
    s, e = F.col("start_timestamp"), F.col("end_timestamp")
    d0 = F.to_date(local_wallclock(s, F.col(tz)))
    d1 = F.to_date(local_wallclock(e, F.col(tz)))
    # the bounds travel with the date: as columns of their own they would be worked out again for the filter below
    days = F.transform(F.sequence(d0, d1), lambda d: F.struct(d.alias("date"), *[t.alias(n) for t, n in zip(day_bounds(d, F.col(tz)), ("start", "end"))]))
    x = episodes.withColumn("_day", F.explode(days)).withColumn("local_date", F.col("_day.date"))
    a = F.greatest(s, F.col("_day.start"))
    b = F.least(e, F.col("_day.end"))
    x = x.withColumn("_a", a).withColumn("_b", b).filter(F.col("_a") <= F.col("_b"))
    x = with_daily_segment(x)
    return (
        x.withColumn("episode_start_timestamp", s)
        .withColumn("start_timestamp", F.col("_a"))
        .withColumn("end_timestamp", F.col("_b"))
        .withColumn("duration", clipped_minutes(F.col("_a"), F.col("_b")))
        .drop("_day", "_a", "_b")
    )


def clip_to_instances(episodes: DataFrame, instances: DataFrame, bin_ms: int = DAY_MS) -> DataFrame:
    """Cut episodes at the bounds of arbitrary instances (periodic per zone, or event).

    An interval-overlap join on ``(pid, [zone,] time bin)``; a pair is kept
    only in the bin of ``greatest(start, instance start)`` so it appears once.
    """
    has_zone = "local_timezone" in instances.columns and "local_timezone" in episodes.columns
    keys = ["pid"] + (["local_timezone"] if has_zone else [])
    inst = instances.select(
        *[F.col(c).alias("_i_" + c) for c in keys],
        "local_segment",
        "local_segment_label",
        "local_segment_start_datetime",
        "local_segment_end_datetime",
        F.col("start_ms").alias("_S"),
        F.col("end_ms").alias("_E"),
        F.explode(F.sequence(F.floor(F.col("start_ms") / bin_ms), F.floor(F.col("end_ms") / bin_ms))).alias("_bin"),
    )
    s, e = F.col("start_timestamp"), F.col("end_timestamp")
    ep = episodes.withColumn("_bin_e", F.explode(F.sequence(F.floor(s / bin_ms), F.floor(e / bin_ms))))
    cond = (F.col("_bin_e") == F.col("_bin")) & (s <= F.col("_E")) & (e >= F.col("_S"))
    for c in keys:
        cond = cond & (F.col(c) == F.col("_i_" + c))
    j = ep.join(inst, cond, "inner").filter(F.floor(F.greatest(s, F.col("_S")) / bin_ms) == F.col("_bin"))
    a = F.greatest(s, F.col("_S"))
    b = F.least(e, F.col("_E"))
    return (
        j.withColumn("episode_start_timestamp", s)
        .withColumn("_a", a)
        .withColumn("_b", b)
        .withColumn("start_timestamp", F.col("_a"))
        .withColumn("end_timestamp", F.col("_b"))
        .withColumn("duration", clipped_minutes(F.col("_a"), F.col("_b")))
        .drop("_a", "_b", "_S", "_E", "_bin", "_bin_e", *["_i_" + c for c in keys])
    )


def gap_episodes(
    rows: DataFrame,
    keys: list[str],
    state_cols: list[str],
    gap_minutes: float,
    ts: str = "timestamp",
) -> DataFrame:
    """Episodes of constant state: a row lasts until the next row (minus 1 ms), at most ``gap``.

    A new episode starts when any state column changes or the next row is
    more than ``gap`` away. Returns ``keys``, state, ``start_timestamp``, ``end_timestamp``.
    """
    gap = int(gap_minutes * 60000)
    d = with_neighbours(rows, keys, [ts], [ts, *state_cols])
    change = F.lit(False)
    for c in state_cols:
        change = change | ~F.col(c).eqNullSafe(F.col("prev." + c))
    starts = F.col("prev").isNull() | change | (F.col(ts) - F.col("prev." + ts) > gap)
    end = F.when(F.col("next").isNull(), F.col(ts) + gap).otherwise(
        F.least(F.col("next." + ts) - 1, F.col(ts) + gap)
    )
    d = d.withColumn("_end", end).withColumn("_start", starts).drop("prev", "next")
    d = with_run_ids(d, keys, [ts], F.col("_start"), run_name="_run")
    return d.groupBy(*keys, "_run", *state_cols).agg(
        F.min(ts).alias("start_timestamp"), F.max("_end").alias("end_timestamp")
    ).drop("_run")
