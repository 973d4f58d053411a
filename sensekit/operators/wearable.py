"""Wearable (tracker and wristband) features per (pid, local_segment).

Tracker rows carry a local wall clock (``local_date_time``) and no instant;
they are assigned to instances by that wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import describe, signal_stats
from ..functions.time import DAY_MS
from .segments import in_whole_day_windows, with_daily_segment

SEG = ["pid", "local_segment"]
HR_ZONES = ("outofrange", "fatburn", "cardio", "peak")


def wallclock_daily(rows: DataFrame, owners: DataFrame, col: str = "local_date_time") -> DataFrame:
    """Tracker rows with ``pid`` (from the roster's tracker ids) and their daily instance."""
    d = rows.join(owners.select("device_id", "pid"), "device_id", "inner")
    return with_daily_segment(d.withColumn("local_date", F.to_date(col)))


def heartrate_intraday_features(rows: DataFrame) -> DataFrame:
    """Signal statistics of ``heartrate`` and minutes in each zone.

    Minutes in a zone = rows in the zone / the participant's mean rows per
    sensed minute (a per-participant scalar joined back).
    """
    per_min = rows.groupBy("pid").agg(
        (F.count("*") / F.count_distinct(F.date_trunc("minute", "local_date_time"))).alias("_rpm")
    )
    d = rows.join(per_min, "pid")
    stats = signal_stats("heartrate", "hr")
    zones = [
        F.coalesce(F.count(F.when(F.col("heartrate_zone") == z, 1)) / F.first("_rpm"), F.lit(0.0)).alias(f"minuteson{z}zone")
        for z in HR_ZONES
    ]
    return d.groupBy(*SEG).agg(*stats, *zones)


def heartrate_summary_features(rows: DataFrame) -> DataFrame:
    """Statistics of known resting rates and the sum of peak-zone calories of all days, over whole-day instances."""
    return rows.groupBy(*SEG).agg(
        *describe("heartrate_daily_restinghr", "restinghr"),
        F.coalesce(F.sum("heartrate_daily_caloriespeak"), F.lit(0.0)).alias("sumcaloriespeak"),
    )


def steps_summary_features(rows: DataFrame) -> DataFrame:
    """``{max,min,avg,median,std}sumsteps`` of daily totals."""
    return rows.groupBy(*SEG).agg(*describe(F.col("steps").cast("double"), "sumsteps"))


def steps_intraday_features(rows: DataFrame, threshold: int = 10, interval_minutes: float = 5.0) -> DataFrame:
    """Step statistics and bouts: runs of consecutive samples (time order) at or above
    ``threshold`` (active) or below it (sedentary); duration = samples x their
    ``interval_minutes`` (the parameter where the payload named none).

    Runs are cut per instance; an instance holds at most one day of samples,
    so its window is small.
    """
    s = F.col("steps").cast("double")
    d = rows.withColumn("_active", (F.col("steps") >= threshold).cast("int"))
    w = Window.partitionBy(*SEG).orderBy("local_date_time")
    d = d.withColumn(
        "_start", F.coalesce((F.lag("_active").over(w) != F.col("_active")).cast("int"), F.lit(1))
    ).withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stats = d.groupBy(*SEG).agg(
        F.sum(s).alias("sumsteps"), F.max(s).alias("maxsteps"), F.min(s).alias("minsteps"),
        F.avg(s).alias("avgsteps"), F.stddev_samp(s).alias("stdsteps"),
    )
    bouts = d.groupBy(*SEG, "_run", "_active").agg(F.sum(F.coalesce("interval_minutes", F.lit(interval_minutes))).alias("_dur"))
    agg = []
    for flag, name in ((1, "active"), (0, "sedentary")):
        dur = F.when(F.col("_active") == flag, F.col("_dur"))
        agg += [
            F.count(dur).alias(f"countepisode{name}bout"),
            F.coalesce(F.sum(dur), F.lit(0.0)).alias(f"sumduration{name}bout"),
            F.max(dur).alias(f"maxduration{name}bout"),
            F.min(dur).alias(f"minduration{name}bout"),
            F.avg(dur).alias(f"avgduration{name}bout"),
            F.stddev_samp(dur).alias(f"stdduration{name}bout"),
        ]
    return stats.join(bouts.groupBy(*SEG).agg(*agg), SEG)


def exclude_sleep(samples: DataFrame, sleep: DataFrame, by: str = "device_id") -> DataFrame:
    """Drop samples whose wall clock lies in ``[start, end]`` of any sleep record with the same ``by``.

    An anti join on ``(by, date)`` with sleeps cut into the dates they
    touch, plus the range check.
    """
    s = sleep.select(
        F.col(by).alias("_by"),
        F.col("local_start_date_time").alias("_s"),
        F.col("local_end_date_time").alias("_e"),
        F.explode(F.sequence(F.to_date("local_start_date_time"), F.to_date("local_end_date_time"))).alias("_d"),
    )
    x = samples.withColumn("_sd", F.to_date("local_date_time"))
    cond = (
        (F.col(by) == F.col("_by"))
        & (F.col("_sd") == F.col("_d"))
        & (F.col("local_date_time") >= F.col("_s"))
        & (F.col("local_date_time") <= F.col("_e"))
    )
    return x.join(s, cond, "left_anti").drop("_sd")


def exclude_nights(samples: DataFrame, sleep: DataFrame, start_minute: int = 23 * 60, end_minute: int = 7 * 60) -> DataFrame:
    """Drop samples in a fixed nightly window, bounds included, unless the participant recorded any sleep during that night.

    The window runs from ``start_minute`` of a date to ``end_minute`` of the next one, or of the same one if that is later.
    A night that overlaps a recorded sleep is left to the record as a whole.
    """
    next_day = int(end_minute <= start_minute)
    minute = F.hour("local_date_time") * 60 + F.minute("local_date_time") + F.second("local_date_time") / 60.0
    today = F.to_date("local_date_time")
    night = F.when((minute >= start_minute) & (F.lit(bool(next_day)) | (minute <= end_minute)), today)
    if next_day:
        night = night.when(minute <= end_minute, F.date_sub(today, 1))
    first, last = F.date_sub(F.to_date("local_start_date_time"), 1), F.to_date("local_end_date_time")
    nights = sleep.select("pid", "local_start_date_time", "local_end_date_time", F.explode(F.sequence(first, last)).alias("_night"))
    begins = F.timestamp_add("MINUTE", F.lit(start_minute), F.col("_night").cast("timestamp_ntz"))
    ends = F.timestamp_add("MINUTE", F.lit(end_minute + 1440 * next_day), F.col("_night").cast("timestamp_ntz"))
    overlaps = (begins < F.col("local_end_date_time")) & (ends > F.col("local_start_date_time"))
    recorded = nights.filter(overlaps).select("pid", "_night").distinct().withColumn("_recorded", F.lit(True))
    d = samples.withColumn("_night", night).join(recorded, ["pid", "_night"], "left")
    return d.filter(F.col("_night").isNull() | F.col("_recorded")).drop("_night", "_recorded")


def multiday_features(steps: DataFrame, restinghr: DataFrame, main_sleep: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Steps, resting heart rate and main sleep over overlapping windows of whole days (``windows``: label and length in days).

    The inputs hold one value per row with ``pid`` and ``local_date``. Only these daily values go into the windows, each into
    as many as hold its day; no window reads another's rows again.
    """
    empty = {"steps": "double", "restinghr": "double", "minutes_asleep": "double", "efficiency": "double", "sleeps": "int"}

    def values(df: DataFrame, **known) -> DataFrame:
        return df.select("pid", "local_date", *[known.get(c, F.lit(None)).cast(t).alias(c) for c, t in empty.items()])

    days = values(steps.filter("steps is not null"), steps=F.col("steps"))
    days = days.unionByName(values(restinghr.filter("restinghr is not null"), restinghr=F.col("restinghr")))
    sleep = {c: F.col(c) for c in ("minutes_asleep", "efficiency")}
    days = days.unionByName(values(main_sleep, sleeps=F.lit(1), **sleep))
    return in_whole_day_windows(days, windows).groupBy(*SEG, "local_segment_label").agg(
        *describe("steps", "sumsteps"),
        *describe("restinghr", "restinghr"),
        F.count("sleeps").alias("countepisodemain"),
        F.coalesce(F.sum("minutes_asleep"), F.lit(0.0)).alias("sumdurationasleepmain"),
        F.avg("minutes_asleep").alias("avgdurationasleepmain"),
        F.avg("efficiency").alias("avgefficiencymain"),
    )


# activity classes of intraday calorie samples by level
CALORIE_LEVELS = {"sedentary": 0, "lightlyactive": 1, "fairlyactive": 2, "veryactive": 3}


def calorie_episode_features(rows: DataFrame, gap_minutes: int = 5, mvpa_level: int = 2) -> DataFrame:
    """Episodes per activity class within each instance: runs of the class's samples
    no more than ``gap_minutes`` apart; duration = span in minutes + 1.

    Classes are levels 0-3 and mvpa (level >= ``mvpa_level``). Per class:
    countepisode and sum, avg, min, max, std of duration (sum 0 when none).
    """
    classes = {name: F.col("level") == lv for name, lv in CALORIE_LEVELS.items()}
    classes["mvpa"] = F.col("level") >= mvpa_level
    parts = [rows.filter(cond).withColumn("_class", F.lit(name)) for name, cond in classes.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    w = Window.partitionBy(*SEG, "_class").orderBy("local_date_time")
    gap = F.timestamp_diff("SECOND", F.lag("local_date_time").over(w), F.col("local_date_time"))
    u = u.withColumn("_start", F.coalesce((gap > gap_minutes * 60).cast("int"), F.lit(1))).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    eps = u.groupBy(*SEG, "_class", "_run").agg(
        (F.timestamp_diff("SECOND", F.min("local_date_time"), F.max("local_date_time")) / 60.0 + 1).alias("_dur"),
        F.sum("value").alias("_cal"),
    )
    instances = rows.select(*SEG).distinct()
    agg = []
    for name in classes:
        dur = F.when(F.col("_class") == name, F.col("_dur"))
        agg += [
            F.count(dur).alias(f"countepisode{name}"),
            F.coalesce(F.sum(dur), F.lit(0.0)).alias(f"sumduration{name}"),
            F.avg(dur).alias(f"avgduration{name}"),
            F.min(dur).alias(f"minduration{name}"),
            F.max(dur).alias(f"maxduration{name}"),
            F.stddev_samp(dur).alias(f"stdduration{name}"),
            F.sum(F.when(F.col("_class") == name, F.col("_cal"))).alias(f"sumcalories{name}"),
        ]
    feats = eps.groupBy(*SEG).agg(*agg)
    filled = instances.join(feats, SEG, "left")
    for name in classes:
        filled = filled.withColumn(f"countepisode{name}", F.coalesce(f"countepisode{name}", F.lit(0)).cast("long"))
        filled = filled.withColumn(f"sumduration{name}", F.coalesce(f"sumduration{name}", F.lit(0.0)))
    return filled


def activity_episodes(rows: DataFrame, gap_minutes: int = 5, mvpa_level: int = 2, high_met: float = 3.0) -> DataFrame:
    """Unbroken runs of samples of one type within an instance, each sample at most ``gap_minutes`` after the one before.

    Types are the four levels, mvpa (level >= ``mvpa_level``), lowmet and highmet (METs below, or from, ``high_met``); a sample
    belongs to up to three of them and all types are numbered in one pass. ``start`` and ``end`` are minutes from midnight.
    """
    level, mets = F.col("level"), F.col("mets")
    types = {name: level == value for name, value in CALORIE_LEVELS.items()}
    types |= {"mvpa": level >= mvpa_level, "lowmet": mets < high_met, "highmet": mets >= high_met}
    own = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in types.items()]))
    d = rows.withColumn("episode_type", F.explode(own))
    w = Window.partitionBy(*SEG, "episode_type").orderBy("local_date_time")
    gap = F.timestamp_diff("SECOND", F.lag("local_date_time").over(w), F.col("local_date_time"))
    d = d.withColumn("_new", F.coalesce((gap > gap_minutes * 60).cast("int"), F.lit(1)))
    d = d.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    minute = F.timestamp_diff("SECOND", F.col("local_segment_start_datetime"), F.col("local_date_time")) / 60.0
    return d.groupBy(*SEG, "episode_type", "_run").agg(
        F.min(minute).alias("start"), (F.max(minute) + 1).alias("end"),
        (F.max(minute) + 1 - F.min(minute)).alias("duration"),
        F.sum("value").alias("calories"), F.sum("mets").alias("mets"),
    )


def activity_episode_times(episodes: DataFrame) -> DataFrame:
    """Per instance and type: number of episodes, times of the first, last and longest (the earliest of equals), and
    sum, avg, min, max and std of their duration, calories and METs."""
    picks = {"first": F.min(F.struct("start", "end")), "last": F.max(F.struct("start", "end"))}
    longest = F.min(F.struct((-F.col("duration")).alias("_d"), "start", "end"))
    named = [pick.alias(name) for name, pick in (picks | {"longest": longest}).items()]
    stats = ("sum", "avg", "min", "max", "std")
    measured = [c for name in ("duration", "calories", "mets") for c in describe(name, name, stats)]
    times = [F.col(f"{name}.{at}").alias(f"{at}time{name}episode") for name in ("first", "last", "longest") for at in ("start", "end")]
    out = episodes.groupBy(*SEG, "episode_type").agg(F.count("*").alias("countepisode"), *named, *measured)
    return out.select(*SEG, "episode_type", "countepisode", *times, *[f"{stat}{name}" for name in ("duration", "calories", "mets") for stat in stats])


def wearable_yield(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Minute and hour yield of wall-clock samples per daily instance (length 24 h - 1 ms)."""
    L = (DAY_MS - 1) / 60000.0
    m = rows.withColumn("_min", (F.hour("local_date_time") * 60 + F.minute("local_date_time")))
    hours = m.groupBy(*SEG, F.floor(F.col("_min") / 60).alias("_h")).agg(F.count_distinct("_min").alias("_m"))
    hours = hours.withColumn("_valid", (F.col("_m") / min(L, 60.0)) > threshold)
    return hours.groupBy(*SEG).agg(
        (F.sum("_m") / L).alias("ratiovalidyieldedminutes"),
        (F.sum(F.col("_valid").cast("double")) / (L / 60.0)).alias("ratiovalidyieldedhours"),
    )


def sleep_summary_by_type(summary: DataFrame, owners: DataFrame, last_night_end: int = 660) -> DataFrame:
    """Sleep per sleep day for ``sleep_type`` main, nap and all: counts, minutes, efficiency, bed and wake times.

    A record counts for its own sleep day and gives the wake times of the day after. Where a day has records but none of
    a type, its count and minutes are 0; on a day without records they are null.
    """
    day = F.to_date(F.timestamp_add("MINUTE", F.lit(-last_night_end), F.col("local_start_date_time")))
    s = summary.join(owners.select("device_id", "pid"), "device_id").withColumn("_day", day)
    s = s.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("local_date", F.date_add("_day", F.col("_later")))
    is_main = F.col("is_main_sleep")
    types = {"main": F.coalesce(is_main == 1, F.lit(False)), "nap": F.coalesce(is_main == 0, F.lit(False)), "all": F.lit(True)}
    types = [F.struct(F.lit(t).alias("sleep_type"), m.alias("member")) for t, m in types.items()]
    s = with_daily_segment(s.withColumn("_t", F.explode(F.array(*types))).select("*", "_t.*"))
    own = F.col("_later") == 0
    mine, before = own & F.col("member"), ~own & F.col("member")
    recorded = F.count(F.when(own, 1)) > 0

    def from_midnight(t):
        return F.timestamp_diff("SECOND", F.col("local_segment_start_datetime"), F.col(t)) / 60.0

    minutes = {
        "afterwakeup": "minutes_after_wakeup", "asleep": "minutes_asleep", "awake": "minutes_awake",
        "tofallasleep": "minutes_to_fall_asleep", "inbed": "minutes_in_bed",
    }
    durations = [
        F.when(recorded, F.coalesce(fn(F.when(mine, F.col(c))).cast("double"), F.lit(0.0))).alias(f"{stat}duration{name}")
        for stat, fn in (("sum", F.sum), ("avg", F.avg))
        for name, c in minutes.items()
    ]
    bed, wake = F.when(mine, from_midnight("local_start_date_time")), F.when(before, from_midnight("local_end_date_time"))
    return s.groupBy(*SEG, "sleep_type").agg(
        F.when(recorded, F.count(F.when(mine, 1))).alias("countepisode"),
        *durations,
        F.avg(F.when(mine, F.col("efficiency"))).alias("avgefficiency"),
        F.min(bed).alias("firstbedtime"),
        F.max(bed).alias("lastbedtime"),
        F.min(wake).alias("firstwaketime"),
        F.max(wake).alias("lastwaketime"),
    )


def sleep_summary_features(summary: DataFrame, owners: DataFrame, last_night_end: int = 660) -> DataFrame:
    """Per sleep day: countepisodemain, avgefficiencymain, sumdurationasleepmain,
    sumdurationinbedmain (0 when the day has no main sleep) and firstbedtimemain
    (minutes from the sleep day's midnight to the earliest main start).
    """
    s = summary.join(owners.select("device_id", "pid"), "device_id", "inner").withColumn(
        "local_date", F.to_date(F.timestamp_add("MINUTE", F.lit(-last_night_end), F.col("local_start_date_time")))
    )
    s = with_daily_segment(s)
    main = F.col("is_main_sleep") == 1
    bed = F.timestamp_diff("SECOND", F.col("local_segment_start_datetime"), F.col("local_start_date_time")) / 60.0
    return s.groupBy(*SEG).agg(
        F.count(F.when(main, 1)).alias("countepisodemain"),
        F.avg(F.when(main, F.col("efficiency"))).alias("avgefficiencymain"),
        F.coalesce(F.sum(F.when(main, F.col("minutes_asleep"))), F.lit(0)).cast("double").alias("sumdurationasleepmain"),
        F.coalesce(F.sum(F.when(main, F.col("minutes_in_bed"))), F.lit(0)).cast("double").alias("sumdurationinbedmain"),
        F.min(F.when(main, bed)).alias("firstbedtimemain"),
    )


def sleep_episodes(levels: DataFrame) -> DataFrame:
    """Runs of one level within a record; end = start + 1000 x sum(seconds) - 1 ms (as wall clock).

    ``unified_level`` is 0 for awake, restless and wake, else 1. A record's
    rows are few (one night), so the run window is per record.
    """
    w = Window.partitionBy("device_id", "type_episode_id").orderBy("local_date_time")
    d = levels.withColumn(
        "_start", F.coalesce((F.lag("level").over(w) != F.col("level")).cast("int"), F.lit(1))
    ).withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    e = d.groupBy("device_id", "type_episode_id", "_run", "level", "is_main_sleep", "type").agg(
        F.min("local_date_time").alias("local_start_date_time"), F.sum("duration").alias("_secs")
    )
    return e.select(
        "device_id", "type_episode_id", "is_main_sleep", "type", "level",
        F.when(F.col("level").isin("awake", "restless", "wake"), 0).otherwise(1).alias("unified_level"),
        "local_start_date_time",
        F.timestamp_add("MILLISECOND", F.col("_secs") * 1000 - 1, F.col("local_start_date_time")).alias("local_end_date_time"),
        (F.col("_secs") / 60.0).alias("duration"),
    )


# sleep levels by family: the tracker's two scales, the scale common to both, and whole sleeps
SLEEP_LEVELS = {
    "classic": ("asleep", "restless", "awake"),
    "stages": ("deep", "light", "rem", "wake"),
    "unified": ("asleep", "awake"),
    "all": ("all",),
}
SLEEP_STATS = ("sum", "max", "min", "avg", "median", "std")


def sleep_stage_features(episodes: DataFrame) -> DataFrame:
    """Episodes per (pid, local_segment, sleep_type, family, level): count, durations in minutes and ratios.

    ``sleep_type`` is main, nap or all. Neighbouring episodes of one unified level count as one, and a whole sleep is one
    episode of level ``all``. Every instance has a row for every type and level, with zeros where nothing was recorded.
    ``ratio{count,duration}`` is the level's share of its family within the sleep type, ``typeratio{count,duration}`` the
    sleep type's share of all sleep at that level; both are null where there is nothing to share.
    """
    unified = F.when(F.col("unified_level") == 1, "asleep").otherwise("awake")
    views = [(F.col("type"), F.col("level")), (F.lit("unified"), unified), (F.lit("all"), F.lit("all"))]
    views = F.array(*[F.struct(family.alias("family"), level.alias("level")) for family, level in views])
    d = episodes.withColumn("_v", F.explode(views)).drop("type", "level").select("*", "_v.*")
    record = [*SEG, "device_id", "type_episode_id", "family"]
    w = Window.partitionBy(*record).orderBy("local_start_date_time")
    d = d.withColumn("_new", F.coalesce((F.lag("level").over(w) != F.col("level")).cast("int"), F.lit(1)))
    d = d.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = d.groupBy(*record, "_run", "level", "is_main_sleep").agg(F.sum("duration").alias("duration"))
    own_type = F.when(F.col("is_main_sleep") == 1, "main").otherwise("nap")
    runs = runs.withColumn("sleep_type", F.explode(F.array(own_type, F.lit("all"))))
    key = [*SEG, "sleep_type", "family", "level"]
    found = runs.groupBy(*key).agg(F.count("*").alias("countepisode"), *describe("duration", "duration", SLEEP_STATS))

    grid = [
        F.struct(F.lit(t).alias("sleep_type"), F.lit(family).alias("family"), F.lit(level).alias("level"))
        for t in ("main", "nap", "all") for family, levels in SLEEP_LEVELS.items() for level in levels
    ]
    every = episodes.select(*SEG).distinct().withColumn("_g", F.explode(F.array(*grid))).select(*SEG, "_g.*")
    out = every.join(found, key, "left").fillna(0, ["countepisode", *[f"{stat}duration" for stat in SLEEP_STATS]])
    for name, total in (("count", "countepisode"), ("duration", "sumduration")):
        in_family = F.sum(total).over(Window.partitionBy(*SEG, "sleep_type", "family"))
        all_types = F.max(total).over(Window.partitionBy(*SEG, "family", "level"))
        out = out.withColumn(f"ratio{name}", F.try_divide(total, in_family))
        out = out.withColumn(f"typeratio{name}", F.try_divide(total, all_types))
    return out


def sleep_timing(episodes: DataFrame, last_night_end: int = 660) -> DataFrame:
    """Main-sleep nights: start, end and midpoint in minutes from the night's midnight.

    A start before ``last_night_end`` belongs to the day before (+1440).
    Returns per (pid, night): starttime, endtime, midpoint, weekend flag
    (Friday and Saturday nights).
    """
    d = episodes.filter(F.col("is_main_sleep") == 1)
    night = F.to_date(F.timestamp_add("MINUTE", F.lit(-last_night_end), F.col("local_start_date_time")))
    d = d.withColumn("night", night)
    n = d.groupBy("pid", "night").agg(
        F.min("local_start_date_time").alias("_s"), F.max("local_end_date_time").alias("_e")
    )
    base = F.to_timestamp_ntz(F.date_format("night", "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
    start = F.timestamp_diff("SECOND", base, F.col("_s")) / 60.0
    end = F.timestamp_diff("SECOND", base, F.col("_e")) / 60.0
    return n.select(
        "pid", "night",
        start.alias("starttime"), end.alias("endtime"), ((start + end) / 2).alias("midpoint"),
        F.dayofweek("night").isin(6, 7).alias("weekend"),
    )


def sleep_levels_by_night(episodes: DataFrame, last_night_end: int = 660) -> DataFrame:
    """Average minutes and share of each sleep level over week, weekend and all nights of main sleep.

    A sleep belongs to the night of its start date, or of the date before if it starts before ``last_night_end`` minutes;
    weekend nights are those of Friday and Saturday. All levels of all families count for every night, with 0 where missing.
    """
    d = episodes.filter(F.col("is_main_sleep") == 1)
    started = F.min("local_start_date_time").over(Window.partitionBy("device_id", "type_episode_id"))
    d = d.withColumn("night", F.to_date(F.timestamp_add("MINUTE", F.lit(-last_night_end), started)))
    unified = F.when(F.col("unified_level") == 1, "asleep").otherwise("awake")
    views = F.array(F.struct(F.col("type").alias("family"), "level"), F.struct(F.lit("unified").alias("family"), unified.alias("level")))
    found = d.withColumn("_v", F.explode(views)).groupBy("pid", "night", "_v").agg(F.sum("duration").alias("duration"))
    total = d.groupBy("pid", "night").agg(F.sum("duration").alias("total"))
    is_weekend = F.dayofweek("night").isin(6, 7)
    kinds = F.array(F.lit("all"), F.when(is_weekend, "weekend").otherwise("week"))
    nights = total.select("pid", F.explode(kinds).alias("night_kind")).groupBy("pid", "night_kind").agg(F.count("*").alias("nights"))
    grid = [F.struct(F.lit(f).alias("family"), F.lit(level).alias("level")) for f in ("classic", "stages", "unified") for level in SLEEP_LEVELS[f]]
    every = nights.withColumn("_g", F.explode(F.array(*grid))).select("pid", "night_kind", "nights", "_g.*")
    sums = found.join(total, ["pid", "night"]).withColumn("night_kind", F.explode(kinds)).groupBy("pid", "night_kind", "_v.family", "_v.level").agg(
        F.sum("duration").alias("_sum"), F.sum(F.try_divide("duration", "total")).alias("_ratio")
    )
    out = every.join(sums, ["pid", "night_kind", "family", "level"], "left").fillna(0.0, ["_sum", "_ratio"])
    return out.select(
        "pid", "night_kind", "family", "level", "nights",
        (F.col("_sum") / F.col("nights")).alias("avgduration"), (F.col("_ratio") / F.col("nights")).alias("avgratioduration"),
    )


def sleep_regularity(nights: DataFrame) -> DataFrame:
    """Per participant: averages and sd of start, end, midpoint for week, weekend and all nights;
    social jet lag (weekend - weekday mean midpoint); RMSSD of consecutive-night changes."""
    w = Window.partitionBy("pid").orderBy("night")
    d = nights
    for c in ("starttime", "endtime", "midpoint"):
        prev = F.lag(c).over(w)
        d = d.withColumn(f"_d{c}", F.when(F.datediff("night", F.lag("night").over(w)) == 1, F.col(c) - prev))
    aggs = []
    for c in ("starttime", "endtime", "midpoint"):
        for name, cond in (("all", F.lit(True)), ("weekend", F.col("weekend")), ("week", ~F.col("weekend"))):
            aggs += [
                F.avg(F.when(cond, F.col(c))).alias(f"avg{c}ofepisodemain{name}"),
                F.stddev_samp(F.when(cond, F.col(c))).alias(f"std{c}ofepisodemain{name}"),
            ]
        aggs += [
            F.sqrt(F.avg(F.col(f"_d{c}") ** 2)).alias(f"rmssdmean{c}ofepisodemain"),
            F.sqrt(F.median(F.col(f"_d{c}") ** 2)).alias(f"rmssdmedian{c}ofepisodemain"),
        ]
    aggs.append(
        (F.avg(F.when(F.col("weekend"), F.col("midpoint"))) - F.avg(F.when(~F.col("weekend"), F.col("midpoint")))).alias("socialjetlag")
    )
    return d.groupBy("pid").agg(*aggs)


def wrist_signal_features(rows: DataFrame, value: str, suffix: str, prefix: str = "") -> DataFrame:
    """Signal statistics of one wristband signal per instance."""
    return rows.groupBy(*SEG).agg(*signal_stats(value, suffix, prefix))
