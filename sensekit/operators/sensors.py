"""Battery, activity, conversation and keyboard features, and the recoding of iOS rows to Android codes.

Episodes carry ``local_timezone`` and are cut at daily instances; readings carry their instance columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import with_neighbours, with_run_ids
from ..functions.stats import describe
from .episodes import gap_episodes

SEG = ["pid", "local_segment"]
DEVICE = ["pid", "device_id"]

# iOS activity -> (Android name, Android type); of several activities at once the first listed here counts.
IOS_ACTIVITIES = {
    "automotive": ("in_vehicle", 0),
    "cycling": ("on_bicycle", 1),
    "running": ("running", 8),
    "walking": ("walking", 7),
    "stationary": ("still", 3),
    "unknown": ("unknown", 4),
}
ACTIVITY_CLASSES = {
    "stationary": ["still", "tilting"],
    "mobile": ["on_foot", "walking", "running", "on_bicycle"],
    "vehicle": ["in_vehicle"],
}
INFERENCES = {0: "silence", 1: "noise", 2: "voice", 3: "unknown"}


def _is_ios() -> F.Column:
    return F.coalesce(F.col("platform") == "ios", F.lit(False))


def _one_per_instant(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per device and timestamp: that with the largest ``columns``, compared in their order."""
    return rows.groupBy(*DEVICE, "timestamp").agg(F.max(F.struct(*columns)).alias("_r")).select(*DEVICE, "timestamp", "_r.*")


# -------------------------------------------------------------- battery ---------

def unify_battery(rows: DataFrame) -> DataFrame:
    """Recode rows of older iOS clients (1 unplugged, 3 full; they never log 4) to 3 discharging and 5 full."""
    newer = rows.filter(_is_ios()).groupBy("device_id").agg(F.max(F.col("battery_status") == 4).alias("_newer"))
    status = F.col("battery_status")
    recoded = F.when(status == 1, 3).when(status == 3, 5).otherwise(status)
    d = rows.join(newer, "device_id", "left")
    older = _is_ios() & ~F.coalesce("_newer", F.lit(False))
    return d.withColumn("battery_status", F.when(older, recoded).otherwise(status)).drop("_newer")


def battery_episodes(rows: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Episodes of one known status and level; a reading holds until the next one, at most ``gap_minutes``."""
    known = _one_per_instant(rows.filter("battery_status >= 2"), "battery_status", "battery_level")
    return gap_episodes(known, DEVICE, ["battery_status", "battery_level"], gap_minutes)


def battery_features(clipped: DataFrame, prefix: str = "phone_battery_") -> DataFrame:
    """Charge and discharge episodes per instance: counts, minutes and, for discharge, level lost per minute.

    Touching level episodes of one status are one episode. Episodes without a change of level do not count.
    """
    # an instance holds at most a few hundred level changes of a device
    w = Window.partitionBy(*SEG, "device_id").orderBy("start_timestamp")
    new = (F.lag("battery_status").over(w) != F.col("battery_status")) | (
        F.col("start_timestamp") - F.lag("end_timestamp").over(w) > 1
    )
    d = clipped.withColumn("_new", F.coalesce(new.cast("int"), F.lit(1)))
    d = d.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = d.groupBy(*SEG, "device_id", "_run", "battery_status").agg(
        F.sum("duration").alias("minutes"),
        (F.min_by("battery_level", "start_timestamp") - F.max_by("battery_level", "start_timestamp")).alias("lost"),
    )
    moved = F.col("lost") != 0
    discharge, charge = moved & F.col("battery_status").isin(3, 4), moved & F.col("battery_status").isin(2, 5)
    rate = F.when(discharge, F.try_divide(F.col("lost"), F.col("minutes")))
    return runs.groupBy(*SEG).agg(
        F.count(F.when(discharge, 1)).alias(f"{prefix}countdischarge"),
        F.coalesce(F.sum(F.when(discharge, F.col("minutes"))), F.lit(0.0)).alias(f"{prefix}sumdurationdischarge"),
        F.coalesce(F.avg(rate), F.lit(0.0)).alias(f"{prefix}avgconsumptionrate"),
        F.coalesce(F.max(rate), F.lit(0.0)).alias(f"{prefix}maxconsumptionrate"),
        F.count(F.when(charge, 1)).alias(f"{prefix}countcharge"),
        F.coalesce(F.sum(F.when(charge, F.col("minutes"))), F.lit(0.0)).alias(f"{prefix}sumdurationcharge"),
    )


# ------------------------------------------------------------- activity ---------

def unify_activity(rows: DataFrame) -> DataFrame:
    """Name and type of iOS rows from their list of activities, confidence 0-2 as 0, 50, 100; empty lists are dropped."""
    listed = F.split(F.regexp_replace(F.coalesce("activities", F.lit("")), r'["\[\]\s]', ""), ",")
    name, kind = F.lit(None).cast("string"), F.lit(None).cast("int")
    for ios, (android, code) in reversed(IOS_ACTIVITIES.items()):
        has = F.array_contains(listed, ios)
        name, kind = F.when(has, android).otherwise(name), F.when(has, code).otherwise(kind)
    ios = _is_ios()
    return rows.select(
        *[c for c in rows.columns if c not in ("activity_name", "activity_type", "confidence")],
        F.when(ios, name).otherwise(F.col("activity_name")).alias("activity_name"),
        F.when(ios, kind).otherwise(F.col("activity_type")).alias("activity_type"),
        F.when(ios, F.col("confidence") * 50).otherwise(F.col("confidence")).alias("confidence"),
    ).filter(F.col("activity_type").isNotNull())


def activity_episodes(rows: DataFrame, gap_minutes: float = 5.0) -> DataFrame:
    """Episodes of one activity; of readings at the same time the surest counts."""
    best = _one_per_instant(rows, "confidence", "activity_type", "activity_name")
    return gap_episodes(best, DEVICE, ["activity_type", "activity_name"], gap_minutes)


def activity_features(clipped: DataFrame, prefix: str = "phone_activity_recognition_") -> DataFrame:
    """Episode count, most common and distinct activities, and minutes stationary, mobile and in vehicles."""
    minutes = [
        F.coalesce(F.sum(F.when(F.col("activity_name").isin(names), F.col("duration"))), F.lit(0.0)).alias(f"{prefix}duration{c}")
        for c, names in ACTIVITY_CLASSES.items()
    ]
    return clipped.groupBy(*SEG).agg(
        F.count("*").alias(f"{prefix}count"),
        F.mode("activity_type", True).alias(f"{prefix}mostcommonactivity"),
        F.count_distinct("activity_type").alias(f"{prefix}countuniqueactivities"),
        *minutes,
    )


# --------------------------------------------------------- conversation ---------

def unify_conversation(rows: DataFrame) -> DataFrame:
    """Conversation bounds in milliseconds, also where a phone logs seconds."""
    def ms(c):
        return F.when(F.col(c) < 10**10, F.col(c) * 1000).otherwise(F.col(c))

    return rows.withColumn("double_convo_start", ms("double_convo_start")).withColumn("double_convo_end", ms("double_convo_end"))


def conversation_features(rows: DataFrame, cycle_minutes: float = 4.0, prefix: str = "phone_conversation_") -> DataFrame:
    """Minutes of silence, noise, voice and unknown audio, their fractions, conversations and energy.

    A second counts once, by its first reading. The expected fraction is taken of the minutes that a phone would record
    in the instance, one in each ``cycle_minutes``.
    """
    seconds = rows.groupBy(*SEG, "device_id", F.floor(F.col("timestamp") / 1000).alias("_second")).agg(
        F.min(F.struct("timestamp", "inference", "double_energy", "local_hour", "local_minute")).alias("r"),
        F.max("double_convo_start").alias("start"),
        F.max("double_convo_end").alias("end"),
        (F.timestamp_diff("SECOND", F.min("local_segment_start_datetime"), F.min("local_segment_end_datetime")) + 1).alias("length"),
    )
    talk = F.col("start") > 0
    minutes = F.when(talk & (F.col("end") > F.col("start")), (F.col("end") - F.col("start")) / 60000.0)
    clock = F.when(talk, (F.col("r.local_hour") * 60 + F.col("r.local_minute")).cast("int"))
    when = F.when(talk, F.col("r.timestamp"))
    expected = F.min("length") / 60.0 / cycle_minutes
    aggs = []
    for code, name in INFERENCES.items():
        heard = F.count(F.when(F.col("r.inference") == code, 1)) / 60.0
        aggs += [
            heard.alias(f"{prefix}minutes{name}"),
            F.try_divide(heard, F.count("r.inference") / 60.0).alias(f"{prefix}{name}sensedfraction"),
            (heard / expected).alias(f"{prefix}{name}expectedfraction"),
        ]
    for code in (1, 2):
        energy = F.when(F.col("r.inference") == code, F.col("r.double_energy"))
        aggs += describe(energy, "energy", ("sum", "avg", "std", "min", "max"), f"{prefix}{INFERENCES[code]}")
    return seconds.groupBy(*SEG).agg(
        *aggs,
        F.count_distinct(F.when(talk, F.col("start"))).alias(f"{prefix}countconversation"),
        *describe(minutes, "conversationduration", ("sum", "avg", "std", "min", "max"), prefix),
        F.min_by(clock, when).alias(f"{prefix}timefirstconversation"),
        F.max_by(clock, when).alias(f"{prefix}timelastconversation"),
    )


# ------------------------------------------------------------- keyboard ---------

def keyboard_features(rows: DataFrame, pause_ms: int = 5000, prefix: str = "phone_keyboard_") -> DataFrame:
    """Typing sessions per instance: count, length and delay between keys (ms), text changes and lengths.

    A session ends when the app changes or no key follows within ``pause_ms``. ``changeintextlength*`` count the
    sessions that hold such a touch; text lengths and touches are means over sessions.
    """
    order = ["timestamp", "package_name", "current_text"]
    d = with_neighbours(rows, DEVICE, order, ["timestamp", "package_name"])
    gap = F.col("timestamp") - F.col("prev.timestamp")
    starts = F.col("prev").isNull() | ~F.col("package_name").eqNullSafe(F.col("prev.package_name")) | (gap >= pause_ms)
    d = d.withColumn("_starts", starts).withColumn("_gap", F.when(~starts, gap)).drop("prev", "next")
    d = with_run_ids(d, DEVICE, order, F.col("_starts"), run_name="_session")
    length = F.length("current_text") - 2  # the text stands in square brackets
    change = length - F.coalesce(F.length("before_text"), F.lit(0))
    kinds = {"lessthanminusone": change < -1, "equaltominusone": change == -1, "equaltoone": change == 1, "morethanone": change > 1}
    sessions = d.groupBy(*SEG, "device_id", "_session").agg(
        F.coalesce(F.sum("_gap"), F.lit(0)).alias("span"),
        F.avg("_gap").alias("delay"),
        F.max(F.when(length > 0, length)).alias("longest"),
        F.max_by(length, F.struct(*order)).alias("last"),
        F.count("*").alias("touches"),
        *[F.max(c).alias(k) for k, c in kinds.items()],
    )
    return sessions.groupBy(*SEG).agg(
        F.count("*").alias(f"{prefix}sessioncount"),
        F.avg("span").alias(f"{prefix}averagesessionlength"),
        F.avg("delay").alias(f"{prefix}averageinterkeydelay"),
        *[F.count(F.when(F.col(k), 1)).alias(f"{prefix}changeintextlength{k}") for k in kinds],
        F.avg("longest").alias(f"{prefix}maxtextlength"),
        F.avg(F.when(F.col("last") > 0, F.col("last"))).alias(f"{prefix}lastmessagelength"),
        F.avg("touches").alias(f"{prefix}totalkeyboardtouches"),
    )
