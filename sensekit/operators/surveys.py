"""Mood-survey sessions, self-reported episodes and study summaries from the in-app log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import with_neighbours, with_run_ids

TRIGGER_PREFIX = "notify:moodprompt:"
EPISODE_PREFIX = "episode|log|"
SESSION_TYPES = (
    "triggered_responded",
    "triggered_ignored",
    "triggered_notshown",
    "initiated_responded",
    "initiated_ignored",
)


def distinct_messages(log: DataFrame) -> DataFrame:
    """The same message of a participant within the same second counts once (earliest kept)."""
    sec = F.floor(F.col("timestamp") / 1000)
    g = log.groupBy("pid", "log_message", sec.alias("_sec")).agg(
        F.min_by(F.struct("timestamp", "device_id"), "timestamp").alias("_r")
    )
    return g.select("pid", F.col("_r.device_id").alias("device_id"), F.col("_r.timestamp").alias("timestamp"), "log_message")


def survey_sessions(log: DataFrame) -> DataFrame:
    """Sessions per participant from trigger and ``mood|*`` rows (localized, deduplicated).

    A session starts at a trigger, or at an open whose previous survey row
    is not a trigger. Returns pid, session_start, type, score, part_of_day,
    response_minutes, plus local_date, local_start, has_trigger, first_log.
    """
    m = F.col("log_message")
    action = (
        F.when(m.startswith(TRIGGER_PREFIX), F.lit("trigger"))
        .when(m.startswith("mood|"), F.split_part(m, F.lit("|"), F.lit(2)))
    )
    d = log.withColumn("_action", action).filter(F.col("_action").isNotNull())
    d = d.withColumn(
        "_score", F.when(F.col("_action") == "log", F.split_part(m, F.lit("|"), F.lit(3)).try_cast("int"))
    )
    order = ["timestamp", "log_message"]
    d = with_neighbours(d, ["pid"], order, ["_action"])
    starts = (F.col("_action") == "trigger") | (
        (F.col("_action") == "open") & ~F.coalesce(F.col("prev._action") == "trigger", F.lit(False))
    )
    d = d.withColumn("_start", starts).drop("prev", "next")
    d = with_run_ids(d, ["pid"], order, F.col("_start"), run_name="_session").filter(F.col("_session") > 0)
    is_log = F.col("_action") == "log"
    s = d.groupBy("pid", "_session").agg(
        F.min_by(F.struct("timestamp", "local_hour", "local_date", "local_date_time", "_action"), F.struct(*order)).alias("_first"),
        F.min(F.when(F.col("_action") == "trigger", F.col("timestamp"))).alias("_trigger"),
        F.max((F.col("_action") == "open").cast("int")).alias("_opened"),
        F.min_by(F.when(is_log, F.col("_score")), F.when(is_log, F.struct(*order))).alias("_raw_score"),
        F.min(F.when(is_log, F.col("timestamp"))).alias("first_log"),
    )
    score = F.when(F.col("_raw_score") != -1, F.col("_raw_score"))
    triggered = F.col("_first._action") == "trigger"
    kind = (
        F.when(triggered & score.isNotNull(), "triggered_responded")
        .when(triggered & (F.col("_opened") == 1), "triggered_ignored")
        .when(triggered, "triggered_notshown")
        .when(score.isNotNull(), "initiated_responded")
        .otherwise("initiated_ignored")
    )
    h = F.col("_first.local_hour")
    part = F.when((h >= 6) & (h < 12), "morning").when(h >= 18, "evening").otherwise("other")
    return s.select(
        "pid",
        F.col("_first.timestamp").alias("session_start"),
        kind.alias("type"),
        score.cast("int").alias("score"),
        part.alias("part_of_day"),
        ((F.col("first_log") - F.col("_trigger")) / 60000.0).alias("response_minutes"),
        F.col("_first.local_date").alias("local_date"),
        F.col("_first.local_date_time").alias("local_start"),
        triggered.alias("has_trigger"),
        "first_log",
    )


def reported_episodes(log: DataFrame) -> DataFrame:
    """Rows ``episode|log|NOTES``: notes are everything after the prefix, as is."""
    return log.filter(F.col("log_message").startswith(EPISODE_PREFIX)).withColumn(
        "notes", F.substring(F.col("log_message"), len(EPISODE_PREFIX) + 1, 1 << 30)
    )


def daily_mood(sessions: DataFrame, episodes: DataFrame) -> DataFrame:
    """Last morning and evening score per local date, and ``episode``: true when one was reported, else null."""
    scored = sessions.filter(F.col("score").isNotNull())
    mood = scored.groupBy("pid", "local_date").agg(
        F.max_by(F.when(F.col("part_of_day") == "morning", F.col("score")), F.when(F.col("part_of_day") == "morning", F.col("session_start"))).alias("morning_score"),
        F.max_by(F.when(F.col("part_of_day") == "evening", F.col("score")), F.when(F.col("part_of_day") == "evening", F.col("session_start"))).alias("evening_score"),
    )
    days = sessions.select("pid", "local_date").unionByName(episodes.select("pid", "local_date")).distinct()
    ep = episodes.select("pid", "local_date").distinct().withColumn("episode", F.lit(True))
    return days.join(mood, ["pid", "local_date"], "left").join(ep, ["pid", "local_date"], "left").select(
        "pid", "local_date", "morning_score", "evening_score", "episode"
    )


def survey_weeks(sessions: DataFrame, correction_minutes: int = 60) -> DataFrame:
    """Sessions per participant and study week, by type and by score, and corrections.

    Weeks count from the participant's first session, in local time. A correction is a self-started answer less than
    ``correction_minutes`` after the session before. Weeks and corrections are settled over all sessions; then those of
    the participant's first and last date are left out. ``sessions`` also holds ``local_start``, the start as wall clock.
    """
    s = with_neighbours(sessions, ["pid"], ["session_start"], ["session_start"])
    gap = F.col("session_start") - F.col("prev.session_start")
    s = s.withColumn("_correction", (F.col("type") == "initiated_responded") & (gap < correction_minutes * 60_000))
    ends = s.groupBy("pid").agg(
        F.min_by("local_start", "session_start").alias("_first"), F.min("local_date").alias("_d0"), F.max("local_date").alias("_d1")
    )
    s = s.join(ends, "pid").filter((F.col("local_date") > F.col("_d0")) & (F.col("local_date") < F.col("_d1")))
    week = 1 + F.floor(F.timestamp_diff("SECOND", F.col("_first"), F.col("local_start")) / (7 * 86400))
    return s.groupBy("pid", week.cast("int").alias("study_week")).agg(
        *[F.count(F.when(F.col("type") == t, 1)).alias(t) for t in SESSION_TYPES],
        F.count(F.when(F.col("_correction"), 1)).alias("corrections"),
        *[F.count(F.when(F.col("score") == n, 1)).alias(f"score_{n}") for n in range(5)],
    )


def survey_compliance(sessions: DataFrame) -> DataFrame:
    """Per participant, without the first and last local date with sessions."""
    w = Window.partitionBy("pid")
    s = sessions.withColumn("_d0", F.min("local_date").over(w)).withColumn("_d1", F.max("local_date").over(w))
    s = s.filter((F.col("local_date") > F.col("_d0")) & (F.col("local_date") < F.col("_d1")))
    t = F.col("type")
    return s.groupBy("pid").agg(
        F.count_distinct("local_date").alias("surveyed_days"),
        (2 * F.count_distinct("local_date")).alias("expected"),
        F.count(F.when(t.startswith("triggered"), 1)).alias("triggered"),
        F.count(F.when(t == "triggered_responded", 1)).alias("responded"),
        F.count(F.when(t.startswith("initiated"), 1)).alias("initiated"),
        F.try_divide(F.count(F.when(t == "triggered_responded", 1)), F.count(F.when(t.startswith("triggered"), 1)).cast("double")).alias("answer_rate"),
        F.avg("response_minutes").alias("mean_delay"),
        F.stddev_samp("response_minutes").alias("sd_delay"),
    )


def cohort_compliance(compliance: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Answer rates summarised per study group (a null group is its own row)."""
    d = compliance.join(cohorts, "pid", "left")
    return d.groupBy("study_group").agg(
        F.count("*").alias("participants"),
        F.avg("answer_rate").alias("mean_rate"),
        F.stddev_samp("answer_rate").alias("sd_rate"),
        F.min("answer_rate").alias("min_rate"),
        F.max("answer_rate").alias("max_rate"),
        F.try_divide(F.sum("responded"), F.sum("triggered").cast("double")).alias("pooled_rate"),
    )


def mood_distribution(sessions: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count and share of each score 0-4 among the scored sessions of each study group."""
    s = sessions.filter(F.col("score").isNotNull()).join(cohorts, "pid", "left")
    counts = s.groupBy("study_group", "score").agg(F.count("*").alias("count"))
    totals = s.groupBy("study_group").agg(F.count("*").alias("_n"))
    grid = totals.withColumn("score", F.explode(F.sequence(F.lit(0), F.lit(4))))
    out = grid.join(counts, [grid.study_group.eqNullSafe(counts.study_group), grid.score == counts.score], "left")
    return out.select(
        grid.study_group, grid.score, F.coalesce(counts["count"], F.lit(0)).cast("long").alias("count"),
        (F.coalesce(counts["count"], F.lit(0)) / grid._n).alias("share"),
    )


def episode_phases(log_days: DataFrame, episode_days: DataFrame) -> DataFrame:
    """Daily calendar from the first to the last log date; phase B on episode days, else A.

    ``phase_id`` starts at 1 and grows at each entry into A after B. The
    calendar has one row per day, so a participant-wide window is small.
    """
    span = log_days.groupBy("pid").agg(F.min("local_date").alias("d0"), F.max("local_date").alias("d1"))
    cal = span.select("pid", F.explode(F.sequence("d0", "d1")).alias("local_date"))
    ep = episode_days.select("pid", "local_date").distinct().withColumn("_ep", F.lit(True))
    d = cal.join(ep, ["pid", "local_date"], "left").withColumn(
        "phase", F.when(F.col("_ep"), "B").otherwise("A")
    )
    w = Window.partitionBy("pid").orderBy("local_date")
    entry = (F.col("phase") == "A") & (F.lag("phase").over(w) == "B")
    d = d.withColumn("_e", F.coalesce(entry.cast("int"), F.lit(0)))
    return d.select(
        "pid", "local_date", "phase",
        (F.sum("_e").over(w.rowsBetween(Window.unboundedPreceding, 0)) + 1).cast("int").alias("phase_id"),
    )


def episode_summary(episodes: DataFrame) -> DataFrame:
    """Episodes per six-hour part of the local day, and those with non-blank notes."""
    part = (F.floor(F.col("local_hour") / 6) * 6).cast("int")
    return episodes.groupBy("pid", part.alias("part")).agg(
        F.count("*").alias("episodes"),
        F.count(F.when(F.trim(F.col("notes")) != "", 1)).alias("with_notes"),
    )


def phase_summary(phases: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Number and length in days of each phase letter's unbroken runs, per participant and per study group.

    ``level`` is participant or group; group rows have a null ``pid`` and cover all runs of the group's participants.
    """
    runs = phases.groupBy("pid", "phase_id", "phase").agg(F.count("*").alias("days")).join(cohorts, "pid", "left")
    levels = F.array(
        F.struct(F.lit("participant").alias("level"), F.col("pid").alias("who")),
        F.struct(F.lit("group").alias("level"), F.lit(None).cast("string").alias("who")),
    )
    runs = runs.withColumn("_l", F.explode(levels))
    return runs.groupBy(F.col("_l.level").alias("level"), F.col("_l.who").alias("pid"), "study_group", "phase").agg(
        F.count("*").alias("number_phases"),
        F.count(F.when(F.col("days") == 1, 1)).alias("length_1_phases"),
        F.min("days").alias("min_length"),
        F.max("days").alias("max_length"),
        F.avg("days").alias("avg_length"),
    )
