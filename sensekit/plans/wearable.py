"""Tracker jobs: payload validation, flattening and wearable features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import wearable as wr
from ..operators.segments import with_daily_segment
from ..operators.timezones import assign_timezone_wallclock
from ..session import output_path
from ..sources import fitbit as fb
from ..sources.sinks import write_table
from .study import Study


def _raw(study: Study) -> DataFrame:
    return study.table("fitbit_json")


def fitbit_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each distinct payload into a data kind or quarantine it; good and bad payloads are written apart."""
    study = Study(spark, data_dir)
    c = fb.classify_payloads(_raw(study), study.fitbit_owners)
    c = write_table(c, output_path(spark, data_dir, "fitbit_payloads_classified"), partition_by=None)
    write_table(c.filter(F.col("reason").isNull()), output_path(spark, data_dir, "fitbit_payloads"), partition_by="kind")
    write_table(c.filter(F.col("reason").isNotNull()), output_path(spark, data_dir, "fitbit_quarantine"), partition_by="reason")
    return c.select("device_id", "timestamp", "pid", "kind", "reason", "copies")


def flatten_heartrate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.heartrate_summary(_raw(Study(spark, data_dir)))


def flatten_heartrate_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.heartrate_intraday(_raw(Study(spark, data_dir)))


def flatten_steps_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.steps_summary(_raw(Study(spark, data_dir)))


def flatten_steps_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.steps_intraday(_raw(Study(spark, data_dir))).drop("interval_minutes")


def flatten_calories_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.calories_intraday(_raw(Study(spark, data_dir)))


def flatten_sleep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.sleep_summary(_raw(Study(spark, data_dir)))


def flatten_sleep_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.sleep_intraday(_raw(Study(spark, data_dir)))


def sleep_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.sleep_day(fb.sleep_summary(_raw(Study(spark, data_dir))))


def heartrate_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    rows = wr.wallclock_daily(fb.heartrate_intraday(_raw(study)), study.fitbit_owners)
    f = wr.heartrate_intraday_features(rows)
    return f.select(
        "pid", "local_segment", "maxhr", "minhr", "avghr", "medianhr", "stdhr", "modehr", "entropyhr",
        *[f"minuteson{z}zone" for z in wr.HR_ZONES],
    )


def heartrate_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    rows = wr.wallclock_daily(fb.heartrate_summary(_raw(study)), study.fitbit_owners)
    return wr.heartrate_summary_features(rows)


def steps_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    rows = wr.wallclock_daily(fb.steps_summary(_raw(study)), study.fitbit_owners)
    return wr.steps_summary_features(rows)


def multiday_tracker_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, resting heart rate and main sleep over every three and every seven days, written as a feature table."""
    study = Study(spark, data_dir)
    raw = _raw(study)
    steps = wr.wallclock_daily(fb.steps_summary(raw), study.fitbit_owners)
    heart = wr.wallclock_daily(fb.heartrate_summary(raw), study.fitbit_owners).withColumnRenamed("heartrate_daily_restinghr", "restinghr")
    main = fb.sleep_summary(raw).filter(F.col("is_main_sleep") == 1).join(study.fitbit_owners.select("device_id", "pid"), "device_id")
    main = main.withColumn("local_date", F.to_date(F.timestamp_add("MINUTE", F.lit(-660), F.col("local_start_date_time"))))
    features = wr.multiday_features(steps, heart, main, {"threeday": 3, "sevenday": 7})
    return write_table(features, output_path(spark, data_dir, "multiday_tracker_features"))


STEP_COLUMNS = [
    "pid", "local_segment", "sumsteps", "maxsteps", "minsteps", "avgsteps", "stdsteps",
    "countepisodeactivebout", "sumdurationactivebout", "countepisodesedentarybout", "sumdurationsedentarybout",
]


def steps_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    rows = wr.wallclock_daily(fb.steps_intraday(_raw(study)), study.fitbit_owners)
    return wr.steps_intraday_features(rows).select(*STEP_COLUMNS)


def waking_steps_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily steps while awake: outside recorded sleep, and outside a fixed night where no sleep was recorded."""
    study = Study(spark, data_dir)
    raw = _raw(study)
    rows = wr.wallclock_daily(fb.steps_intraday(raw), study.fitbit_owners)
    sleep = fb.sleep_summary(raw).filter("local_end_date_time >= local_start_date_time")
    sleep = sleep.join(study.fitbit_owners.select("device_id", "pid"), "device_id")
    awake = wr.exclude_nights(wr.exclude_sleep(rows, sleep.drop("device_id"), by="pid"), sleep)
    return wr.steps_intraday_features(awake).select(*STEP_COLUMNS)


def exclude_sleep_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    raw = _raw(study)
    return wr.exclude_sleep(fb.steps_intraday(raw), fb.sleep_summary(raw)).select("device_id", "local_date_time", "steps")


def calorie_episode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    rows = wr.wallclock_daily(fb.calories_intraday(_raw(study)), study.fitbit_owners)
    return wr.calorie_episode_features(rows).select(
        "pid", "local_segment", "countepisodesedentary", "sumdurationsedentary", "countepisodemvpa", "sumdurationmvpa"
    )


def activity_episode_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity episodes by level and MET class, with their times and energy use."""
    study = Study(spark, data_dir)
    rows = wr.wallclock_daily(fb.calories_intraday(_raw(study)), study.fitbit_owners)
    return wr.activity_episode_times(wr.activity_episodes(rows))


def wearable_data_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    rows = wr.wallclock_daily(fb.heartrate_intraday(_raw(study)), study.fitbit_owners)
    return wr.wearable_yield(rows)


def sleep_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return wr.sleep_summary_features(fb.sleep_summary(_raw(study)), study.fitbit_owners)


def sleep_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily main sleep, naps and all sleep."""
    study = Study(spark, data_dir)
    return wr.sleep_summary_by_type(fb.sleep_summary(_raw(study)), study.fitbit_owners)


def localize_tracker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate samples with the zone of their owner's phones and their instant."""
    study = Study(spark, data_dir)
    rows = fb.heartrate_intraday(_raw(study)).join(study.fitbit_owners.select("device_id", "pid"), "device_id")
    history = study.zone_history.join(study.phone_owners.select("device_id", "pid"), "device_id")
    return assign_timezone_wallclock(rows, history, study.default_tz).select(
        "pid", "device_id", "local_date_time", "heartrate", "local_timezone", "timestamp"
    )


def _sleep_episodes(study: Study) -> DataFrame:
    eps = wr.sleep_episodes(fb.sleep_intraday(_raw(study)))
    return eps.join(study.fitbit_owners.select("device_id", "pid"), "device_id", "inner")


def sleep_stage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, durations and ratios of sleep-level episodes per level family and sleep type, per sleep day."""
    study = Study(spark, data_dir)
    eps = _sleep_episodes(study)
    eps = with_daily_segment(eps.withColumn("local_date", F.to_date(F.timestamp_add("MINUTE", F.lit(-660), F.col("local_start_date_time")))))
    return wr.sleep_stage_features(eps)


def sleep_timing_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-sleep timing statistics, social jet lag and night-to-night change per participant."""
    study = Study(spark, data_dir)
    return wr.sleep_regularity(wr.sleep_timing(_sleep_episodes(study)))


def sleep_levels_by_night_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average minutes and share of each sleep level on week, weekend and all nights."""
    return wr.sleep_levels_by_night(_sleep_episodes(Study(spark, data_dir)))
