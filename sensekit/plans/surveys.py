"""Mood-survey jobs over the in-app log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import surveys as sv
from .study import Study
from .sql_fragments import HISTORY_CTE, OWNERS_CTE, zoned_cte


def cohorts(study: Study) -> DataFrame:
    """``(pid, study_group)`` with the group trimmed."""
    return study.table("participants").select("pid", F.trim("study_group").alias("study_group"))


def localized_log(study: Study) -> DataFrame:
    """Log rows of roster phones, one per (message, second), with local time."""
    return study.localized(sv.distinct_messages(study.phone("phone_log")))


def sessions(study: Study) -> DataFrame:
    return sv.survey_sessions(localized_log(study))


def episodes(study: Study) -> DataFrame:
    return sv.reported_episodes(localized_log(study))


def survey_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(Study(spark, data_dir))
    return s.select("pid", "session_start", "type", "score", "part_of_day", "response_minutes")


def reported_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes(Study(spark, data_dir)).select("pid", "timestamp", "local_date_time", "notes")


def daily_mood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return sv.daily_mood(sessions(study), episodes(study))


def survey_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.survey_compliance(sessions(Study(spark, data_dir)))


def survey_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers, ignored prompts, corrections and scores per participant and study week."""
    return sv.survey_weeks(sessions(Study(spark, data_dir)))


def cohort_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return sv.cohort_compliance(sv.survey_compliance(sessions(study)), cohorts(study))


def mood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return sv.mood_distribution(sessions(study), cohorts(study))


def episode_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    log = localized_log(study)
    return sv.episode_phases(log.select("pid", "local_date"), sv.reported_episodes(log))


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases with and without reported episodes, per participant and study group."""
    return sv.phase_summary(episode_phases(spark, data_dir), cohorts(Study(spark, data_dir)))


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.episode_summary(episodes(Study(spark, data_dir)))


# SQL (DuckDB) stating what the jobs above return, used to test them.

EPISODE_SUMMARY_SQL = f"""WITH {OWNERS_CTE.strip()},{HISTORY_CTE},
log_dedup AS (
    SELECT o.pid, l.device_id, min(l."timestamp") AS "timestamp", l.log_message
    FROM phone_log l JOIN owners o USING (device_id)
    GROUP BY o.pid, l.device_id, l.log_message, l."timestamp" // 1000
),
log_first AS (
    SELECT pid, arg_min(device_id, "timestamp") AS device_id, min("timestamp") AS "timestamp", log_message
    FROM log_dedup GROUP BY pid, log_message, "timestamp" // 1000
),{zoned_cte("log_first").strip().replace("SELECT DISTINCT t.*, o.pid, o.platform FROM log_first t JOIN owners o USING (device_id)", "SELECT t.*, NULL AS platform FROM log_first t")}
SELECT pid, CAST(hour(local_date_time) // 6 * 6 AS INTEGER) AS part, count(*) AS episodes,
       count(*) FILTER (WHERE trim(substr(log_message, 13)) <> '') AS with_notes
FROM zoned WHERE starts_with(log_message, 'episode|log|')
GROUP BY ALL"""
