"""Screen jobs: ingest, localize, segments, episodes and daily unlock features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.episodes import clip_to_daily, resample_episodes as slice_episodes, screen_episodes as build_episodes, unify_screen
from ..operators.screen import screen_features
from ..operators.segments import assign_segments as assign_rows, daily_segments as build_daily, filter_study_dates as study_filter
from ..session import output_path
from ..sources.roster import unknown_device_rows
from ..sources.sinks import write_table
from .study import Study
from .sql_fragments import HISTORY_CTE, OWNERS_CTE, screen_episode_ctes, zoned_cte


def unified_screen(study: Study) -> DataFrame:
    """Screen rows of roster phones, repeats once, iOS codes recoded."""
    return unify_screen(study.phone("phone_screen"))


def ingest_phone_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job: roster phones only, repeats once, iOS recoded, written per participant.

    Rows of devices missing from the roster are counted into a side table.
    """
    study = Study(spark, data_dir)
    out = unified_screen(study).select("pid", "device_id", "timestamp", "screen_status")
    unknown = unknown_device_rows(study.table("phone_screen"), study.phone_owners)
    write_table(unknown, output_path(spark, data_dir, "phone_screen_unknown_devices"), partition_by=None)
    return write_table(out, output_path(spark, data_dir, "phone_screen"))


def localize_screen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen rows with their zone and local date-time fields."""
    study = Study(spark, data_dir)
    rows = study.localized(study.phone("phone_screen"))
    return rows.select(
        "pid", "device_id", "timestamp", "screen_status", "local_timezone",
        "local_date_time", "local_date", "local_hour", "local_minute",
    )


def daily_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily instances per participant and zone over the dates of their screen rows."""
    study = Study(spark, data_dir)
    return build_daily(study.localized(study.phone("phone_screen")))


def assign_screen_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every screen row joined to each daily instance (of its own zone) that contains it."""
    study = Study(spark, data_dir)
    rows = study.localized(study.phone("phone_screen"))
    inst = build_daily(rows)
    out = assign_rows(rows.select("pid", "local_timezone", "timestamp", "screen_status"), inst)
    return out.select(
        "pid", "timestamp", "screen_status", "local_segment", "local_segment_label",
        "local_segment_start_datetime", "local_segment_end_datetime",
    )


def filter_study_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen rows inside each participant's enrolment dates."""
    study = Study(spark, data_dir)
    rows = study.localized(study.phone("phone_screen"))
    return study_filter(rows, study.devices).select("pid", "timestamp", "screen_status", "local_date_time")


def screen_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlock episodes of every roster phone."""
    return build_episodes(unified_screen(Study(spark, data_dir)))


def resample_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlock episodes cut into minute slices."""
    eps = build_episodes(unified_screen(Study(spark, data_dir)))
    return slice_episodes(eps).select("pid", "device_id", "episode_id", "slice", "start_timestamp", "end_timestamp")


def episodes_in_zone(study: Study) -> DataFrame:
    """Unlock episodes of zoned rows, with the zone in force at their start.

    Rows are zoned before episodes are built, so rows before a device's first
    zone report take no part in any episode.
    """
    rows = study.with_zone(unified_screen(study))
    return build_episodes(rows, carry=("local_timezone",))


def clip_screen_episodes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlock episodes cut at daily instance bounds, with clipped durations."""
    study = Study(spark, data_dir)
    clipped = clip_to_daily(episodes_in_zone(study))
    return clipped.select(
        "pid", "device_id", "episode_id", "local_segment", "local_segment_label",
        "local_segment_start_datetime", "local_segment_end_datetime",
        "start_timestamp", "end_timestamp", "duration",
    )


def daily_screen_feature_rows(study: Study) -> DataFrame:
    return screen_features(clip_to_daily(episodes_in_zone(study)))


def daily_screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: screen events -> unlock episodes -> daily unlock features, written per participant."""
    study = Study(spark, data_dir)
    return write_table(daily_screen_feature_rows(study), output_path(spark, data_dir, "features/phone_screen"))


def stream_screen_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the study's screen files; a rerun resumes from its saved progress."""
    from ..streaming.screen import read_ingested, start_screen_ingest

    study = Study(spark, data_dir)
    out = output_path(spark, data_dir, "stream/phone_screen")
    q = start_screen_ingest(
        spark,
        f"{data_dir.rstrip('/')}/phone_screen*.parquet",
        study.table("participants"),
        out,
        output_path(spark, data_dir, "stream/_checkpoints/phone_screen"),
    )
    q.awaitTermination()
    return read_ingested(spark, out)


# SQL (DuckDB) stating what the jobs above return, used to test them.

SCREEN_EPISODES_SQL = f"""WITH {OWNERS_CTE.strip()},
screen_src AS (
    SELECT DISTINCT s.*, o.pid, o.platform, NULL AS local_timezone FROM phone_screen s JOIN owners o USING (device_id)
),{screen_episode_ctes("screen_src")}
SELECT pid, device_id, episode_id, start_timestamp, end_timestamp FROM episodes"""


RESAMPLE_EPISODES_SQL = f"""WITH {OWNERS_CTE.strip()},
screen_src AS (
    SELECT DISTINCT s.*, o.pid, o.platform, NULL AS local_timezone FROM phone_screen s JOIN owners o USING (device_id)
),{screen_episode_ctes("screen_src")}
SELECT pid, device_id, episode_id, CAST(i AS INTEGER) AS slice,
       start_timestamp + 60000 * i AS start_timestamp,
       least(end_timestamp, start_timestamp + 60000 * i + 59999) AS end_timestamp
FROM episodes, range(0, 1 + (end_timestamp - start_timestamp) // 60001) AS r(i)"""


DAILY_SCREEN_FEATURES_SQL = f"""WITH {OWNERS_CTE.strip()},{HISTORY_CTE}, {zoned_cte("phone_screen").strip()},{screen_episode_ctes("zoned")},
days AS (
    SELECT e.*, d::DATE AS local_date
    FROM episodes e,
         generate_series(timezone(local_timezone, make_timestamptz(start_timestamp * 1000))::DATE,
                         timezone(local_timezone, make_timestamptz(end_timestamp * 1000))::DATE,
                         INTERVAL 1 DAY) AS g(d)
),
clipped AS (
    SELECT pid, local_timezone, local_date,
           greatest(start_timestamp, epoch_ms(local_date::TIMESTAMP AT TIME ZONE local_timezone)) AS a,
           least(end_timestamp, epoch_ms((local_date::TIMESTAMP + INTERVAL '23:59:59.999') AT TIME ZONE local_timezone)) AS b
    FROM days
),
sliced AS (
    SELECT pid, local_timezone, local_date, a, b,
           sum(least(a + 60000 * i + 59999, b) - (a + 60000 * i)) / 60000.0 AS duration
    FROM clipped, range(0, (b - a) // 60000 + 1) AS r(i)
    WHERE a <= b
    GROUP BY ALL
)
SELECT pid,
       'daily#' || strftime(local_date, '%Y-%m-%d') || ' 00:00:00,' || strftime(local_date, '%Y-%m-%d') || ' 23:59:59' AS local_segment,
       count(*) AS phone_screen_countepisodeunlock,
       sum(duration) AS phone_screen_sumdurationunlock,
       max(duration) AS phone_screen_maxdurationunlock,
       min(duration) AS phone_screen_mindurationunlock,
       avg(duration) AS phone_screen_avgdurationunlock,
       stddev_samp(duration) AS phone_screen_stddurationunlock,
       min(hour(t) * 60 + minute(t) + second(t) / 60.0) AS phone_screen_firstuseafter00unlock
FROM (SELECT *, timezone(local_timezone, make_timestamptz((a // 1000) * 1000000)) AS t FROM sliced)
GROUP BY pid, local_date"""
