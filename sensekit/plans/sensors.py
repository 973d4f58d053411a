"""Jobs on further phone sensors, wristbands and demographics, and phone use in any time segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import phone as ph
from ..operators import phone_use as use
from ..operators import sensors as sn
from ..operators.episodes import clip_to_daily, clip_to_instances, screen_episodes
from ..operators.segments import assign_segments, event_segments, validate_event_segments, with_daily_segment
from ..operators.timezones import participant_dominant_timezone
from ..functions.sequence import with_row_index
from ..functions.stats import signal_stats
from ..functions.time import local_wallclock
from ..session import output_path
from ..sources.platforms import device_platforms, with_platform
from ..sources.roster import attach_participants
from ..sources.sinks import write_table
from ..sources.timeseries import read_timeseries_export
from ..sources.wristband import read_archives
from .phone import unified_calls
from .screen import unified_screen
from .study import Study


def readings(study: Study, sensor: str) -> DataFrame:
    """Readings of one sensor of ``phone_sensors`` by roster phones, repeats once."""
    rows = study.table("phone_sensors").filter(F.col(sensor).isNotNull()).select("timestamp", "device_id", f"{sensor}.*")
    return attach_participants(rows, study.phone_owners)


def _clipped(study: Study, episodes: DataFrame) -> DataFrame:
    return clip_to_daily(study.with_zone(episodes, ts="start_timestamp"))


def battery_episodes_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily charge and discharge episodes and battery consumption."""
    study = Study(spark, data_dir)
    return sn.battery_features(_clipped(study, sn.battery_episodes(sn.unify_battery(readings(study, "battery")))))


def activity_recognition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity episodes with minutes stationary, mobile and in vehicles."""
    study = Study(spark, data_dir)
    return sn.activity_features(_clipped(study, sn.activity_episodes(sn.unify_activity(readings(study, "activity")))))


def ios_sensor_unification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery, activity and conversation rows of iOS phones in Android codes and units."""
    study = Study(spark, data_dir)
    parts = {
        "battery": (sn.unify_battery, ["battery_status", "battery_level"]),
        "activity": (sn.unify_activity, ["activity_name", "activity_type", "confidence"]),
        "conversation": (sn.unify_conversation, ["inference", "double_convo_start", "double_convo_end"]),
    }
    battery, activity, conversation = (
        unify(readings(study, sensor)).filter(F.col("platform") == "ios").select(
            "pid", "device_id", "timestamp", F.lit(sensor).alias("sensor"), *columns
        )
        for sensor, (unify, columns) in parts.items()
    )
    return battery.unionByName(activity, allowMissingColumns=True).unionByName(conversation, allowMissingColumns=True)


def message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily received and sent messages, contacts and times."""
    study = Study(spark, data_dir)
    return ph.message_features(study.daily(readings(study, "message")))


def conversation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minutes of silence, noise and voice, and conversations."""
    study = Study(spark, data_dir)
    return sn.conversation_features(study.daily(sn.unify_conversation(readings(study, "conversation"))))


def keyboard_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily typing sessions."""
    study = Study(spark, data_dir)
    return sn.keyboard_features(study.daily(readings(study, "keyboard")))


def light_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of ambient light."""
    study = Study(spark, data_dir)
    return ph.light_features(study.daily(readings(study, "light")))


def wifi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily scans and access points, for ``kind`` connected and visible."""
    study = Study(spark, data_dir)
    rows = study.phone_daily("phone_wifi")
    connected, visible = (
        ph.scan_features(rows.filter(F.col("connected") == flag), "bssid", dataset_wide_top=True).withColumn("kind", F.lit(kind))
        for flag, kind in ((1, "connected"), (0, "visible"))
    )
    return connected.unionByName(visible)


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, gender and days between surgery and discharge of every roster participant."""
    study = Study(spark, data_dir)
    day = {c: F.try_to_timestamp(F.trim(c), F.lit("yyyy-MM-dd")) for c in ("surgery_date", "discharge_date")}
    facts = study.table("demographics").select(
        "pid", "age", F.lower(F.trim("gender")).alias("gender"),
        F.datediff(day["discharge_date"], day["surgery_date"]).alias("inpatientdays"),
    )
    return study.table("participants").select("pid").join(facts, "pid", "left")


# ------------------------------------------------------------ wristbands --------

def read_wristband_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample time and signal of the study's wristband archives."""
    return read_archives(Study(spark, data_dir).table("wristband_archives"))


def wristband_signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of every wristband signal, in the participant's dominant zone; of acceleration, its magnitude."""
    study = Study(spark, data_dir)
    zones = participant_dominant_timezone(study.zone_history, study.phone_owners)
    rows = read_archives(study.table("wristband_archives")).join(zones.select("pid", "dominant_tz"), "pid", "left")
    clock = local_wallclock("timestamp", F.coalesce("dominant_tz", F.lit(study.default_tz)))
    rows = with_daily_segment(rows.withColumn("local_date", F.to_date(clock)))
    return rows.groupBy("pid", "local_segment", "signal").agg(F.count("*").alias("samples"), *signal_stats("value", "value"))


# ----------------------------------------------------------- any segment --------

def event_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone use and calls within the time windows of study events, written per participant.

    Event rows that fail validation are written to a side table.
    """
    study = Study(spark, data_dir)
    events = study.table("segment_events")
    problems = validate_event_segments(with_row_index(events))
    write_table(problems, output_path(spark, data_dir, "segment_event_problems"), partition_by=None)
    zones = participant_dominant_timezone(study.zone_history, study.phone_owners)
    windows = event_segments(events, study.phone_owners, zones, study.default_tz)
    pieces = clip_to_instances(screen_episodes(unified_screen(study)), windows)
    pieces = pieces.withColumn("minutes", (F.col("end_timestamp") - F.col("start_timestamp")) / 60000.0)
    features = use.use_features(pieces, assign_segments(unified_calls(study), windows))
    return write_table(features, output_path(spark, data_dir, "features/event_segments"))


def periodic_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone use and calls per half hour, night, week and weekend of local time, written per participant."""
    study = Study(spark, data_dir)
    episodes = study.with_zone(screen_episodes(unified_screen(study)), ts="start_timestamp")
    calls = study.with_zone(unified_calls(study))
    features = use.use_features(use.episodes_in_wallclock_segments(episodes), use.calls_in_wallclock_segments(calls))
    features = features.drop("phone_screen_maxdurationunlock", "incoming_sumduration", "outgoing_sumduration")
    return write_table(features, output_path(spark, data_dir, "features/periodic_segments"))


def app_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily launches and foreground time per app genre, genre set and for the most launched app."""
    study = Study(spark, data_dir)
    apps = ph.app_genres(study.with_zone(study.phone("phone_apps")), study.table("app_catalogue"))
    user_app = ~F.coalesce(F.col("is_system_app") == 1, F.lit(False))
    launches = study.daily(apps.filter(user_app).drop("local_timezone"))
    pieces = clip_to_daily(ph.app_episodes(apps, carry=("local_timezone",)).filter(user_app)).withColumn(
        "duration", (F.col("end_timestamp") - F.col("start_timestamp")) / 60000.0
    )
    return use.app_group_features(launches, pieces, ph.most_launched_package(launches))


def ingest_exported_battery(spark: SparkSession, data_dir: str, export: str) -> DataFrame:
    """Battery readings from a time-series export, with their phone's platform told from its device details.

    ``export`` holds the measurements ``battery`` and ``device``. Written per participant; phones of the roster whose platform
    cannot be told give no rows and are written to the table ``unknown_platforms``.
    """
    study = Study(spark, data_dir)
    details = read_timeseries_export(spark, f"{export}/device", ["device_id", "brand"], schema="device_id string, brand string")
    listed = study.phone_owners.select("device_id", "pid")
    # Phones without any report of their brand are unknown too.
    platforms = device_platforms(listed.select("device_id").join(details, "device_id", "left"))
    write_table(platforms.filter("problem is not null"), output_path(spark, data_dir, "unknown_platforms"), partition_by=None)
    values = ["battery_status", "battery_level"]
    schema = "device_id string, timestamp long, battery_status int, battery_level int"
    rows = read_timeseries_export(spark, f"{export}/battery", ["device_id", "timestamp", *values], schema=schema)
    rows = with_platform(rows.dropDuplicates().join(listed, "device_id"), platforms)
    unified = sn.unify_battery(rows).select("pid", "device_id", "platform", "timestamp", *values)
    return write_table(unified, output_path(spark, data_dir, "phone_battery_exported"))
