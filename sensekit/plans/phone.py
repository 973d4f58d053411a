"""Phone jobs: roster, zones, event segments, calls, apps, Bluetooth, accelerometer and data yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sequence import with_row_index
from ..operators import bluetooth as bt
from ..operators import phone as ph
from ..operators.episodes import clip_to_daily
from ..operators.segments import event_segments as build_event_segments
from ..operators.segments import validate_event_segments as find_violations
from ..operators.segments import day_bounds, require_valid_events
from ..operators.timezones import dominant_timezone as longest_zone
from ..operators.timezones import participant_dominant_timezone
from ..session import cut_lineage, output_path
from ..sources.roster import invalid_devices
from ..sources.sinks import write_table
from .study import Study
from .sql_fragments import HISTORY_CTE, OWNERS_CTE, zoned_cte

YIELD_SENSORS = (
    "phone_screen",
    "phone_apps",
    "phone_calls",
    "phone_bluetooth",
    "phone_locations",
    "phone_accelerometer",
)


# ----------------------------------------------------------- roster, zones ------

def participant_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device table of the roster, written with a report of invalid roster rows."""
    study = Study(spark, data_dir)
    write_table(invalid_devices(study.devices), output_path(spark, data_dir, "roster_problems"), partition_by=None)
    return write_table(study.devices, output_path(spark, data_dir, "devices"), partition_by=None)


def timezone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each phone's zones."""
    return Study(spark, data_dir).zone_history


def dominant_timezone(spark: SparkSession, data_dir: str, as_of: int = 1775433600000) -> DataFrame:
    """Per device, the zone held for the longest single interval."""
    return longest_zone(Study(spark, data_dir).zone_history, as_of=as_of)


def validate_event_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation in the event segment table."""
    study = Study(spark, data_dir)
    ev = with_row_index(study.table("segment_events"))
    return find_violations(ev).select(F.col("row_id").cast("long"), "label", "device_id", "violation")


def event_segments(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Elapsed-time instances of the valid event rows, labelled in the owner's dominant zone.

    ``strict`` stops the job if any row of the event table breaks a rule, naming the rules.
    """
    study = Study(spark, data_dir)
    events = study.table("segment_events")
    if strict:
        require_valid_events(with_row_index(events))
    zones = participant_dominant_timezone(study.zone_history, study.phone_owners)
    return build_event_segments(events, study.phone_owners, zones)


# ------------------------------------------------------------------ calls -------

def unified_calls(study: Study) -> DataFrame:
    return ph.unify_calls(study.phone("phone_calls"))


def ingest_phone_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job for calls: roster phones, repeats once, iOS sequences to calls, written per participant."""
    study = Study(spark, data_dir)
    return write_table(unified_calls(study), output_path(spark, data_dir, "phone_calls"))


def call_feature_rows(study: Study) -> DataFrame:
    return ph.call_features(study.daily(unified_calls(study)))


def call_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incoming-call features."""
    f = call_feature_rows(Study(spark, data_dir))
    return f.select(
        "pid", "local_segment", "incoming_count", "incoming_distinctcontacts", "incoming_sumduration",
        "incoming_meanduration", "incoming_maxduration", "incoming_entropyduration",
    )


# ------------------------------------------------------------------- apps -------

def app_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct launch with the store genre of its package."""
    study = Study(spark, data_dir)
    return ph.app_genres(study.table("phone_apps").dropDuplicates(), study.table("app_catalogue")).select(
        "timestamp", "device_id", "package_name", "application_name", "is_system_app", "genre"
    )


def app_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreground app episodes of roster phones."""
    study = Study(spark, data_dir)
    apps = ph.app_genres(study.phone("phone_apps"), study.table("app_catalogue"))
    return ph.app_episodes(apps).select(
        "pid", "device_id", "package_name", "genre", "start_timestamp", "end_timestamp", "duration_minutes"
    )


def app_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily launch counts, first and last use, entropy and launches of the top package."""
    study = Study(spark, data_dir)
    apps = ph.app_genres(study.phone("phone_apps"), study.table("app_catalogue"))
    apps = apps.filter(~F.coalesce(F.col("is_system_app") == 1, F.lit(False)))
    return ph.app_event_features(study.daily(apps))


def app_episode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily duration statistics of foreground app episodes (system apps excluded after episodes are built)."""
    study = Study(spark, data_dir)
    apps = study.with_zone(study.phone("phone_apps"))
    eps = ph.app_episodes(apps, carry=("local_timezone",))
    eps = eps.filter(~F.coalesce(F.col("is_system_app") == 1, F.lit(False)))
    return ph.app_episode_features(clip_to_daily(eps))


# -------------------------------------------------------------- bluetooth -------

def bluetooth_scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Bluetooth scans, distinct devices and scans of the most seen device."""
    study = Study(spark, data_dir)
    return ph.scan_features(study.phone_daily("phone_bluetooth"), "bt_address")


def bluetooth_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's scanned addresses classed as own or other by scan frequency and days seen."""
    study = Study(spark, data_dir)
    return bt.bluetooth_ownership(study.phone_daily("phone_bluetooth"))


def bluetooth_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily scan features for all, own and other Bluetooth devices."""
    study = Study(spark, data_dir)
    rows = cut_lineage(study.phone_daily("phone_bluetooth"))
    return bt.bluetooth_device_features(rows, bt.bluetooth_ownership(rows))


def custom_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user aggregate (mean RSSI) per daily instance, named like built-in features."""
    from ..operators.reports import custom_features

    study = Study(spark, data_dir)
    return custom_features(
        study.phone_daily("phone_bluetooth"), "phone_bluetooth", "custom", {"meanrssi": F.avg("bt_rssi")}
    )


# ---------------------------------------------------------- accelerometer -------

def ingest_phone_accelerometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accelerometer rows of roster phones with pid, repeats once, written per participant."""
    study = Study(spark, data_dir)
    rows = study.phone("phone_accelerometer").select(
        "pid", "device_id", "timestamp", "double_values_0", "double_values_1", "double_values_2"
    )
    return write_table(rows, output_path(spark, data_dir, "phone_accelerometer"))


def accelerometer_magnitude_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily magnitude statistics."""
    study = Study(spark, data_dir)
    return ph.accelerometer_magnitude(study.phone_daily("phone_accelerometer"))


def accelerometer_exertion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exertional and non-exertional episode durations."""
    study = Study(spark, data_dir)
    f = ph.accelerometer_exertion(study.phone_daily("phone_accelerometer"))
    p = "phone_accelerometer_"
    return f.select(
        "pid", "local_segment",
        f"{p}sumdurationexertionalactivityepisode", f"{p}maxdurationexertionalactivityepisode",
        f"{p}sumdurationnonexertionalactivityepisode", f"{p}maxdurationnonexertionalactivityepisode",
        f"{p}validsensedminutes",
    )


# ------------------------------------------------------------- data yield -------

def sensed_daily(study: Study, sensors=YIELD_SENSORS) -> DataFrame:
    """Sensed seconds of all listed phone sensors, zoned, with their daily instance bounds."""
    d = study.daily(ph.sensed_seconds([study.table(s) for s in sensors], study.phone_owners))
    lo, hi = day_bounds(F.col("local_date"), F.col("local_timezone"))
    return d.withColumn("start_ms", lo).withColumn("end_ms", hi)


def phone_data_yield_rows(study: Study) -> DataFrame:
    return ph.data_yield(sensed_daily(study))


def phone_data_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid sensed minutes and hours per daily instance."""
    return phone_data_yield_rows(Study(spark, data_dir))


# SQL (DuckDB) stating what the jobs above return, used to test them.

TIMEZONE_HISTORY_SQL = f"WITH {HISTORY_CTE.strip()}\nSELECT device_id, tzcode, valid_from, valid_to FROM zone_history"


DOMINANT_TIMEZONE_SQL = f"""WITH {HISTORY_CTE.strip()},
spans AS (
    SELECT device_id, tzcode, valid_from,
           least(coalesce(valid_to, 1775433600000), 1775433600000) - valid_from AS len
    FROM zone_history WHERE valid_from <= 1775433600000
)
SELECT device_id, arg_max(tzcode, (len, -valid_from)) AS dominant_tz, max(len) AS longest_ms
FROM spans GROUP BY device_id"""


APP_CATEGORIES_SQL = """SELECT a."timestamp", a.device_id, a.package_name, a.application_name, a.is_system_app,
       lower(trim(c.genre)) AS genre
FROM (SELECT DISTINCT * FROM phone_apps) a LEFT JOIN app_catalogue c USING (package_name)"""


INGEST_PHONE_ACCELEROMETER_SQL = f"""WITH {OWNERS_CTE.strip()}
SELECT o.pid, a.device_id, a."timestamp", a.double_values_0, a.double_values_1, a.double_values_2
FROM (SELECT DISTINCT * FROM phone_accelerometer) a JOIN owners o USING (device_id)"""


ACCELEROMETER_MAGNITUDE_FEATURES_SQL = f"""WITH {OWNERS_CTE.strip()},{HISTORY_CTE}, {zoned_cte("phone_accelerometer").strip()}
SELECT pid,
       'daily#' || strftime(local_date_time, '%Y-%m-%d') || ' 00:00:00,' || strftime(local_date_time, '%Y-%m-%d') || ' 23:59:59' AS local_segment,
       max(m) AS phone_accelerometer_maxmagnitude, min(m) AS phone_accelerometer_minmagnitude,
       avg(m) AS phone_accelerometer_avgmagnitude, median(m) AS phone_accelerometer_medianmagnitude,
       stddev_samp(m) AS phone_accelerometer_stdmagnitude
FROM (SELECT *, sqrt(double_values_0 ^ 2 + double_values_1 ^ 2 + double_values_2 ^ 2) AS m FROM zoned)
GROUP BY ALL"""
