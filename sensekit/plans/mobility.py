"""Flight and pause mobility jobs: trajectory, significant locations and daily mobility features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mobility as mob
from ..operators.timezones import DEFAULT_TZ, participant_dominant_timezone
from ..session import cut_lineage
from .locations import cleaned_fixes
from .study import Study


def trajectory(study: Study) -> DataFrame:
    """Each participant's flights and pauses in time order, gaps filled, with metres and coordinates."""
    fixes = cleaned_fixes(study)
    projected, box = mob.project_fixes(fixes)
    accuracy = fixes.filter(F.col("accuracy") < 100).groupBy("pid").agg(F.avg("accuracy").alias("w"))
    segments = mob.extract_segments(mob.bin_positions(projected), accuracy=accuracy)
    return cut_lineage(mob.with_coordinates(mob.fill_gaps(segments), box))


def participant_zones(study: Study, pids: DataFrame) -> DataFrame:
    """The zone each participant's days are cut in: their dominant zone, else the default."""
    z = participant_dominant_timezone(study.zone_history, study.phone_owners)
    return pids.join(z, "pid", "left").select("pid", F.coalesce("dominant_tz", F.lit(DEFAULT_TZ)).alias("tz"))


def flight_pause_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned positions split into flights and pauses, with gaps filled by straight flights."""
    return trajectory(Study(spark, data_dir))


def _places(study: Study):
    traj = trajectory(study)
    zones = cut_lineage(participant_zones(study, traj.select("pid").distinct()))
    places = cut_lineage(mob.significant_locations(traj, zones))
    return traj, zones, places


def significant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant locations from pause-weighted clustering of the trajectory, with a night-time home."""
    _, _, places = _places(Study(spark, data_dir))
    return places


def daily_mobility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day home time, distance, gyration, diameter, flights, pause probability, significant places and routine."""
    traj, zones, places = _places(Study(spark, data_dir))
    routine = mob.routine_index(traj, zones)
    daily = mob.daily_mobility(traj, places, zones).join(routine, ["pid", "local_date"], "left")
    daily = cut_lineage(daily.fillna(0.0, ["circdnrtn", "wkenddayrtn"]))
    # whole-day instances of the daily segment: one date each
    instances = daily.select("pid", "local_segment", F.col("local_date").alias("start_date"), F.col("local_date").alias("end_date"))
    return mob.mobility_by_segment(daily, instances)
