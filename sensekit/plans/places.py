"""Place jobs: clusters of stationary fixes, home and daily place features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import places as pl
from ..operators.locations import mark_stationary
from ..session import cut_lineage
from .locations import cleaned_fixes
from .study import Study


def clustered_rows(study: Study) -> DataFrame:
    """Accurate fixes with speed, zone, local time and a cluster label from their stationary points."""
    # The localized fixes feed several self-joins below; they are written once
    # so each branch reads the table instead of re-running zone assignment.
    rows = cut_lineage(study.daily(mark_stationary(cleaned_fixes(study))))
    labels = pl.cluster_places(rows.filter("stationary")).select("pid", "timestamp", "cluster")
    return rows.join(labels, ["pid", "timestamp"], "left").withColumn(
        "cluster", F.when(F.col("stationary"), F.col("cluster"))
    )


def cluster_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary fixes with their cluster label per participant (1.. by size, -1 noise)."""
    c = clustered_rows(Study(spark, data_dir)).filter("stationary")
    return c.select("pid", "timestamp", "double_latitude", "double_longitude", "cluster")


def infer_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fix with its participant's night-time home and the distance to it."""
    h = pl.infer_home(clustered_rows(Study(spark, data_dir)))
    return h.select("pid", "timestamp", "double_latitude", "double_longitude", "cluster", "home_latitude", "home_longitude", "distance_from_home")


def infer_home_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly home candidates and stable homes labelled in order of appearance."""
    return pl.infer_home_changes(clustered_rows(Study(spark, data_dir)))


def place_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily significant places, transitions, gyration, stays, entropy and time at home."""
    return pl.place_features(pl.infer_home(clustered_rows(Study(spark, data_dir))))
