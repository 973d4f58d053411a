"""Reading the raw tables of a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .roster import attach_participants, device_owners, participant_devices

PHONE_SENSORS = (
    "phone_screen",
    "phone_apps",
    "phone_calls",
    "phone_bluetooth",
    "phone_locations",
    "phone_accelerometer",
    "phone_log",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the study folder, stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def roster_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return participant_devices(read_table(spark, data_dir, "participants"))


def phone_rows(spark: SparkSession, data_dir: str, table: str, devices: DataFrame | None = None) -> DataFrame:
    """Rows of roster phones from ``table`` with ``pid`` and ``platform``; exact repeats once."""
    devices = devices if devices is not None else roster_devices(spark, data_dir)
    return attach_participants(read_table(spark, data_dir, table), device_owners(devices, "phone"))
