"""Access to one study folder: roster, zone history and localized sensor rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.segments import with_daily_segment
from ..operators.timezones import DEFAULT_TZ, assign_timezone, localize, timezone_history
from ..session import configure
from ..sources.roster import attach_participants, device_owners, participant_devices
from ..sources.tables import read_table


class Study:
    """Tables of a study folder ``data_dir`` with the shared preparation steps."""

    def __init__(self, spark: SparkSession, data_dir: str, default_tz: str = DEFAULT_TZ):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.default_tz = default_tz

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def devices(self) -> DataFrame:
        return participant_devices(self.table("participants"))

    @cached_property
    def phone_owners(self) -> DataFrame:
        return device_owners(self.devices, "phone")

    @cached_property
    def fitbit_owners(self) -> DataFrame:
        return device_owners(self.devices, "fitbit")

    @cached_property
    def zone_history(self) -> DataFrame:
        return timezone_history(self.table("timezones"))

    def phone(self, name: str) -> DataFrame:
        """Rows of roster phones with ``pid`` and ``platform``; exact repeats once."""
        return attach_participants(self.table(name), self.phone_owners)

    def with_zone(self, rows: DataFrame, ts: str = "timestamp") -> DataFrame:
        return assign_timezone(rows, self.zone_history, self.default_tz, ts=ts)

    def localized(self, rows: DataFrame, ts: str = "timestamp") -> DataFrame:
        return localize(self.with_zone(rows, ts), ts=ts)

    def daily(self, rows: DataFrame, ts: str = "timestamp") -> DataFrame:
        """Rows with zone, local time and their daily instance."""
        return with_daily_segment(self.localized(rows, ts))

    def phone_daily(self, name: str) -> DataFrame:
        return self.daily(self.phone(name))
