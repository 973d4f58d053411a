"""Participant roster -> device table, and attaching participants to sensor rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import parse_roster_datetime

PLATFORMS = ("android", "ios")


def _id_list(c: str) -> Column:
    """``'a; b ;;c;'`` -> ``['a', 'b', 'c']``: split on ';', trim, drop empty pieces."""
    pieces = F.transform(F.split(F.coalesce(F.col(c), F.lit("")), ";"), lambda x: F.trim(x))
    return F.filter(pieces, lambda x: x != "")


def participant_devices(roster: DataFrame) -> DataFrame:
    """One row per (pid, device_id) with ``family`` phone or fitbit, platform and dates.

    A single phone platform applies to every phone of the participant; a list
    is matched by position and a list of another length gives a null platform
    and ``valid = false``. A device listed for two participants is invalid for both.
    """
    plats = F.transform(_id_list("phone_platforms"), lambda x: F.lower(x))
    phones = roster.select(
        "pid",
        F.posexplode(_id_list("phone_device_ids")).alias("pos", "device_id"),
        plats.alias("plats"),
        F.size(_id_list("phone_device_ids")).alias("n_ids"),
        parse_roster_datetime("phone_start_date").alias("start_date"),
        parse_roster_datetime("phone_end_date").alias("end_date"),
    ).select(
        "pid",
        "device_id",
        "pos",
        F.lit("phone").alias("family"),
        F.when(F.size("plats") == 1, F.element_at("plats", 1))
        .when(F.size("plats") == F.col("n_ids"), F.element_at("plats", F.col("pos") + 1))
        .alias("platform"),
        "start_date",
        "end_date",
    )
    fitbits = roster.select(
        "pid",
        F.posexplode(_id_list("fitbit_device_ids")).alias("pos", "device_id"),
        F.lit("fitbit").alias("family"),
        F.lit(None).cast("string").alias("platform"),
        parse_roster_datetime("fitbit_start_date").alias("start_date"),
        parse_roster_datetime("fitbit_end_date").alias("end_date"),
    )
    both = phones.unionByName(fitbits)
    # one row per (pid, device_id): a repeated listing keeps its first position, phones first
    first = both.groupBy("pid", "device_id").agg(
        F.min_by(
            F.struct("family", "platform", "start_date", "end_date"),
            F.struct((F.col("family") != "phone").alias("not_phone"), "pos"),
        ).alias("r")
    ).select("pid", "device_id", "r.*")
    owners = Window.partitionBy("device_id")
    shared = F.count("*").over(owners) > 1
    usable = (F.col("family") == "fitbit") | F.col("platform").isNotNull()
    return first.withColumn("valid", ~shared & usable).select("pid", "device_id", "family", "platform", "start_date", "end_date", "valid")


def invalid_devices(devices: DataFrame) -> DataFrame:
    """Roster rows that cannot be used as given (shared ids, platform lists of the wrong length)."""
    owners = Window.partitionBy("device_id")
    return devices.filter(~F.col("valid")).withColumn(
        "problem",
        F.when(F.count("*").over(owners) > 1, F.lit("device_listed_twice")).otherwise(F.lit("platform_count_mismatch")),
    )


def device_owners(devices: DataFrame, family: str = "phone") -> DataFrame:
    """``(device_id, pid, platform)`` for devices of ``family`` owned by exactly one participant.

    This is a roster-sized table; joins to it are broadcast by the planner
    when its size is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    fam = devices.filter(F.col("family") == family)
    single = fam.groupBy("device_id").agg(
        F.count("*").alias("n"), F.first("pid").alias("pid"), F.first("platform").alias("platform")
    )
    return single.filter(F.col("n") == 1).select("device_id", "pid", "platform")


def attach_participants(rows: DataFrame, owners: DataFrame, dedupe: bool = True) -> DataFrame:
    """Keep rows of known devices, add ``pid`` and ``platform``; exact repeated rows count once."""
    rows = rows.join(owners, "device_id", "inner")
    return rows.dropDuplicates() if dedupe else rows


def unknown_device_rows(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Rows whose device is not a usable roster device, counted per device."""
    return rows.join(owners, "device_id", "left_anti").groupBy("device_id").agg(F.count("*").alias("rows"))
