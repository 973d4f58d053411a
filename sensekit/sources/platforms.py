"""Telling a phone's platform from the device details that its client reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IOS_BRAND = "iPhone"


def device_platforms(details: DataFrame) -> DataFrame:
    """One row per device of ``details`` (device_id, brand): ``platform`` ios or android, or a null one and the ``problem``.

    A device may have reported its details many times; reports without a brand tell nothing. Without any brand the problem
    is ``no_brand``, with brands of both platforms ``two_platforms``.
    """
    platform = F.when(F.col("brand") == IOS_BRAND, "ios").when(F.col("brand").isNotNull(), "android")
    told = details.groupBy("device_id").agg(F.min(platform).alias("_one"), F.max(platform).alias("_other"))
    problem = F.when(F.col("_one").isNull(), "no_brand").when(F.col("_one") != F.col("_other"), "two_platforms")
    return told.select("device_id", F.when(problem.isNull(), F.col("_one")).alias("platform"), problem.alias("problem"))


def with_platform(rows: DataFrame, platforms: DataFrame, strict: bool = False) -> DataFrame:
    """``rows`` with their device's ``platform``; rows of devices whose platform cannot be told are left out.

    With ``strict``, the first such row stops the job and the error names its device.
    """
    known = rows.drop("platform").join(platforms.select("device_id", "platform"), "device_id", "left" if strict else "inner")
    if not strict:
        return known.filter(F.col("platform").isNotNull())
    unknown = F.raise_error(F.concat(F.lit("the platform of this device cannot be told: "), "device_id"))
    return known.withColumn("platform", F.coalesce("platform", unknown.cast("string")))
