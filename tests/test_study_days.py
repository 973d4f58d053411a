"""Platforms from device details, study days and files per participant, on made-up rows."""

import datetime as dt
import glob

import pytest
from sensekit.sources.platforms import device_platforms, with_platform


def test_platforms_from_brands(spark):
    details = [("a", "iPhone"), ("a", None), ("b", "Pixel"), ("b", "iphone"), ("c", None), ("d", "iPhone"), ("d", "Pixel")]
    platforms = device_platforms(spark.createDataFrame(details, "device_id string, brand string"))
    assert {r.device_id: (r.platform, r.problem) for r in platforms.collect()} == {
        "a": ("ios", None), "b": ("android", None), "c": (None, "no_brand"), "d": (None, "two_platforms"),
    }
    rows = spark.createDataFrame([("a", "x"), ("d", "y"), ("e", "z")], "device_id string, platform string")
    assert [tuple(r) for r in with_platform(rows, platforms).collect()] == [("a", "ios")]
    with pytest.raises(Exception, match="cannot be told: [de]"):
        with_platform(rows, platforms, strict=True).collect()
