import math

import numpy as np
from pyspark.sql import functions as F
from sensekit.operators.phone import ios_calls, update_app_catalogue
from sensekit.operators.wearable import calorie_episode_features


def test_ios_call_sequences(spark):
    rows = [
        # incoming: ringing, connected, ended (made-up traces)
        ("p", "d", "t1", 100, 1, 0), ("p", "d", "t1", 110, 2, 0), ("p", "d", "t1", 200, 4, 90),
        # outgoing without answer: dialing, ended
        ("p", "d", "t2", 300, 3, 0), ("p", "d", "t2", 320, 4, 5),
        # missed: ringing, ended
        ("p", "d", "t3", 400, 1, 0), ("p", "d", "t3", 420, 4, 0),
        # reused trace: two ends
        ("p", "d", "t4", 500, 1, 0), ("p", "d", "t4", 510, 4, 0), ("p", "d", "t4", 900, 1, 0), ("p", "d", "t4", 910, 4, 0),
        # incomplete
        ("p", "d", "t5", 1000, 3, 0),
    ]
    df = spark.createDataFrame(rows, "pid string, device_id string, trace string, timestamp long, call_type int, call_duration long")
    got = sorted((r.trace, r.timestamp, r.call_type, r.call_duration) for r in ios_calls(df).collect())
    assert got == [("t1", 100, 1, 90), ("t2", 300, 2, 0), ("t3", 400, 3, 0)]


def test_calorie_episodes_split_on_gap(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 8, 0)
    levels = [0, 0, 2, 3, 0]
    rows = [("p", "s", t0 + dt.timedelta(minutes=5 * i), lv, 1.0) for i, lv in enumerate(levels)]
    rows.append(("p", "s", t0 + dt.timedelta(minutes=60), 0, 1.0))
    df = spark.createDataFrame(rows, "pid string, local_segment string, local_date_time timestamp_ntz, level int, value double")
    r = calorie_episode_features(df).first()
    # sedentary at 0,5 | 20 | 60 -> three episodes of 6, 1, 1 minutes; mvpa at 10,15 -> one of 6
    assert (r.countepisodesedentary, r.sumdurationsedentary) == (3, 8.0)
    assert (r.countepisodemvpa, r.sumdurationmvpa) == (1, 6.0)


def test_catalogue_update_from_pages(spark):
    # made-up store pages
    cat = spark.createDataFrame(
        [
            ("a.known", " Social ", None),
            ("b.page", None, '<div><span itemprop="genre">News & Magazines</span></div>'),
            ("c.missing", None, "<html><h1>Not Found</h1></html>"),
        ],
        "package_name string, genre string, store_page string",
    )
    apps = spark.createDataFrame([("d.unlisted",), ("a.known",)], "package_name string")
    got = sorted(tuple(r) for r in update_app_catalogue(cat, apps).collect())
    assert got == [
        ("a.known", "Social", "catalogue"),
        ("b.page", "newsmagazines", "page"),
        ("c.missing", "unknown", "page"),
        ("d.unlisted", "unknown", "page"),
    ]


def test_data_yield_counts_distinct_minutes_of_all_sensors(spark):
    from sensekit.operators.phone import data_yield, sensed_seconds

    owners = spark.createDataFrame([("d1", "p", "android")], "device_id string, pid string, platform string")
    # made-up rows: 40 minutes of the first hour by two sensors, 10 of the second, one phone without an owner
    first = spark.createDataFrame([("d1", m * 60_000 + 5) for m in range(30)] + [("d9", 0)], "device_id string, timestamp long")
    second = spark.createDataFrame([("d1", m * 60_000 + 7) for m in [*range(20, 40), *range(60, 70)]], "device_id string, timestamp long")
    seconds = sensed_seconds([first, second.withColumn("more", F.lit(1))], owners)
    assert seconds.count() == 50
    day = {"local_segment": F.lit("s"), "start_ms": F.lit(0), "end_ms": F.lit(4 * 3_600_000)}
    (got,) = data_yield(seconds.withColumns(day)).collect()
    assert (got.ratiovalidyieldedminutes, got.ratiovalidyieldedhours) == (50 / 240, 1 / 4)
