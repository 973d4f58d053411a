"""Tracker features over several days, nights and activity types, on made-up rows."""

import datetime as dt
import json
import random
import statistics

import pytest

from sensekit.operators import surveys, wearable
from sensekit.operators.segments import with_daily_segment
from sensekit.sources.fitbit import sleep_intraday

DAY = dt.date(2026, 3, 2)  # a Monday


def at(minutes, day=DAY):
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minutes)


def test_overlapping_windows_equal_brute_force(spark):
    pick = random.Random(3)
    steps = [("p", DAY + dt.timedelta(days=d), pick.choice([None, 100 * d])) for d in (0, 1, 2, 5, 6, 14)]
    heart = [("p", DAY + dt.timedelta(days=d), value) for d, value in ((1, 60), (3, None), (6, 70))]
    sleep = [("p", DAY + dt.timedelta(days=5), 400, 90), ("p", DAY + dt.timedelta(days=5), None, 80)]
    frames = [
        spark.createDataFrame(steps, "pid string, local_date date, steps int"),
        spark.createDataFrame(heart, "pid string, local_date date, restinghr int"),
        spark.createDataFrame(sleep, "pid string, local_date date, minutes_asleep int, efficiency int"),
    ]
    got = {r.local_segment: r for r in wearable.multiday_features(*frames, {"threeday": 3, "sevenday": 7}).collect()}
    want = 0
    for label, n in (("threeday", 3), ("sevenday", 7)):
        for first in range(-7, 20):
            days = {DAY + dt.timedelta(days=first + i) for i in range(n)}
            found, rates = ([v for _, d, v in rows if d in days and v is not None] for rows in (steps, heart))
            slept = [v for _, d, v, _ in sleep if d in days]
            if not (found or rates or slept):
                continue
            want += 1
            row = got[f"{label}#{min(days)} 00:00:00,{max(days)} 23:59:59"]
            assert row.mediansumsteps == (statistics.median(found) if found else None)
            assert row.stdsumsteps == (pytest.approx(statistics.stdev(found)) if len(found) > 1 else None)
            assert row.maxrestinghr == max(rates, default=None) and row.countepisodemain == len(slept)
            assert row.sumdurationasleepmain == (400 if slept else 0) and row.avgdurationasleepmain == (400 if slept else None)
    assert len(got) == want


def test_fixed_nights_count_only_without_recorded_sleep(spark):
    # recorded sleep in the second night only; samples every half hour over three days
    samples = spark.createDataFrame([("p", at(30 * i)) for i in range(144)], "pid string, local_date_time timestamp_ntz")
    sleep = spark.createDataFrame([("p", at(1440 + 1430), at(1440 + 1500))], "pid string, local_start_date_time timestamp_ntz, local_end_date_time timestamp_ntz")
    awake = wearable.exclude_nights(wearable.exclude_sleep(samples, sleep, by="pid"), sleep)
    left = {int((r.local_date_time - at(0)).total_seconds() // 60) for r in awake.collect()}
    nights = [(-60, 420), (1380, 1860), (4260, 4740)]
    assert left == {m for m in range(0, 4320, 30) if not any(a <= m <= b for a, b in nights) and not 2870 <= m <= 2940}
    afternoon = wearable.exclude_nights(samples, sleep, 13 * 60, 14 * 60).collect()
    assert len(afternoon) == 144 - 9


def test_activity_types_and_episode_times(spark):
    # (minute, level, METs, calories): two equally long runs of sedentary minutes, broken by a gap and by activity
    rows = [(0, 0, 1.0, 1.0), (5, 0, 1.0, 1.0), (11, 0, None, 2.0), (16, 0, 1.0, 2.0), (17, 2, 3.0, 9.0), (18, 3, 4.0, 9.0)]
    d = spark.createDataFrame([("p", DAY, at(m), *rest) for m, *rest in rows], "pid string, local_date date, local_date_time timestamp_ntz, level int, mets double, value double")
    got = {r.episode_type: r for r in wearable.activity_episode_times(wearable.activity_episodes(with_daily_segment(d))).collect()}
    assert set(got) == {"sedentary", "fairlyactive", "veryactive", "mvpa", "lowmet", "highmet"}
    r = got["sedentary"]
    assert (r.countepisode, r.starttimefirstepisode, r.endtimefirstepisode, r.starttimelastepisode, r.endtimelastepisode) == (2, 0, 6, 11, 17)
    assert (r.starttimelongestepisode, r.sumduration, r.stdduration, r.sumcalories, r.summets) == (0, 12, 0, 6, 3)
    assert (got["mvpa"].countepisode, got["mvpa"].sumduration, got["mvpa"].stdduration) == (1, 2, None)
    assert got["lowmet"].countepisode == 2 and got["lowmet"].sumcalories + got["highmet"].sumcalories == 22


def _payload(start, levels, asleep):
    record = {"startTime": start.isoformat(), "endTime": (start + dt.timedelta(hours=8)).isoformat(), "isMainSleep": True, "type": "classic", "minutesAsleep": asleep}
    rows, when = [], start
    for level, seconds in levels:
        rows.append({"dateTime": when.isoformat(), "level": level, "seconds": seconds})
        when += dt.timedelta(seconds=seconds)
    return json.dumps({"sleep": [record | {"levels": {"data": rows}}]})


def test_levels_of_a_revised_sleep_count_once(spark):
    # Friday night uploaded twice with different levels, and Sunday night
    friday, sunday = DAY + dt.timedelta(days=4), DAY + dt.timedelta(days=6)
    raw = [
        (1, "t", _payload(at(1400, friday), [("asleep", 600)], 10)),
        (2, "t", _payload(at(1400, friday), [("asleep", 1200), ("awake", 600)], 20)),
        (3, "t", _payload(at(1440 + 60, sunday), [("restless", 600)], 0)),
    ]
    levels = sleep_intraday(spark.createDataFrame(raw, "timestamp long, device_id string, fitbit_data string"))
    assert sorted((r.level, r.duration) for r in levels.collect()) == [("asleep", 1200), ("awake", 600), ("restless", 600)]
    nights = wearable.sleep_levels_by_night(wearable.sleep_episodes(levels).selectExpr("*", "'p' pid"))
    got = {(r.night_kind, r.family, r.level): (r.nights, r.avgduration, round(r.avgratioduration, 3)) for r in nights.collect()}
    assert len(got) == 27
    assert got["weekend", "classic", "asleep"] == (1, 20, 0.667) and got["week", "unified", "awake"] == (1, 10, 1)
    assert got["all", "unified", "awake"] == (2, 10, 0.667) and got["all", "stages", "rem"] == (2, 0, 0)


def test_survey_weeks_and_corrections(spark):
    # made-up sessions: the first and last date do not count, but set the first week and the previous session
    rows = [(0, "triggered_responded", 3), (1440 - 600, "initiated_responded", 1), (1440 - 541, "initiated_responded", 4), (8 * 1440, "triggered_ignored", None), (9 * 1440, "initiated_ignored", None)]
    sessions = [("p", (m + 1200) * 60_000, at(m + 1200), at(m + 1200).date(), kind, score) for m, kind, score in rows]
    frame = spark.createDataFrame(sessions, "pid string, session_start long, local_start timestamp_ntz, local_date date, type string, score int")
    got = {r.study_week: r for r in surveys.survey_weeks(frame).collect()}
    assert set(got) == {1, 2}
    assert (got[1].initiated_responded, got[1].corrections, got[1].score_1, got[1].score_4, got[1].triggered_responded) == (2, 1, 1, 1, 0)
    assert (got[2].triggered_ignored, got[2].initiated_ignored, got[2].corrections) == (1, 0, 0)
