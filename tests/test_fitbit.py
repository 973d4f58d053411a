import json

from sensekit.operators.wearable import sleep_episodes, sleep_stage_features, steps_intraday_features
from sensekit.sources.fitbit import classify_payloads, heartrate_intraday, heartrate_summary, steps_intraday


def _payload(zones, samples):
    day = {"dateTime": "2026-03-01", "value": {"heartRateZones": zones, "restingHeartRate": 60}}
    return json.dumps({"activities-heart": [day], "activities-heart-intraday": {"dataset": samples}})


def test_missing_zone_and_sample_in_no_zone_give_null(spark):
    # made-up payload with one zone only, and a sample above it
    zones = [{"name": "Fat Burn", "min": 80, "max": 120, "caloriesOut": 12.5, "minutes": 3}]
    samples = [{"time": "10:00:00", "value": 100}, {"time": "10:01:00", "value": 190}]
    raw = spark.createDataFrame([(1, "d", _payload(zones, samples))], "timestamp long, device_id string, fitbit_data string")
    day = heartrate_summary(raw).first()
    assert (day.heartrate_daily_caloriesfatburn, day.heartrate_daily_caloriespeak) == (12.5, None)
    rows = {r.heartrate: r.heartrate_zone for r in heartrate_intraday(raw).collect()}
    assert rows[190.0] is None and rows[100.0] is not None


def test_payloads_are_sorted_by_their_first_failing_check(spark):
    # made-up payloads, several of them damaged on purpose
    good = '{"sleep": []}'
    texts = [good, "[]", "3", good + " x", "", '{"sleep": ', '{"errors": 1}', '{"other": 1}', None]
    raw = spark.createDataFrame([(i, "d", t) for i, t in enumerate(texts)] + [(9, "stranger", good)], "timestamp long, device_id string, fitbit_data string")
    owners = spark.createDataFrame([("d", "p1")], "device_id string, pid string")
    reasons = {r.timestamp: r.reason for r in classify_payloads(raw, owners).collect()}
    bad, none = "invalid_json", "no_data_key"
    assert [reasons[i] for i in range(10)] == [None, none, none, bad, bad, bad, "api_error", none, bad, "unknown_device"]


def test_bouts_last_as_long_as_the_payload_says(spark):
    # made-up steps: 15-minute samples, two of them active
    samples = [{"time": f"10:{m:02}:00", "value": v} for m, v in ((0, 50), (15, 60), (30, 0))]
    body = {"activities-steps": [{"dateTime": "2026-03-01", "value": "110"}], "activities-steps-intraday": {"dataset": samples, "datasetInterval": 15}}
    raw = spark.createDataFrame([(1, "d", json.dumps(body))], "timestamp long, device_id string, fitbit_data string")
    day = steps_intraday_features(steps_intraday(raw).selectExpr("*", "'p' pid", "'day' local_segment")).first()
    assert (day.sumdurationactivebout, day.sumdurationsedentarybout, day.countepisodeactivebout) == (30.0, 15.0, 1)


def test_sleep_levels_and_their_shares(spark):
    # made-up night and nap; restless and awake are one unified episode
    levels = [(0, 1, "classic", "asleep", 0, 60), (0, 1, "classic", "restless", 60, 20), (0, 1, "classic", "awake", 80, 10), (0, 1, "classic", "asleep", 90, 30),
              (1, 0, "classic", "asleep", 600, 40)]
    rows = spark.createDataFrame(levels, "type_episode_id long, is_main_sleep int, type string, level string, minute int, length int").selectExpr(
        "'d' device_id", "type_episode_id", "is_main_sleep", "type", "level", "length * 60 duration",
        "cast(timestamp_ntz'2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, minute) as timestamp_ntz) local_date_time")
    out = sleep_stage_features(sleep_episodes(rows).selectExpr("*", "'p' pid", "'day' local_segment"))
    got = {(r.sleep_type, r.family, r.level): r for r in out.collect()}
    assert len(got) == 30
    awake, whole = got["main", "unified", "awake"], got["main", "all", "all"]
    assert (awake.countepisode, awake.sumduration, awake.ratioduration) == (1, 30.0, 0.25)
    assert (whole.countepisode, whole.sumduration, whole.ratiocount, whole.typeratioduration) == (1, 120.0, 1.0, 0.75)
    assert got["main", "classic", "asleep"].ratiocount == 0.5 and got["nap", "classic", "asleep"].ratioduration == 1.0
    assert (got["nap", "stages", "rem"].countepisode, got["nap", "stages", "rem"].stdduration) == (0, 0.0)
