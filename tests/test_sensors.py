import base64
import datetime as dt
import io
import zipfile

import pytest

from sensekit.operators import sensors
from sensekit.operators.segments import require_valid_events, validate_event_segments
from sensekit.operators.surveys import phase_summary
from sensekit.operators.timezones import assign_timezone_wallclock
from sensekit.operators.wearable import heartrate_summary_features, sleep_summary_by_type
from sensekit.sources.wristband import read_archives

MINUTE = 60_000


def test_older_ios_battery_codes(spark):
    rows = [("old", "ios", 1), ("old", "ios", 3), ("new", "ios", 3), ("new", "ios", 4), ("droid", "android", 3)]
    df = spark.createDataFrame(rows, "device_id string, platform string, battery_status int")
    got = sorted((r.device_id, r.battery_status) for r in sensors.unify_battery(df).collect())
    assert got == [("droid", 3), ("new", 3), ("new", 4), ("old", 3), ("old", 5)]


def test_battery_discharge_joins_levels(spark):
    rows = [("p", "d", i * 10 * MINUTE, 3, 90 - i) for i in range(3)] + [("p", "d", 200 * MINUTE, 2, 50)]
    df = spark.createDataFrame(rows, "pid string, device_id string, timestamp long, battery_status int, battery_level int")
    eps = sensors.battery_episodes(df)
    assert eps.count() == 4
    minutes = "(end_timestamp - start_timestamp) / 60000D"
    r = sensors.battery_features(eps.selectExpr("*", "'s' local_segment", f"{minutes} duration")).first()
    assert r.phone_battery_countdischarge == 1 and r.phone_battery_countcharge == 0
    assert r.phone_battery_sumdurationdischarge == pytest.approx(50, abs=0.01)  # 10 + 10 and the last level's 30 minutes
    assert r.phone_battery_avgconsumptionrate == pytest.approx(2 / 50, rel=1e-3)


def test_ios_activities(spark):
    rows = [("ios", '["stationary","automotive"]', None, None, 2), ("ios", "[]", None, None, 1), ("ios", None, None, None, 1),
            ("android", None, "walking", 7, 80)]
    df = spark.createDataFrame(rows, "platform string, activities string, activity_name string, activity_type int, confidence int")
    got = sorted((r.activity_name, r.activity_type, r.confidence) for r in sensors.unify_activity(df).collect())
    assert got == [("in_vehicle", 0, 100), ("walking", 7, 80)]


def test_typing_sessions(spark):
    # made-up key touches: two keys, a pause, then another app
    rows = [(0, "a", "", "[h]"), (400, "a", "h", "[hi]"), (9000, "a", "hi", "[h]"), (9100, "b", "", "[x]")]
    df = spark.createDataFrame([("p", "d", "s", *r) for r in rows],
                               "pid string, device_id string, local_segment string, timestamp long, package_name string, before_text string, current_text string")
    r = sensors.keyboard_features(df).first()
    assert r.phone_keyboard_sessioncount == 3
    assert r.phone_keyboard_averageinterkeydelay == 400
    assert (r.phone_keyboard_changeintextlengthequaltoone, r.phone_keyboard_changeintextlengthequaltominusone) == (2, 1)


def test_event_violations(spark):
    t = 1_772_000_000_000
    rows = [(0, "a", t, "1H"), (1, "a", t, "1H"), (2, "a", t + MINUTE, "1H"), (3, "b", t, "1H"), (4, "a", t + 9 * 3_600_000, "2 hours"),
            (5, "a", 999_999_999_999, "1H"), (6, "a", t + MINUTE, "1H")]
    df = spark.createDataFrame([(*r, "0", 0, "d") for r in rows],
                               "row_id long, label string, event_timestamp long, length string, shift string, shift_direction int, device_id string")
    got = sorted((r.row_id, r.violation) for r in validate_event_segments(df).collect())
    assert got == [(1, "duplicate"), (2, "overlap"), (3, "duplicate"), (4, "bad_length"), (5, "seconds_timestamp"),
                   (6, "duplicate"), (6, "overlap")]
    with pytest.raises(ValueError, match="overlap"):
        require_valid_events(df)
    assert require_valid_events(df.filter("row_id = 0")).count() == 1


def test_phases_count_once_each(spark):
    days = [("p", 1, "A", 2), ("p", 1, "B", 1), ("p", 2, "A", 1), ("q", 1, "A", 3)]
    df = spark.createDataFrame([(p, i, ph) for p, i, ph, n in days for _ in range(n)], "pid string, phase_id int, phase string")
    groups = spark.createDataFrame([("p", "A"), ("q", "A")], "pid string, study_group string")
    got = {(r.level, r.pid, r.phase): tuple(r)[4:] for r in phase_summary(df, groups).collect()}
    assert got[("participant", "p", "A")] == (2, 1, 1, 2, 1.5)
    assert got[("group", None, "A")] == (3, 1, 1, 3, 2.0)
    assert len(got) == 5


def test_tracker_rows_take_the_zone_of_the_phones(spark):
    utc = dt.timezone.utc
    ms = [int(dt.datetime(2026, 3, d, 12, tzinfo=utc).timestamp() * 1000) for d in (1, 10)]
    history = spark.createDataFrame([("p", ms[0], "America/New_York"), ("p", ms[1], "Europe/Berlin")], "pid string, valid_from long, tzcode string")
    clocks = [("p", (1, 6)), ("p", (1, 7)), ("p", (8, 2)), ("p", (10, 12)), ("p", (10, 13)), ("q", (1, 6))]
    rows = spark.createDataFrame([(p, dt.datetime(2026, 3, d, h, 30)) for p, (d, h) in clocks], "pid string, local_date_time timestamp_ntz")
    got = sorted((r.pid, r.local_date_time.day, r.local_date_time.hour, r.local_timezone) for r in assign_timezone_wallclock(rows, history).collect())
    # 06:30 lies before the first report, 02:30 on 8 March does not exist in New York
    assert got == [("p", 1, 7, "America/New_York"), ("p", 10, 12, "America/New_York"), ("p", 10, 13, "Europe/Berlin"),
                   ("q", 1, 6, "America/New_York")]


def test_sleep_by_type(spark):
    night = (dt.datetime(2026, 3, 1, 23), dt.datetime(2026, 3, 2, 7), 1)
    df = spark.createDataFrame([("d", *night, 90, 5, 400, 60, None, 480)],
                               "device_id string, local_start_date_time timestamp_ntz, local_end_date_time timestamp_ntz, is_main_sleep int, efficiency int, "
                               "minutes_after_wakeup int, minutes_asleep int, minutes_awake int, minutes_to_fall_asleep int, minutes_in_bed int")
    owners = spark.createDataFrame([("d", "p")], "device_id string, pid string")
    got = {(r.local_segment[6:16], r.sleep_type): r for r in sleep_summary_by_type(df, owners).collect()}
    assert len(got) == 6
    main, nap, after = got[("2026-03-01", "main")], got[("2026-03-01", "nap")], got[("2026-03-02", "all")]
    assert (main.countepisode, main.sumdurationasleep, main.firstbedtime, main.firstwaketime) == (1, 400.0, 1380.0, None)
    assert (nap.countepisode, nap.avgdurationinbed, nap.avgefficiency) == (0, 0.0, None)
    assert (after.countepisode, after.sumdurationasleep, after.lastwaketime) == (None, None, 420.0)


def test_wristband_archives(spark):
    # a made-up recording, the same again under another path, and a truncated upload
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("ACC.csv", "100.0, 100.0, 100.0\n2.0, 2.0, 2.0\n3,4,0\n0,0,1\n")
        z.writestr("IBI.csv", "100.0, IBI\n1.5,0.8\n")
    text = base64.b64encode(data.getvalue()).decode()
    df = spark.createDataFrame([("a", "p", "d", text), ("b", "p", "d", text), ("c", "p", "d", text[:40])],
                               "file_path string, pid string, device_id string, content string")
    got = sorted((r.signal, r.timestamp, r.value) for r in read_archives(df).collect())
    assert got == [("acc", 100_000, 5.0), ("acc", 100_500, 1.0), ("ibi", 101_500, 0.8)]


def test_days_without_resting_rate_count_their_calories(spark):
    rows = [("p", "a", 60.0, 10.0), ("p", "a", None, 5.0), ("p", "b", None, None)]
    df = spark.createDataFrame(rows, "pid string, local_segment string, heartrate_daily_restinghr double, heartrate_daily_caloriespeak double")
    got = {r.local_segment: (r.avgrestinghr, r.sumcaloriespeak) for r in heartrate_summary_features(df).collect()}
    assert got == {"a": (60.0, 15.0), "b": (None, 0.0)}


def test_half_written_wristband_samples_are_left_out():
    from sensekit.sources.wristband import signal_samples

    # made-up recording at 32 Hz with a damaged and an unfinished line
    samples = signal_samples("ACC", b"1000.0,1000.0,1000.0\n32.0,32.0,32.0\n3,4,0\n1,x,1\n0,0,2\n5,")
    assert samples["timestamp"].tolist() == [1_000_000, 1_000_062] and samples["value"].tolist() == [5.0, 2.0]
    assert signal_samples("IBI", b"1000.0, IBI\n0.5,0.8\n1.3")["value"].tolist() == [0.8]
    assert signal_samples("HR", b"1000.0\n1.0\n").empty
