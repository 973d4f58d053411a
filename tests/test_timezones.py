import datetime as dt

from sensekit.operators.segments import daily_segments
from sensekit.operators.timezones import assign_timezone, dominant_timezone, localize, timezone_history


def _log(spark):
    # made-up zone reports with the text shapes phones send
    rows = [
        ("a", 1000, " America/New_York "),
        ("a", 2000, "GMT-05:00 (America/New_York)"),
        ("a", 3000, "unknown"),
        ("a", 4000, None),
        ("a", 5000, "America/Los_Angeles"),
        ("a", 5000, "America/Los_Angeles"),
        ("a", 9000, "America/New_York"),
        ("b", 100, "America/Argentina/Buenos_Aires"),
    ]
    return spark.createDataFrame(rows, "device_id string, timestamp long, timezone string")


def test_history_collapses_runs(spark):
    h = sorted(tuple(r) for r in timezone_history(_log(spark)).collect())
    assert h == [
        ("a", "America/Los_Angeles", 5000, 9000),
        ("a", "America/New_York", 1000, 5000),
        ("a", "America/New_York", 9000, None),
        ("b", "America/Argentina/Buenos_Aires", 100, None),
    ]


def test_dominant_is_longest_single_interval(spark):
    h = timezone_history(_log(spark))
    # New York 1000-5000 and Los Angeles 5000-9000 tie; the earlier interval wins
    got = {r.device_id: (r.dominant_tz, r.longest_ms) for r in dominant_timezone(h, as_of=12000).collect()}
    assert got["a"] == ("America/New_York", 4000)
    # with a later cut-off the last New York interval is the longest single one
    got = {r.device_id: (r.dominant_tz, r.longest_ms) for r in dominant_timezone(h, as_of=14000).collect()}
    assert got["a"] == ("America/New_York", 5000)


def test_as_of_assignment(spark):
    h = timezone_history(_log(spark))
    rows = spark.createDataFrame([("a", 500), ("a", 1000), ("a", 6000), ("a", 10 * 86_400_000), ("c", 42)], "device_id string, timestamp long")
    got = sorted((r.device_id, r.timestamp, r.local_timezone) for r in assign_timezone(rows, h).collect())
    assert got == [
        ("a", 1000, "America/New_York"),
        ("a", 6000, "America/Los_Angeles"),
        ("a", 864000000, "America/New_York"),
        ("c", 42, "America/New_York"),
    ]


def test_localize_over_clock_changes(spark):
    rows = spark.createDataFrame(
        [(1583650799000, "America/New_York"), (1583650800000, "America/New_York"), (1604210400999, "America/New_York")],
        "timestamp long, local_timezone string",
    )
    got = [(r.local_date_time, r.local_hour) for r in localize(rows).orderBy("timestamp").collect()]
    assert got == [
        (dt.datetime(2020, 3, 8, 1, 59, 59), 1),
        (dt.datetime(2020, 3, 8, 3, 0, 0), 3),
        (dt.datetime(2020, 11, 1, 1, 0, 0), 1),
    ]


def test_daily_instances_last_23_or_25_hours(spark):
    rows = spark.createDataFrame(
        [("p", "America/New_York", dt.date(2020, 3, 7)), ("p", "America/New_York", dt.date(2020, 3, 9))],
        "pid string, local_timezone string, local_date date",
    )
    inst = daily_segments(rows).orderBy("local_segment").collect()
    lengths = [r.end_ms - r.start_ms + 1 for r in inst]
    assert lengths == [24 * 3600000, 23 * 3600000, 24 * 3600000]
    assert inst[1].local_segment == "daily#2020-03-08 00:00:00,2020-03-08 23:59:59"
    assert inst[1].local_segment_end_datetime == dt.datetime(2020, 3, 8, 23, 59, 59)
