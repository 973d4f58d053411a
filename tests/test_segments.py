import datetime

from sensekit.operators.segments import periodic_segments


def test_periodic_definitions_start_on_their_dates(spark):
    # made-up participant with data from Monday 2 March to Tuesday 10 March 2026
    days = [("p", "UTC", datetime.date(2026, 3, 2)), ("p", "UTC", datetime.date(2026, 3, 10))]
    localized = spark.createDataFrame(days, "pid string, local_timezone string, local_date date")
    day = 86_400
    definitions = [("daily", 0, day - 1, "every_day", None), ("long week", 3600, 8 * day, "wday", 1), ("fifth", 0, day - 1, "mday", 5),
                   ("62nd of quarter", 0, day - 1, "qday", 62), ("65th of year", 0, day - 1, "yday", 65), ("never", 0, day - 1, "mday", 31)]
    definitions = spark.createDataFrame(definitions, "label string, start_second long, length_seconds long, repeats_on string, repeats_value int")
    starts = {}
    for r in periodic_segments(localized, definitions).orderBy("start_ms").collect():
        starts.setdefault(r.local_segment_label, []).append((r.local_segment_start_datetime.day, r.lane))
    assert [d for d, _ in starts.pop("daily")] == list(range(2, 11))
    # instances of eight days overlap, so they alternate between two lanes
    assert starts == {"long week": [(2, 0), (9, 1)], "fifth": [(5, 0)], "62nd of quarter": [(3, 0)], "65th of year": [(6, 0)]}


def test_lengths_beyond_counting_are_reported(spark):
    from sensekit.operators.segments import validate_event_segments

    rows = [(i, "call", 1_770_000_000_000 + i * 10**9, length, "0", 0, "d") for i, length in enumerate(["1H", "99999999999999999999H", "9999999999999999H", "1H 5M"])]
    events = spark.createDataFrame(rows, "row_id long, label string, event_timestamp long, length string, shift string, shift_direction int, device_id string")
    assert sorted((r.row_id, r.violation) for r in validate_event_segments(events).collect()) == [(1, "bad_length"), (2, "bad_length")]
