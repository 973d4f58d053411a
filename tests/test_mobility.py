import math

import pytest

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sensekit.operators.mobility import (
    _collapse_pauses,
    _diameter,
    _flights_and_pauses,
    fill_gaps,
    significant_locations,
)

HOUR = 3_600_000


def test_straight_walk_is_one_flight_between_pauses():
    t = np.arange(0, 40) * 10_000
    x = np.r_[np.zeros(10), np.arange(1, 21) * 15.0, np.full(10, 300.0)]
    y = np.zeros(40)
    segs = _flights_and_pauses(t, x, y, math.sqrt(10), 20.0)
    kinds = [s[0] for s in segs]
    assert kinds == ["pause", "flight", "pause"]
    flight = segs[1]
    assert flight[3] == 0.0 and flight[5] == 300.0
    # the segments cover the burst without gaps or overlaps
    assert segs[0][1] == 0 and segs[-1][2] == t[-1]
    assert all(a[2] == b[1] for a, b in zip(segs, segs[1:]))


def test_jitter_collapses_into_one_pause():
    segs = [["flight", 0, 60_000, 0.0, 0.0, 5.0, 5.0], ["flight", 60_000, 400_000, 5.0, 5.0, 1.0, 2.0],
            ["flight", 400_000, 500_000, 1.0, 2.0, 900.0, 0.0]]
    out = _collapse_pauses([list(s) for s in segs], 60.0, 300.0)
    assert [s[0] for s in out] == ["pause", "flight"]
    assert out[0][1] == 0 and out[0][2] == 400_000
    assert (out[1][3], out[1][4]) == (out[0][5], out[0][6])


def test_diameter_matches_all_pairs():
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 2)) * 100
    pdf = pd.DataFrame({"pid": "p", "local_date": pd.Timestamp("2026-03-01").date(), "x": pts[:, 0], "y": pts[:, 1]})
    want = max(math.dist(a, b) for a in pts for b in pts)
    assert abs(_diameter(pdf)["maxdiam"].iloc[0] - want) < 1e-9


def test_gaps_become_flights_or_pauses(spark):
    segs = spark.createDataFrame(
        [("p", "pause", 0, HOUR, 0.0, 0.0, 0.0, 0.0), ("p", "pause", 2 * HOUR, 3 * HOUR, 10.0, 0.0, 10.0, 0.0),
         ("p", "pause", 4 * HOUR, 5 * HOUR, 5000.0, 0.0, 5000.0, 0.0)],
        "pid string, kind string, t0 long, t1 long, x0 double, y0 double, x1 double, y1 double",
    )
    got = fill_gaps(segs).filter("filled").orderBy("t0").collect()
    assert [(r.kind, r.t0, r.t1) for r in got] == [("pause", HOUR, 2 * HOUR), ("flight", 3 * HOUR, 4 * HOUR)]
    assert got[0].x0 == 5.0 and got[1].x1 == 5000.0


def test_two_far_places_and_a_night_home(spark):
    rows = []
    # made-up pauses: nights (22:00-06:00 UTC) at (0, 0), days at (5000, 0), for four days
    for d in range(4):
        base = d * 24 * HOUR
        rows.append(("p", "pause", base - 2 * HOUR, base + 6 * HOUR, 0.0, 0.0))
        rows.append(("p", "pause", base + 9 * HOUR, base + 17 * HOUR, 5000.0 + d, 0.0))
    df = spark.createDataFrame(rows, "pid string, kind string, t0 long, t1 long, x0 double, y0 double")
    zones = spark.createDataFrame([("p", "UTC")], "pid string, tz string")
    got = significant_locations(df, zones).orderBy("place").collect()
    assert len(got) == 2
    home = [r for r in got if r.home]
    assert len(home) == 1 and abs(home[0].x) < 1 and home[0].timepresent == 4 * 8 * 3600


def test_routine_index_counts_agreeing_checkpoints(spark):
    from datetime import datetime, timezone

    from sensekit.operators.mobility import routine_index

    def day_ms(d):
        return int(datetime(2026, 3, d, tzinfo=timezone.utc).timestamp() * 1000)

    # made-up days: Monday and Tuesday at home, Saturday 100 m away, Sunday 1 km away
    places = {2: 0.0, 3: 0.0, 7: 100.0, 8: 1000.0}
    rows = [("p", "pause", day_ms(d), day_ms(d) + 24 * HOUR, x, 0.0, x, 0.0) for d, x in places.items()]
    traj = spark.createDataFrame(rows, "pid string, kind string, t0 long, t1 long, x0 double, y0 double, x1 double, y1 double")
    zones = spark.createDataFrame([("p", "UTC")], "pid string, tz string")
    got = {r.local_date.day: (r.circdnrtn, r.wkenddayrtn) for r in routine_index(traj, zones).collect()}
    want = {}
    for d, x in places.items():
        others = [e for e in places if e != d]
        same = [e for e in others if (e >= 7) == (d >= 7)]
        within = lambda es: sum(abs(places[e] - x) <= 200 for e in es)
        want[d] = (within(others) / len(others), within(same) / len(same))
    assert got.keys() == want.keys()
    for d in want:
        assert got[d] == pytest.approx(want[d])


def test_routine_index_equals_a_loop_over_checkpoints(spark):
    import random
    from datetime import date, timedelta

    from sensekit.operators.mobility import routine_index

    pick, day, rows = random.Random(3), 24 * HOUR, []
    monday = (date(2026, 3, 2) - date(1970, 1, 1)).days * day
    for d in range(12):  # made-up pauses of 20 minutes to 5 hours at a few places, with gaps
        t = pick.randrange(3 * HOUR)
        while t < day - 6 * HOUR:
            end = t + pick.randrange(HOUR // 3, 5 * HOUR)
            x, y = pick.randrange(4) * 150.0, pick.randrange(3) * 130.0
            rows.append(("p", "pause", monday + d * day + t, monday + d * day + end, x, y, x, y))
            t = end + pick.choice([0, 0, HOUR])
    traj = spark.createDataFrame(rows, "pid string, kind string, t0 long, t1 long, x0 double, y0 double, x1 double, y1 double")
    got = {r.local_date: (r.circdnrtn, r.wkenddayrtn) for r in routine_index(traj, spark.createDataFrame([("p", "UTC")], "pid string, tz string")).collect()}

    def at(d, h):
        mark = monday + d * day + h * HOUR + HOUR // 2
        covering = [(r[4], r[5]) for r in rows if r[2] <= mark < r[3]]
        begun = sorted((abs(r[2] - mark), r[2], r[4], r[5]) for r in rows if abs(r[2] - mark) < HOUR // 2)
        return (covering or [None])[0], begun[0][2:] if begun else (covering or [None])[0]

    spots = {(d, h): at(d, h) for d in range(12) for h in range(24)}
    for d in range(12):
        def share(others):
            agree = 0
            for h in range(24):
                here = spots[d, h][0]
                there = [spots[o, h][1] for o in others]
                agree += sum(here is not None and t is not None and ((t[0] - here[0]) ** 2 + (t[1] - here[1]) ** 2) ** 0.5 <= 200 for t in there)
            return agree / (24 * len(others))

        others = [o for o in range(12) if o != d]
        want = share(others), share([o for o in others if (o % 7 > 4) == (d % 7 > 4)])
        assert got[date(2026, 3, 2) + timedelta(d)] == pytest.approx(want)


def test_single_pause_is_the_home(spark):
    df = spark.createDataFrame([("q", "pause", 0, HOUR, 10.0, 20.0)], "pid string, kind string, t0 long, t1 long, x0 double, y0 double")
    zones = spark.createDataFrame([("q", "UTC")], "pid string, tz string")
    got = significant_locations(df, zones).collect()
    assert [(r.place, r.x, r.y, r.home) for r in got] == [(1, 10.0, 20.0, True)]


def test_roll_up_sums_maxes_and_means(spark):
    from datetime import date

    from sensekit.operators.mobility import mobility_by_segment

    daily = spark.createDataFrame(
        [("p", "d1", date(2026, 3, 2), 60.0, 1000.0, 300.0, 0.2), ("p", "d2", date(2026, 3, 3), 30.0, 500.0, 700.0, 0.6),
         ("p", "d3", date(2026, 3, 4), 10.0, 100.0, 50.0, 0.1)],
        "pid string, local_segment string, local_date date, hometime double, disttravelled double, maxdiam double, probpause double",
    )
    inst = spark.createDataFrame([("p", "two_days", date(2026, 3, 2), date(2026, 3, 3))],
                                 "pid string, local_segment string, start_date date, end_date date")
    r = mobility_by_segment(daily, inst).collect()
    assert len(r) == 1
    assert (r[0].hometime, r[0].disttravelled, r[0].maxdiam) == (90.0, 1500.0, 700.0)
    assert r[0].probpause == pytest.approx(0.4)


def test_bins_average_and_bursts_split_at_gaps_and_days(spark):
    from sensekit.operators.mobility import DAY_MS, bin_positions

    t_first = DAY_MS - 30_000  # 30 s before a UTC midnight
    # made-up fixes: two in the first bin, then bins 1 and 2, a gap, bins 5 and 6 (after midnight)
    fixes = [(0, 0.0), (4_000, 2.0), (10_000, 4.0), (20_000, 6.0), (50_000, 8.0), (60_000, 10.0)]
    rows = [("p", t_first + dt, t_first, x, 0.0) for dt, x in fixes]
    df = spark.createDataFrame(rows, "pid string, timestamp long, t_first long, x double, y double")
    got = sorted((r.bin, r.x, r.day, r.burst) for r in bin_positions(df).collect())
    assert [(b, x) for b, x, _, _ in got] == [(0, 1.0), (1, 4.0), (2, 6.0), (5, 8.0), (6, 10.0)]
    runs = {}
    for b, _, day, burst in got:
        runs.setdefault((day, burst), []).append(b)
    assert sorted(runs.values()) == [[0, 1, 2], [5, 6]]


def test_days_are_walked_once_and_lone_bins_are_pauses(spark, capsys):
    from sensekit.operators.mobility import extract_segments

    # made-up bins: ten 20 m steps in a row, then two lone bins an hour apart
    rows = [("p", 0, 0, k * 10_000, k * 20.0, 0.0) for k in range(10)] + [("p", 0, 1, HOUR, 200.0, 0.0), ("p", 0, 2, 2 * HOUR, 5000.0, 0.0)]
    bins = spark.createDataFrame(rows, "pid string, day long, burst long, t long, x double, y double")
    trajectory = fill_gaps(extract_segments(bins))
    trajectory.explain()
    assert capsys.readouterr().out.count("FlatMapGroups") == 1
    got = sorted((r.t0, r.t1, r.kind, r.x0, r.x1, r.filled) for r in trajectory.collect())
    assert got == [
        (0, 90_000, "flight", 0.0, 180.0, False),
        (90_000, HOUR, "pause", 190.0, 190.0, True),
        (HOUR, HOUR, "pause", 200.0, 200.0, False),
        (HOUR, 2 * HOUR, "flight", 200.0, 5000.0, True),
        (2 * HOUR, 2 * HOUR, "pause", 5000.0, 5000.0, False),
    ]


def test_diameter_of_several_days_at_once():
    day1, day2 = pd.Timestamp("2026-03-01").date(), pd.Timestamp("2026-03-02").date()
    pdf = pd.DataFrame({"pid": "p", "local_date": [day1, day2, day1, day2, day1], "x": [0.0, 7.0, 3.0, 7.0, 1.0], "y": [0.0, 1.0, 4.0, 1.0, 1.0]})
    assert _diameter(pdf).values.tolist() == [["p", day1, 5.0], ["p", day2, 0.0]]


def test_each_round_of_seeds_writes_only_its_picks(spark, monkeypatch):
    from sensekit.operators import mobility

    written = []

    def counted(df):
        written.append(df.count())
        return df

    monkeypatch.setattr(mobility, "cut_lineage", counted)
    points = spark.createDataFrame([("p", float(x), 0.0, 1, x) for x in (0, 1, 50, 90, 100)], "pid string, x double, y double, weight long, t0 long")
    seeds = spark.createDataFrame([("p", 0, 0.0, 0.0)], "pid string, center_id int, x double, y double")
    got = mobility._farthest_first(points, seeds, 4).orderBy("center_id").collect()
    assert [(r.center_id, r.x) for r in got] == [(0, 0.0), (1, 100.0), (2, 50.0), (3, 90.0)]
    assert written == [1, 1, 1, 0]
