"""Predictions from the nearest days of other participants, against a plain loop over all days."""

import math
import random

from sensekit.operators.neighbours import neighbour_predictions


def brute_force(rows, n_features, ks):
    out = {}
    for pid, segment, _, *x in rows:
        train = [r for r in rows if r[0] != pid]
        scale = []
        for i in range(n_features):
            known = [r[3 + i] for r in train if r[3 + i] is not None]
            scale.append((sum(known) / len(known), min(known), max(known)) if known else (0, 0, 0))

        def scaled(values):
            return [0 if hi == lo else ((mean if v is None else v) - lo) / (hi - lo) for v, (mean, lo, hi) in zip(values, scale)]

        near = sorted((math.dist(scaled(x), scaled(r[3:])), r[0], r[1], r[2]) for r in train)
        out[pid, segment] = [sum(r[3] for r in near[:k]) / k if len(near) >= k else None for k in ks]
    return out


def test_predictions_equal_brute_force(spark):
    pick = random.Random(9)
    rows = []
    for i in range(160):
        x = [pick.choice([None, 0, pick.randrange(40), pick.random() * 100]) for _ in range(4)]
        rows.append((pick.choice("aaabcdefg"), f"day{i:03d}", pick.randrange(2), *[None if v is None else float(v) for v in x], 1.0))
    rows += [("h", "day200", 1, None, None, None, None, 7.0), ("a", "day201", 0, *rows[0][3:]), ("b", "day202", 1, *rows[0][3:])]
    columns = [f"f{i}" for i in range(5)]
    frame = spark.createDataFrame(rows, f"pid string, local_segment string, target int, {', '.join(c + ' double' for c in columns)}")
    want = brute_force(rows, 5, (3, 5, 7))
    got = neighbour_predictions(frame, columns).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [r.probability_k3, r.probability_k5, r.probability_k7] == want[r.pid, r.local_segment]
        assert r.prediction_k3 == int(r.probability_k3 > 0.5)


def test_too_few_other_days(spark):
    frame = spark.createDataFrame([("a", "1", 1, 1.0), ("a", "2", 0, 2.0), ("b", "1", 1, 3.0), ("b", "2", 1, 3.0), ("b", "3", 0, None)], "pid string, local_segment string, target int, f double")
    got = {(r.pid, r.local_segment): (r.probability_k3, r.prediction_k3, r.probability_k5) for r in neighbour_predictions(frame, ["f"]).collect()}
    assert got["a", "1"] == (2 / 3, 1, None) and got["b", "1"] == (None, None, None) and len(got) == 5
    alone = neighbour_predictions(frame.where("pid = 'a'"), ["f"]).collect()
    assert sorted((r.target, r.probability_k3, r.prediction_k3) for r in alone) == [(0, None, None), (1, None, None)]
