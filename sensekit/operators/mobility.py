"""Flight and pause mobility: trajectories, significant locations and daily mobility features.

A participant's accurate fixes are projected to metres and averaged into
10-second bins. Consecutive bins form bursts (cut at UTC days, so a burst
is never longer than one day of bins). Within a burst, a greedy walk turns
the bins into flights and pauses: from an anchor bin a flight grows while
its chord and every step are at least ``r`` metres and no bin lies more
than ``w`` metres off the chord; bins that do not start a flight are
absorbed into the pause at the anchor. Runs of segments that stay within
``pause_m`` metres of their centroid for ``pause_s`` seconds, and adjacent
pauses in that radius, collapse into one pause. Gaps between bursts are
filled with a straight flight between the two ends (a pause when the ends
lie within ``pause_m``); stretches before the first and after the last
burst stay empty.

Significant locations come from weighted k-means on the pauses (weight:
whole multiples of ``min_pause_s``), growing k from 2 until two centres lie
closer than twice ``radius_m``, then stepping back one. Seeds are nested
farthest-first picks starting at the heaviest pause, so results do not
depend on a random state. Home is the location with the most pause time
whose midpoint falls between 21:00 and 06:00 local time. A participant with
a single pause has that pause as their one location and home.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import with_neighbours, with_row_numbers
from ..functions.time import daily_key, local_wallclock, wallclock_to_ms
from ..session import cut_lineage
from .kmeans import kmeans
from .segments import day_bounds

BIN_MS = 10_000
METRES_PER_DEGREE = 111_320.0
DAY_MS = 86_400_000

SEGMENT_SCHEMA = "pid string, kind string, t0 long, t1 long, x0 double, y0 double, x1 double, y1 double"


def project_fixes(fixes: DataFrame, max_accuracy: float = 100.0) -> tuple[DataFrame, DataFrame]:
    """Accurate fixes with ``x``, ``y`` in metres from the south-west corner of the participant's box.

    Returns (fixes, per-participant projection with ``lat_min``, ``lon_min``, ``kx``).
    """
    f = fixes.filter(
        F.col("double_latitude").isNotNull() & F.col("double_longitude").isNotNull()
        & (F.col("accuracy").isNull() | (F.col("accuracy") < max_accuracy))
    )
    box = f.groupBy("pid").agg(
        F.min("double_latitude").alias("lat_min"), F.max("double_latitude").alias("_lat_max"),
        F.min("double_longitude").alias("lon_min"), F.min("timestamp").alias("t_first"),
    ).withColumn("kx", METRES_PER_DEGREE * F.cos(F.radians((F.col("lat_min") + F.col("_lat_max")) / 2))).drop("_lat_max")
    p = f.join(box, "pid").select(
        "pid", "timestamp", "t_first",
        ((F.col("double_longitude") - F.col("lon_min")) * F.col("kx")).alias("x"),
        ((F.col("double_latitude") - F.col("lat_min")) * METRES_PER_DEGREE).alias("y"),
    )
    return p, box.drop("t_first")


def bin_positions(projected: DataFrame, bin_ms: int = BIN_MS) -> DataFrame:
    """Mean position per bin of ``bin_ms`` counted from the participant's first fix, with a ``burst`` id."""
    b = projected.withColumn("bin", F.floor((F.col("timestamp") - F.col("t_first")) / bin_ms)).groupBy("pid", "bin").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.first("t_first").alias("t_first")
    )
    b = b.withColumn("t", F.col("t_first") + F.col("bin") * bin_ms).withColumn("day", F.floor(F.col("t") / DAY_MS))
    # islands: within a UTC day, consecutive bins share bin - row_number
    w = Window.partitionBy("pid", "day").orderBy("bin")
    return b.withColumn("burst", F.col("bin") - F.row_number().over(w)).select("pid", "day", "burst", "bin", "t", "x", "y")


def _flights_and_pauses(t: np.ndarray, x: np.ndarray, y: np.ndarray, r: float, w: float) -> list[list]:
    """Greedy split of one burst into [kind, t0, t1, x0, y0, x1, y1] segments."""
    ts, xs, ys = t.tolist(), x.tolist(), y.tolist()
    n = len(ts)
    if n == 1:
        return [["pause", ts[0], ts[0], xs[0], ys[0], xs[0], ys[0]]]

    def straight(a: int, k: int, end: int) -> bool:
        # whether the bins k to end - 1 lie within w of the chord from a to end
        dx, dy = xs[end] - xs[a], ys[end] - ys[a]
        chord = math.hypot(dx, dy)
        if chord < r:
            return False
        off = np.abs((x[k:end] - xs[a]) * dy - (y[k:end] - ys[a]) * dx) / chord
        return bool(off.max() <= w)

    out, a, k, since = [], 0, 1, ts[0]
    while k < n:
        if math.hypot(xs[k] - xs[a], ys[k] - ys[a]) < r:
            k += 1  # absorbed into the pause at the anchor
            continue
        j = k
        while j + 1 < n and not math.hypot(xs[j + 1] - xs[j], ys[j + 1] - ys[j]) < r and straight(a, k, j + 1):
            j += 1
        start = ts[k - 1]
        if start > since:
            out.append(["pause", since, start, xs[a], ys[a], xs[a], ys[a]])
        out.append(["flight", start, ts[j], xs[a], ys[a], xs[j], ys[j]])
        a, k, since = j, j + 1, ts[j]
    if ts[n - 1] > since or not out:
        out.append(["pause", since, ts[n - 1], xs[a], ys[a], xs[a], ys[a]])
    return out


def _collapse_pauses(segs: list[list], pause_m: float, pause_s: float) -> list[list]:
    """Merge runs of segments within ``pause_m`` of their centroid lasting ``pause_s`` (or all pauses) into one pause."""
    if len(segs) == 1:
        return segs
    xs, ys = [v for s in segs for v in (s[3], s[5])], [v for s in segs for v in (s[4], s[6])]
    ax, ay = np.array(xs), np.array(ys)
    out, i = [], 0
    while i < len(segs):
        # the run's centroid and bounding box grow with it; only where the box reaches too far are the points looked at
        sx, sy = xs[2 * i] + xs[2 * i + 1], ys[2 * i] + ys[2 * i + 1]
        box = min(xs[2 * i:2 * i + 2]), max(xs[2 * i:2 * i + 2]), min(ys[2 * i:2 * i + 2]), max(ys[2 * i:2 * i + 2])
        cx, cy, j = sx / 2, sy / 2, i + 1
        while j < len(segs):
            (xa, xb), (ya, yb), n = xs[2 * j:2 * j + 2], ys[2 * j:2 * j + 2], 2 * (j - i + 1)
            sx, sy = sx + xa + xb, sy + ya + yb
            mx, my = sx / n, sy / n
            box = min(box[0], xa, xb), max(box[1], xa, xb), min(box[2], ya, yb), max(box[3], ya, yb)
            if math.hypot(max(mx - box[0], box[1] - mx), max(my - box[2], box[3] - my)) > pause_m:
                if np.hypot(ax[2 * i:2 * j + 2] - mx, ay[2 * i:2 * j + 2] - my).max() > pause_m:
                    break
            cx, cy, j = mx, my, j + 1
        run = segs[i:j]
        long_enough = (run[-1][2] - run[0][1]) >= pause_s * 1000
        if j - i > 1 and (long_enough or all(s[0] == "pause" for s in run)):
            out.append(["pause", run[0][1], run[-1][2], cx, cy, cx, cy])
            i = j
        else:
            out.append(segs[i])
            i += 1
    # flight ends snap to the pauses around them
    for m, s in enumerate(out):
        if s[0] != "flight":
            continue
        if m > 0 and out[m - 1][0] == "pause":
            s[3], s[4] = out[m - 1][5], out[m - 1][6]
        if m + 1 < len(out) and out[m + 1][0] == "pause":
            s[5], s[6] = out[m + 1][3], out[m + 1][4]
    return out


def extract_segments(bins: DataFrame, r: float = math.sqrt(10), w: float | None = None,
                     pause_m: float = 60.0, pause_s: float = 300.0, accuracy: DataFrame | None = None) -> DataFrame:
    """Flights and pauses of every burst (``SEGMENT_SCHEMA``); ``w`` defaults to 10 m + mean accuracy (or 10 m)."""
    width = bins
    if w is None:
        width = bins.join(accuracy, "pid", "left") if accuracy is not None else bins.withColumn("w", F.lit(None).cast("double"))
        width = width.withColumn("w", F.coalesce(F.col("w"), F.lit(0.0)) + 10.0)
    else:
        width = bins.withColumn("w", F.lit(float(w)))

    def per_week(bins: pa.Table) -> pa.Table:
        # one participant's seven UTC days: at most 604 800 000 / bin_ms bins, walked burst by burst
        t, x, y, day, burst = (bins[c].to_numpy() for c in ("t", "x", "y", "day", "burst"))
        order = np.argsort(t)
        t, x, y, day, burst = t[order], x[order], y[order], day[order], burst[order]
        first = np.flatnonzero(np.r_[True, (burst[1:] != burst[:-1]) | (day[1:] != day[:-1])])
        end = np.r_[first[1:], len(t)]
        # a burst of one bin is a pause as it stands; only longer ones are walked
        lone = first[end - first == 1]
        wide, segs = bins["w"][0].as_py(), []
        for a, b in zip(first.tolist(), end.tolist()):
            if b - a > 1:
                segs.extend(_collapse_pauses(_flights_and_pauses(t[a:b], x[a:b], y[a:b], r, wide), pause_m, pause_s))
        walked = list(zip(*segs)) or [()] * 7
        cols = [np.r_[one, np.array(more, one.dtype)] for one, more in zip((t[lone], t[lone], x[lone], y[lone], x[lone], y[lone]), walked[1:])]
        kinds = pa.array(["pause"] * len(lone) + list(walked[0]), pa.string())
        pids = pa.array([bins["pid"][0].as_py()] * len(kinds), pa.string())
        return pa.table([pids, kinds, *cols], ["pid", "kind", "t0", "t1", "x0", "y0", "x1", "y1"])

    return width.select("pid", "day", "burst", "t", "x", "y", "w").groupBy("pid", F.floor(F.col("day") / 7)).applyInArrow(per_week, SEGMENT_SCHEMA)


def fill_gaps(segments: DataFrame, pause_m: float = 60.0) -> DataFrame:
    """Segments plus a straight flight (or pause, for close ends) over every gap between two segments; ``filled`` marks them."""
    n = with_neighbours(segments, ["pid"], ["t0", "t1"], ["t1", "x1", "y1"], bucket=F.floor(F.col("t0") / DAY_MS))
    close = F.hypot(F.col("x0") - F.col("prev.x1"), F.col("y0") - F.col("prev.y1")) <= pause_m
    mid_x, mid_y = (F.col("prev.x1") + F.col("x0")) / 2, (F.col("prev.y1") + F.col("y0")) / 2
    gap = {
        "kind": F.when(close, "pause").otherwise("flight"), "t0": F.col("prev.t1"), "t1": F.col("t0"),
        "x0": F.when(close, mid_x).otherwise(F.col("prev.x1")), "y0": F.when(close, mid_y).otherwise(F.col("prev.y1")),
        "x1": F.when(close, mid_x).otherwise(F.col("x0")), "y1": F.when(close, mid_y).otherwise(F.col("y0")),
        "filled": F.lit(True),
    }
    own = F.struct(*[F.col(c) for c in gap if c != "filled"], F.lit(False).alias("filled"))
    # each segment brings the gap before it, so the segments are worked out once
    before = F.when(F.col("prev.t1") < F.col("t0"), F.array(own, F.struct(*[v.alias(c) for c, v in gap.items()])))
    return n.select("pid", F.inline(F.coalesce(before, F.array(own))))


def with_coordinates(segments: DataFrame, projection: DataFrame) -> DataFrame:
    """Add start and end latitude and longitude, and ``seq`` numbering segments per participant in time."""
    s = segments.join(projection, "pid")
    s = s.select(
        *segments.columns,
        (F.col("lat_min") + F.col("y0") / METRES_PER_DEGREE).alias("latitude0"),
        (F.col("lon_min") + F.col("x0") / F.col("kx")).alias("longitude0"),
        (F.col("lat_min") + F.col("y1") / METRES_PER_DEGREE).alias("latitude1"),
        (F.col("lon_min") + F.col("x1") / F.col("kx")).alias("longitude1"),
    )
    return with_row_numbers(s, ["pid"], ["t0", "t1"], bucket=F.floor(F.col("t0") / DAY_MS), name="seq", start=1)


# ---------------------------------------------------------- significant locations

def _farthest_first(points: DataFrame, seeds: DataFrame, upto: int) -> DataFrame:
    """Extend nested seeds (pid, center_id, x, y) per participant to ``upto`` picks by farthest-first traversal."""
    for _ in range(upto):
        # a few seeds per participant go to the points, which stay where they are
        packed = seeds.groupBy("pid").agg(F.count("*").alias("_m"), F.collect_list(F.struct("x", "y")).alias("_seeds"))
        apart = F.array_min(F.transform("_seeds", lambda c: F.hypot(F.col("x") - c["x"], F.col("y") - c["y"])))
        d = points.join(packed.filter(F.col("_m") < upto), "pid").withColumn("_d", apart).filter(F.col("_d") > 0)
        pick = d.groupBy("pid").agg(
            F.max("_m").alias("center_id"), F.max_by(F.struct("x", "y"), F.struct("_d", "weight", -F.col("t0"))).alias("_p")
        )
        pick = cut_lineage(pick.select("pid", "center_id", "_p.x", "_p.y"))
        if pick.isEmpty():
            break
        seeds = seeds.unionByName(pick)
    return seeds


def significant_locations(trajectory: DataFrame, zones: DataFrame, radius_m: float = 200.0,
                          min_pause_s: float = 600.0, batch: int = 4) -> DataFrame:
    """Significant locations per participant: ``place`` (1.. by time present), centre, ``timepresent`` (s), ``home``.

    ``trajectory`` holds pauses (``kind``, ``t0``, ``t1``, ``x0``, ``y0``);
    ``zones`` holds ``pid`` and ``tz``, the zone used for the night hours.
    """
    pauses = trajectory.filter(F.col("kind") == "pause").select(
        "pid", "t0", "t1", F.col("x0").alias("x"), F.col("y0").alias("y"), ((F.col("t1") - F.col("t0")) / 1000.0).alias("secs")
    )
    # whole units of min_pause_s; where no pause is that long, seconds
    has_long = pauses.groupBy("pid").agg((F.max("secs") >= min_pause_s).alias("_long"))
    weight = F.when(F.col("_long"), F.floor(F.col("secs") / min_pause_s)).otherwise(F.greatest(F.ceil("secs"), F.lit(1)))
    points = pauses.join(has_long, "pid").withColumn("weight", weight).filter(F.col("weight") > 0)
    points = points.groupBy("pid", "x", "y").agg(F.sum("weight").alias("weight"), F.min("t0").alias("t0"))
    points = cut_lineage(points)
    n_all = points.groupBy("pid").agg(F.count("*").alias("n_pos"))
    n_pos = n_all.filter(F.col("n_pos") >= 2)
    weighted = points.join(n_pos, "pid")
    first = weighted.groupBy("pid").agg(F.max_by(F.struct("x", "y"), F.struct("weight", -F.col("t0"))).alias("_p"))
    seeds = cut_lineage(first.select("pid", F.lit(0).alias("center_id"), "_p.x", "_p.y"))
    chosen = None
    active = n_pos.select("pid", "n_pos")
    k_lo = 2
    results = None
    while not active.isEmpty():
        k_hi = k_lo + batch - 1
        seeds = _farthest_first(weighted.join(active.select("pid"), "pid"), seeds, k_hi)
        ks = active.select("pid", "n_pos", F.explode(F.sequence(F.lit(k_lo), F.lit(k_hi))).alias("k")).filter(
            F.col("k") <= F.col("n_pos")
        )
        start = seeds.join(ks, "pid").filter(F.col("center_id") < F.col("k")).select("pid", "k", "center_id", "x", "y")
        pts = weighted.join(ks.select("pid", "k"), "pid").select("pid", "k", "x", "y", "weight")
        _, centres = kmeans(pts, start, ["pid", "k"], ["x", "y"], weight="weight")
        centres = cut_lineage(centres)
        results = centres if results is None else cut_lineage(results.unionByName(centres))
        a = centres.alias("a")
        b = centres.select("pid", "k", F.col("center_id").alias("_c2"), F.col("x").alias("_x2"), F.col("y").alias("_y2"))
        gap = a.join(b, ["pid", "k"]).filter(F.col("center_id") < F.col("_c2")).groupBy("pid", "k").agg(
            F.min(F.hypot(F.col("x") - F.col("_x2"), F.col("y") - F.col("_y2"))).alias("_gap")
        )
        stop = gap.join(active, "pid").filter((F.col("_gap") < 2 * radius_m) | (F.col("k") == F.col("n_pos")))
        stop = stop.groupBy("pid").agg(F.min("k").alias("_k")).select(
            "pid", F.when(F.col("_k") > 2, F.col("_k") - 1).otherwise(F.col("_k")).alias("k")
        )
        chosen = stop if chosen is None else chosen.unionByName(stop)
        chosen = cut_lineage(chosen)
        active = cut_lineage(active.join(stop, "pid", "left_anti"))
        k_lo = k_hi + 1
    # a participant with one position to place has that as the one place (and home)
    lone = points.join(n_all.filter(F.col("n_pos") == 1).select("pid"), "pid").select(
        "pid", F.lit(0).alias("center_id"), F.col("x").alias("cx"), F.col("y").alias("cy")
    )
    if chosen is None:
        centres = lone
    else:
        centres = results.join(chosen, ["pid", "k"]).select("pid", "center_id", F.col("x").alias("cx"), F.col("y").alias("cy"))
        centres = centres.unionByName(lone)
    mid_ms = ((F.col("t0") + F.col("t1")) / 2).cast("long")
    hour = F.hour(local_wallclock(mid_ms, F.col("tz")))
    near = pauses.filter(F.col("secs") > 0).join(zones.select("pid", "tz"), "pid", "left").join(centres, "pid").filter(
        F.hypot(F.col("x") - F.col("cx"), F.col("y") - F.col("cy")) < radius_m
    )
    night = (hour >= 21) | (hour < 6)
    tally = near.groupBy("pid", "center_id").agg(
        F.sum("secs").alias("timepresent"), F.sum(F.when(night, F.col("secs")).otherwise(0.0)).alias("_night")
    )
    placed = centres.join(tally, ["pid", "center_id"], "left").fillna(0.0, ["timepresent", "_night"])
    home = placed.groupBy("pid").agg(F.min_by("center_id", F.struct(-F.col("_night"), F.col("center_id"))).alias("_home"))
    placed = placed.join(home, "pid").filter((F.col("timepresent") > 0) | (F.col("center_id") == F.col("_home")))
    w = Window.partitionBy("pid").orderBy(F.desc("timepresent"), "center_id")
    return placed.select(
        "pid", F.row_number().over(w).alias("place"), F.col("cx").alias("x"), F.col("cy").alias("y"),
        "timepresent", (F.col("center_id") == F.col("_home")).alias("home"),
    )


# ---------------------------------------------------------------- daily features

def _turn(o, a, b) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _diameter(pdf: pd.DataFrame) -> pd.DataFrame:
    """Largest distance between two points of each participant and day, over their convex hull."""

    def half(seq):
        h = []
        for p in seq:
            while len(h) >= 2 and _turn(h[-2], h[-1], p) <= 0:
                h.pop()
            h.append(p)
        return h[:-1]

    out = []
    for (pid, date), day in pdf.groupby(["pid", "local_date"], sort=False, dropna=False):
        pts = sorted(set(zip(day["x"].tolist(), day["y"].tolist())))
        if len(pts) > 2:
            pts = half(pts) + half(pts[::-1])
        x, y = np.array(pts).T
        out.append((pid, date, float(np.hypot(x[:, None] - x, y[:, None] - y).max())))
    return pd.DataFrame(out, columns=["pid", "local_date", "maxdiam"])


def daily_mobility(trajectory: DataFrame, places: DataFrame, zones: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Per participant and local day (in ``zones.tz``): home time, distance, gyration, diameter, flights,
    pause probability, significant places and missing minutes, keyed by the daily segment.

    Every participant with a trajectory gets rows. Without a pause there is no home: its columns are null."""
    tz = F.col("tz")
    s = trajectory.join(zones.select("pid", "tz"), "pid")
    s = s.withColumn("_d0", F.to_date(local_wallclock(F.col("t0"), tz))).withColumn(
        "_d1", F.to_date(local_wallclock(F.col("t1") - 1, tz))
    )
    # pauses are cut at local midnight; a flight belongs to the day it starts
    is_pause = F.col("kind") == "pause"
    s = s.withColumn(
        "local_date", F.explode(F.when(is_pause & (F.col("_d1") > F.col("_d0")), F.sequence("_d0", "_d1")).otherwise(F.array("_d0")))
    )
    start_ms, end_ms = day_bounds(F.col("local_date"), tz)
    s = s.withColumn("_a", F.when(is_pause, F.greatest("t0", start_ms)).otherwise(F.col("t0"))).withColumn(
        "_b", F.when(is_pause, F.least(F.col("t1"), end_ms + 1)).otherwise(F.col("t1"))
    ).withColumn("secs", F.greatest(F.col("_b") - F.col("_a"), F.lit(0)) / 1000.0)
    home = places.filter("home").select("pid", F.col("x").alias("hx"), F.col("y").alias("hy"))
    s = s.join(home, "pid", "left").withColumn("_hd", F.hypot(F.col("x0") - F.col("hx"), F.col("y0") - F.col("hy")))
    s = cut_lineage(s)
    pz = s.filter(is_pause)
    fl = s.filter(~is_pause)
    flen = F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    keys = ["pid", "local_date"]
    pause_f = pz.groupBy(*keys).agg(
        F.sum("secs").alias("_pt"),
        (F.sum(F.when(F.col("_hd") <= radius_m, F.col("secs")).otherwise(0.0)) / 60.0).alias("hometime"),
        F.sum(F.col("secs") * F.col("x0")).alias("_sx"), F.sum(F.col("secs") * F.col("y0")).alias("_sy"),
        F.sum(F.col("secs") * (F.col("x0") ** 2 + F.col("y0") ** 2)).alias("_sxx"),
        F.sum(F.when(~F.col("filled"), F.col("secs")).otherwise(0.0)).alias("_pobs"),
    )
    flight_f = fl.groupBy(*keys).agg(
        F.sum("secs").alias("_ft"), F.sum(flen).alias("disttravelled"),
        F.avg(flen).alias("avgflightlen"), F.stddev_samp(flen).alias("stdflightlen"),
        F.avg("secs").alias("avgflightdur"), F.stddev_samp("secs").alias("stdflightdur"),
        F.sum(F.when(~F.col("filled"), F.col("secs")).otherwise(0.0)).alias("_fobs"),
    )
    spread = s.groupBy(*keys).agg(F.max("_hd").alias("maxhomedist"))
    # a participant's month at a time: a call for every day would cost more than its work
    points = s.select("pid", "local_date", F.col("x0").alias("x"), F.col("y0").alias("y"))
    diam = points.groupBy("pid", F.trunc("local_date", "month")).applyInPandas(_diameter, "pid string, local_date date, maxdiam double")
    at = pz.join(places.select("pid", "place", F.col("x").alias("px"), F.col("y").alias("py")), "pid").filter(
        F.hypot(F.col("x0") - F.col("px"), F.col("y0") - F.col("py")) < radius_m
    ).groupBy(*keys, "place").agg(F.sum("secs").alias("_t"))
    sig = at.groupBy(*keys).agg(
        F.count_distinct("place").alias("siglocsvisited"),
        (F.ln(F.sum("_t")) - F.sum(F.col("_t") * F.ln("_t")) / F.sum("_t")).alias("siglocentropy"),
    )
    d = pause_f.join(flight_f, keys, "full").join(spread, keys, "left").join(diam, keys, "left").join(sig, keys, "left")
    pt, ft = F.coalesce("_pt", F.lit(0.0)), F.coalesce("_ft", F.lit(0.0))
    used = (F.coalesce("_pobs", F.lit(0.0)) + F.coalesce("_fobs", F.lit(0.0))) / 60.0
    rog2 = F.try_divide(F.col("_sxx"), F.col("_pt")) - (F.try_divide(F.col("_sx"), F.col("_pt")) ** 2 + F.try_divide(F.col("_sy"), F.col("_pt")) ** 2)
    zero = F.lit(0.0)
    return d.select(
        "pid", daily_key(F.col("local_date")).alias("local_segment"), "local_date",
        F.when(F.col("maxhomedist").isNotNull(), F.coalesce("hometime", zero)).alias("hometime"),
        F.coalesce("disttravelled", zero).alias("disttravelled"),
        F.coalesce(F.sqrt(F.greatest(rog2, zero)), zero).alias("rog"),
        F.coalesce("maxdiam", zero).alias("maxdiam"),
        "maxhomedist",
        F.coalesce("siglocsvisited", F.lit(0)).alias("siglocsvisited"),
        F.coalesce("avgflightlen", zero).alias("avgflightlen"),
        F.coalesce("stdflightlen", zero).alias("stdflightlen"),
        F.coalesce("avgflightdur", zero).alias("avgflightdur"),
        F.coalesce("stdflightdur", zero).alias("stdflightdur"),
        F.coalesce(F.try_divide(pt, pt + ft), zero).alias("probpause"),
        F.coalesce("siglocentropy", zero).alias("siglocentropy"),
        F.greatest(F.lit(1440.0) - used, zero).alias("minsmissing"),
        used.alias("minutes_data_used"),
    )


# ----------------------------------------------------------------- routine index

def _agreeing_days(points: DataFrame, keys: list[str], radius_m: float) -> DataFrame:
    """Per row of ``points`` with a position x, y: rows of other days of its ``keys`` whose tx, ty lies within ``radius_m``.

    Cells of side radius/sqrt(2): what lies in one cell is within the
    radius and is counted by aggregation; only points of the 5 x 5 block of
    cells around are tested in pairs.
    """
    side = radius_m / math.sqrt(2)

    def cell(c: str):
        return F.floor(F.col(c) / side)

    targets = points.select(*keys, F.col("local_date").alias("_day"), "tx", "ty", cell("tx").alias("cx"), cell("ty").alias("cy"))
    p = points.filter(F.col("x").isNotNull()).withColumn("cx", cell("x")).withColumn("cy", cell("y"))
    together = targets.groupBy(*keys, "cx", "cy").agg(F.count("*").alias("_together"))
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in range(-2, 3) for dy in range(-2, 3)
                     if (dx, dy) != (0, 0)])
    around = p.select(*keys, "local_date", "x", "y", "cx", "cy").withColumn("_o", F.explode(offs)).select(
        *keys, "local_date", "x", "y", (F.col("cx") + F.col("_o.dx")).alias("cx"), (F.col("cy") + F.col("_o.dy")).alias("cy"),
    )
    near = around.join(targets, [*keys, "cx", "cy"]).filter(
        (F.col("_day") != F.col("local_date")) & (F.hypot(F.col("x") - F.col("tx"), F.col("y") - F.col("ty")) <= radius_m)
    ).groupBy(*keys, "local_date").agg(F.count("*").alias("_near"))
    own = ((F.col("cx") == cell("tx")) & (F.col("cy") == cell("ty"))).cast("int")
    return p.join(together, [*keys, "cx", "cy"], "left").join(near, [*keys, "local_date"], "left").select(
        *keys, "local_date", (F.coalesce("_together", F.lit(0)) - own + F.coalesce("_near", F.lit(0))).alias("within")
    )


def routine_index(trajectory: DataFrame, zones: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """``circdnrtn`` and ``wkenddayrtn`` per participant and local day.

    Each day is checked at the 24 local half hours (00:30 ... 23:30), where its
    position is that of the segment covering the instant (a flight is
    interpolated). Another day agrees when it was within ``radius_m`` of that
    position: where its pause or flight began that did so nearest to the checkpoint,
    less than 30 minutes away (the earlier of two), or else at its own position. ``circdnrtn`` is the mean share of
    agreeing checkpoints over all other days of the participant;
    ``wkenddayrtn`` the same over other days of the same kind (Saturday and
    Sunday, or weekdays).
    """
    tz = F.col("tz")
    s = trajectory.join(zones.select("pid", "tz"), "pid")
    first = F.date_trunc("HOUR", local_wallclock(F.col("t0"), tz))
    last = local_wallclock(F.col("t1"), tz)
    marks = F.sequence(F.timestamp_add("MINUTE", F.lit(-30), first), last, F.expr("INTERVAL 1 HOUR"))
    c = s.withColumn("_wc", F.explode(marks))
    c = c.withColumn("_ms", wallclock_to_ms(F.col("_wc"), tz)).filter((F.col("_ms") >= F.col("t0")) & (F.col("_ms") < F.col("t1")))
    frac = F.when(F.col("t1") > F.col("t0"), (F.col("_ms") - F.col("t0")) / (F.col("t1") - F.col("t0"))).otherwise(0.0)
    c = c.select(
        "pid", "_ms", F.to_date("_wc").alias("local_date"), F.hour("_wc").alias("hour"),
        (F.col("x0") + frac * (F.col("x1") - F.col("x0"))).alias("x"),
        (F.col("y0") + frac * (F.col("y1") - F.col("y0"))).alias("y"),
    )
    # a repeated local hour (clocks set back) keeps its earlier instant
    c = c.groupBy("pid", "local_date", "hour").agg(F.min_by(F.struct("x", "y"), "_ms").alias("_p")).select(
        "pid", "local_date", "hour", "_p.x", "_p.y"
    )
    # less than 30 minutes from a half hour means within its clock hour, but for the full hour itself
    began = s.withColumn("_wc", local_wallclock(F.col("t0"), tz, False))
    away = F.abs((F.minute("_wc") * 60 + F.second("_wc") - 1800) * 1000 + F.pmod("t0", F.lit(1000)))
    began = began.filter(away < 1_800_000).groupBy("pid", F.to_date("_wc").alias("local_date"), F.hour("_wc").alias("hour")).agg(
        F.min_by(F.struct("x0", "y0"), F.struct(away, "t0")).alias("_b")
    )
    c = c.join(began, ["pid", "local_date", "hour"], "full").select(
        "pid", "local_date", "hour", "x", "y", F.coalesce("_b.x0", "x").alias("tx"), F.coalesce("_b.y0", "y").alias("ty")
    )
    c = c.withColumn("weekend", F.dayofweek("local_date").isin(1, 7))
    c = cut_lineage(c)
    days = c.groupBy("pid").agg(F.count_distinct("local_date").alias("_n"))
    kind_days = c.groupBy("pid", "weekend").agg(F.count_distinct("local_date").alias("_nk"))
    all_days = _agreeing_days(c, ["pid", "hour"], radius_m).groupBy("pid", "local_date").agg(F.sum("within").alias("_a"))
    same_kind = _agreeing_days(c, ["pid", "hour", "weekend"], radius_m).groupBy("pid", "weekend", "local_date").agg(
        F.sum("within").alias("_k")
    )
    out = same_kind.join(all_days, ["pid", "local_date"]).join(days, "pid").join(kind_days, ["pid", "weekend"])
    return out.select(
        "pid", "local_date",
        F.coalesce(F.try_divide(F.col("_a"), 24.0 * (F.col("_n") - 1)), F.lit(0.0)).alias("circdnrtn"),
        F.coalesce(F.try_divide(F.col("_k"), 24.0 * (F.col("_nk") - 1)), F.lit(0.0)).alias("wkenddayrtn"),
    )


# ------------------------------------------------------------------ segment roll-up

_SUMMED = ("hometime", "disttravelled", "siglocsvisited", "minutes_data_used")
_MAXED = ("maxdiam", "maxhomedist")


def mobility_by_segment(daily: DataFrame, instances: DataFrame) -> DataFrame:
    """Daily mobility features rolled up to whole-day segment instances.

    ``instances`` holds ``pid``, ``local_segment`` and the local dates
    ``start_date`` and ``end_date`` it spans. Home time, distance, places
    visited and minutes of data are summed, the diameter and largest distance from
    home take the maximum, the other features the mean. Instances are
    expanded to their dates and joined on (pid, date), so no range join.
    """
    days = instances.select("pid", "local_segment", F.explode(F.sequence("start_date", "end_date")).alias("local_date"))
    feats = [c for c in daily.columns if c not in ("pid", "local_segment", "local_date")]
    j = daily.drop("local_segment").join(days, ["pid", "local_date"])
    aggs = [
        (F.sum(c) if c in _SUMMED else F.max(c) if c in _MAXED else F.avg(c)).alias(c) for c in feats
    ]
    return j.groupBy("pid", "local_segment").agg(*aggs)
