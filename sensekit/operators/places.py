"""Significant places: density clusters of stationary fixes, home, and place features.

Clustering is DBSCAN on distinct stationary points weighted by their row
count, with Euclidean distance in degrees (``eps`` metres / 111 120). Points
are put in grid cells of side eps/sqrt(2), so all points of a cell are
neighbours of each other:

* a point is core when the rows within eps reach ``min_samples``; a cell with
  that many rows makes all its points core without any pair test, and only
  points of sparser cells are tested against nearby cells' points;
* core points of one cell are connected; two cells are connected when a
  pair of their core points is within eps, which is found by cutting both cells
  further, not by comparing all points; components are found by
  distributed rounds over the cells of all participants;
* a border point joins the cluster of its nearest core point (then the
  smallest coordinates); other points are noise (-1).

Clusters are labelled 1..n by row count (ties: smallest coordinates).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.graph import connected_components
from ..functions.sequence import with_neighbours
from ..session import cut_lineage
from .locations import haversine_m

METRES_PER_DEGREE = 111_120.0
_OFFSETS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if (dx, dy) != (0, 0)]


def _cells(points: DataFrame, side: float) -> DataFrame:
    return points.withColumn("cx", F.floor(F.col("lat") / side)).withColumn("cy", F.floor(F.col("lon") / side))


def _nearby_pairs(a: DataFrame, b: DataFrame, keys: list[str], eps: float) -> DataFrame:
    """Pairs (a point, b point) in the same scope within eps, from different cells of the 5x5 block around a.

    Points of one cell are neighbours anyway and are never paired.
    """
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    ax = a.select(*[F.col(c).alias("a_" + c) for c in a.columns]).withColumn("_o", F.explode(offs))
    ax = ax.withColumn("_bx", F.col("a_cx") + F.col("_o.dx")).withColumn("_by", F.col("a_cy") + F.col("_o.dy"))
    bx = b.select(*[F.col(c).alias("b_" + c) for c in b.columns])
    cond = (F.col("_bx") == F.col("b_cx")) & (F.col("_by") == F.col("b_cy"))
    for k in keys:
        cond = cond & (F.col("a_" + k) == F.col("b_" + k))
    j = ax.join(bx, cond).withColumn(
        "dist", F.sqrt((F.col("a_lat") - F.col("b_lat")) ** 2 + (F.col("a_lon") - F.col("b_lon")) ** 2)
    )
    return j.filter(F.col("dist") <= eps)


def linked_cells(core: DataFrame, keys: list[str], eps: float, side: float) -> DataFrame:
    """Pairs of cells (a, b), as structs, that hold two core points within ``eps`` of each other.

    Exact without comparing all points: a pair of cells is judged by the boxes around its points. If the boxes lie too far
    apart, it is out; if they lie within eps all over, or two of their points do, it is linked; else both cells are cut in
    four and the parts are judged in the same way. Only parts that are still undecided go on.
    """
    whole = [*keys, "cx", "cy"]
    points = core.select(*whole, "lat", "lon", (F.col("lat") / side).alias("_x"), (F.col("lon") / side).alias("_y"))

    def boxes(level: int, name: str) -> DataFrame:
        """The occupied parts of all cells, with the box around their points and one of the points."""
        part = F.struct(F.floor(F.col("_x") * 2**level).alias("x"), F.floor(F.col("_y") * 2**level).alias("y"))
        box = points.groupBy(F.struct(*whole).alias(name), part.alias(f"{name}_part")).agg(
            F.min("lat").alias("s"), F.max("lat").alias("n"), F.min("lon").alias("w"), F.max("lon").alias("e"), F.min(F.struct("lat", "lon")).alias("p")
        )
        return box.select(name, f"{name}_part", F.struct("s", "n", "w", "e", "p").alias(f"{name}_box"))

    def judge(pairs: DataFrame) -> DataFrame:
        a, b = F.col("a_box"), F.col("b_box")

        def distance(lat, lon):
            return F.sqrt(lat**2 + lon**2)

        gap = distance(F.greatest(a.s - b.n, b.s - a.n, F.lit(0.0)), F.greatest(a.w - b.e, b.w - a.e, F.lit(0.0)))
        reach = distance(F.greatest(a.n - b.s, b.n - a.s), F.greatest(a.e - b.w, b.e - a.w))
        near = (reach <= eps) | (distance(a.p.lat - b.p.lat, a.p.lon - b.p.lon) <= eps)
        judged = pairs.where(gap <= eps).select("a", "b", "a_part", "b_part", near.alias("near"))
        return cut_lineage(judged.withColumn("near", F.max("near").over(Window.partitionBy("a", "b"))))

    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS if (dx, dy) > (0, 0)])
    around = boxes(0, "a").withColumn("_o", F.explode(offsets))
    b = F.struct(*[F.col(f"a.{k}").alias(k) for k in keys], (F.col("a.cx") + F.col("_o.dx")).alias("cx"), (F.col("a.cy") + F.col("_o.dy")).alias("cy"))
    judged = judge(around.withColumn("b", b).drop("_o").join(boxes(0, "b"), "b"))
    linked, level = judged.where("near").select("a", "b").distinct(), 0
    while not (undecided := judged.where("not near")).isEmpty():
        level += 1
        for name in "ab":
            parent = F.struct(F.floor(F.col(f"{name}_part.x") / 2).alias("x"), F.floor(F.col(f"{name}_part.y") / 2).alias("y"))
            parts = boxes(level, name).withColumn("_parent", parent)
            undecided = undecided.withColumnRenamed(f"{name}_part", "_parent").join(parts, [name, "_parent"]).drop("_parent")
        judged = judge(undecided)
        linked = linked.unionByName(judged.where("near").select("a", "b").distinct())
    return linked


def cluster_places(
    stationary: DataFrame,
    eps_m: float = 100.0,
    min_samples: int = 3,
    keys: tuple[str, ...] = ("pid",),
    weighted: bool = True,
) -> DataFrame:
    """Label each stationary row with ``cluster`` (1..n by size, -1 noise) within ``keys``.

    ``stationary`` holds ``double_latitude``, ``double_longitude`` and the keys.
    ``weighted=False`` counts each distinct point once (the unweighted variant).
    """
    keys = list(keys)
    eps = eps_m / METRES_PER_DEGREE
    side = eps / math.sqrt(2)
    pts = stationary.groupBy(*keys, F.col("double_latitude").alias("lat"), F.col("double_longitude").alias("lon")).agg(
        F.count("*").alias("rows")
    )
    pts = pts.withColumn("w", F.col("rows") if weighted else F.lit(1))
    pts = _cells(pts, side)
    cell_w = pts.groupBy(*keys, "cx", "cy").agg(F.sum("w").alias("cell_w"))
    pts = pts.join(cell_w, [*keys, "cx", "cy"])
    dense = F.col("cell_w") >= min_samples
    # points of sparse cells: add the weight of other cells' points within eps
    sparse = pts.filter(~dense)
    extra = _nearby_pairs(sparse.select(*keys, "lat", "lon", "cx", "cy"), pts.select(*keys, "lat", "lon", "cx", "cy", "w"), keys, eps)
    extra = extra.groupBy(
        *[F.col("a_" + k).alias(k) for k in keys], F.col("a_lat").alias("lat"), F.col("a_lon").alias("lon")
    ).agg(F.sum("b_w").alias("_extra"))
    pts = pts.join(extra, [*keys, "lat", "lon"], "left").withColumn(
        "core", F.col("cell_w") + F.coalesce("_extra", F.lit(0)) >= min_samples
    )
    # distinct points with their core flag feed four joins below; written once
    pts = cut_lineage(pts.select(*keys, "lat", "lon", "rows", "cx", "cy", "core"))
    core = pts.filter("core").select(*keys, "lat", "lon", "cx", "cy")
    cell = F.struct(*keys, "cx", "cy")
    links = linked_cells(core, keys, eps, side)
    alone = core.select(cell.alias("a"), cell.alias("b")).distinct()
    comp = connected_components(alone.unionByName(links)).select("node.*", F.struct("component.cx", "component.cy").alias("comp"))
    core_lab = core.join(comp, [*keys, "cx", "cy"])
    # border points: nearest core point within eps (then smallest coordinates)
    border = pts.filter(~F.col("core")).select(*keys, "lat", "lon", "cx", "cy")
    near = _nearby_pairs(border, core_lab.select(*keys, "lat", "lon", "cx", "cy", "comp"), keys, eps)
    near = near.groupBy(*[F.col("a_" + k).alias(k) for k in keys], F.col("a_lat").alias("lat"), F.col("a_lon").alias("lon")).agg(
        F.min_by("b_comp", F.struct("dist", "b_lat", "b_lon")).alias("comp")
    )
    labelled = core_lab.select(*keys, "lat", "lon", "comp").unionByName(near)
    sizes = pts.join(labelled, [*keys, "lat", "lon"]).groupBy(*keys, "comp").agg(
        F.sum("rows").alias("_rows"), F.min(F.struct("lat", "lon")).alias("_min")
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("_rows"), "_min")
    sizes = sizes.withColumn("cluster", F.row_number().over(w))
    point_label = labelled.join(sizes.select(*keys, "comp", "cluster"), [*keys, "comp"]).select(*keys, "lat", "lon", "cluster")
    out = stationary.join(
        point_label.withColumnRenamed("lat", "double_latitude").withColumnRenamed("lon", "double_longitude"),
        [*keys, "double_latitude", "double_longitude"],
        "left",
    )
    return out.withColumn("cluster", F.coalesce("cluster", F.lit(-1)))


def infer_home(clustered: DataFrame, night_end_hour: int = 6) -> DataFrame:
    """Home per participant: mean position of the biggest cluster among rows before ``night_end_hour``;
    adds ``distance_from_home`` (metres). Participants without night rows in a cluster keep their rows, with null home columns."""
    night = clustered.filter((F.col("local_hour") < night_end_hour) & (F.col("cluster") > 0))
    sizes = night.groupBy("pid", "cluster").agg(F.count("*").alias("_n"))
    top = sizes.groupBy("pid").agg(F.min_by("cluster", F.struct(-F.col("_n"), F.col("cluster"))).alias("_home_cluster"))
    home = night.join(top, "pid").filter(F.col("cluster") == F.col("_home_cluster")).groupBy("pid").agg(
        F.avg("double_latitude").alias("home_latitude"), F.avg("double_longitude").alias("home_longitude")
    )
    out = clustered.join(home, "pid", "left")
    distance = haversine_m("double_latitude", "double_longitude", "home_latitude", "home_longitude")
    return out.withColumn("distance_from_home", F.when(F.col("home_latitude").isNotNull(), distance))


def infer_home_changes(clustered: DataFrame, min_days: int = 3) -> DataFrame:
    """Nightly home candidates and stable homes.

    Candidate per night: the most common cluster between 03:30 and 04:30,
    else the last cluster before, else the first after. Runs of the same
    candidate shorter than ``min_days`` nights are discarded and the gaps
    filled forward, then backward. ``home_label`` numbers homes in order of appearance.
    """
    d = clustered.filter(F.col("cluster") > 0).withColumn("_night", F.to_date(F.timestamp_add("HOUR", F.lit(-12), "local_date_time")))
    t = F.hour("local_date_time") * 60 + F.minute("local_date_time")
    on_day = F.date_add("_night", 1) == F.col("local_date")
    window_rows = d.filter(on_day & (t >= 210) & (t <= 270))
    mode = window_rows.groupBy("pid", "_night").agg(F.mode("cluster", True).alias("_mode"))
    before = d.filter(on_day & (t < 210)).groupBy("pid", "_night").agg(F.max_by("cluster", "timestamp").alias("_before"))
    after = d.filter(on_day & (t > 270)).groupBy("pid", "_night").agg(F.min_by("cluster", "timestamp").alias("_after"))
    nights = d.select("pid", "_night").distinct()
    c = nights.join(mode, ["pid", "_night"], "left").join(before, ["pid", "_night"], "left").join(after, ["pid", "_night"], "left")
    c = c.withColumn("candidate", F.coalesce("_mode", "_before", "_after")).filter(F.col("candidate").isNotNull())
    w = Window.partitionBy("pid").orderBy("_night")
    c = c.withColumn("_chg", F.coalesce((F.lag("candidate").over(w) != F.col("candidate")).cast("int"), F.lit(1)))
    c = c.withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    c = c.withColumn("_len", F.count("*").over(Window.partitionBy("pid", "_run")))
    c = c.withColumn("_stable", F.when(F.col("_len") >= min_days, F.col("candidate")))
    c = c.withColumn("home_cluster", F.coalesce(
        F.last("_stable", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.first("_stable", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)),
    ))
    firsts = c.filter(F.col("home_cluster").isNotNull()).groupBy("pid", "home_cluster").agg(F.min("_night").alias("_seen"))
    firsts = firsts.withColumn("home_label", F.row_number().over(Window.partitionBy("pid").orderBy("_seen")))
    return c.join(firsts.select("pid", "home_cluster", "home_label"), ["pid", "home_cluster"], "left").select(
        "pid", F.col("_night").alias("night"), "candidate", "home_cluster", "home_label"
    )


def place_features(rows: DataFrame, home_radius_m: float = 200.0) -> DataFrame:
    """Daily place features from clustered, timed rows (``seconds_to_next`` as the time a row stands for).

    numberofsignificantplaces, numberlocationtransitions (within the instance; noise
    counts as a place), radiusgyration (time-weighted about the mean of cluster centres),
    timeattop1/2/3location (the participant's clusters 1 to 3), max/min/avg/std
    lengthstayatclusters (all 0 on a day away from every cluster), outlierstimepercent,
    locationentropy, normalizedlocationentropy (divided by the cluster count),
    timeathome (minutes within ``home_radius_m``) and homelabel (most common cluster at home).
    """
    seg = ["pid", "local_segment"]
    st = rows.filter("stationary")
    mins = F.col("seconds_to_next") / 60.0
    per_cluster = st.filter(F.col("cluster") > 0).groupBy(*seg, "cluster").agg(
        F.sum(mins).alias("_t"), F.avg("double_latitude").alias("_clat"), F.avg("double_longitude").alias("_clon")
    )
    centre = per_cluster.groupBy(*seg).agg(F.avg("_clat").alias("_mlat"), F.avg("_clon").alias("_mlon"))
    g = per_cluster.join(centre, seg).withColumn("_d2", haversine_m("_clat", "_clon", "_mlat", "_mlon") ** 2)
    total_t = F.sum("_t")
    clusters = g.groupBy(*seg).agg(
        F.count("*").alias("numberofsignificantplaces"),
        F.sqrt(F.try_divide(F.sum(F.col("_t") * F.col("_d2")), total_t)).alias("radiusgyration"),
        F.max(F.when(F.col("cluster") == 1, F.col("_t"))).alias("timeattop1location"),
        F.max(F.when(F.col("cluster") == 2, F.col("_t"))).alias("timeattop2location"),
        F.max(F.when(F.col("cluster") == 3, F.col("_t"))).alias("timeattop3location"),
        F.max("_t").alias("maxlengthstayatclusters"),
        F.min("_t").alias("minlengthstayatclusters"),
        F.avg("_t").alias("avglengthstayatclusters"),
        F.stddev_samp("_t").alias("stdlengthstayatclusters"),
        (F.ln(total_t) - F.sum(F.col("_t") * F.ln("_t")) / total_t).alias("locationentropy"),
    ).withColumn("normalizedlocationentropy", F.try_divide(F.col("locationentropy"), F.col("numberofsignificantplaces")))
    st = with_neighbours(st, seg, ["timestamp", "device_id"], ["cluster"])
    trans = st.withColumn("_chg", (F.col("prev.cluster") != F.col("cluster")).cast("int")).groupBy(*seg).agg(
        F.coalesce(F.sum("_chg"), F.lit(0)).alias("numberlocationtransitions"),
        F.try_divide(F.sum(F.when(F.col("cluster") == -1, mins)), F.sum(mins)).alias("outlierstimepercent"),
    )
    home = rows.groupBy(*seg).agg(
        F.sum(F.when(F.col("distance_from_home") <= home_radius_m, mins).otherwise(0.0)).alias("timeathome"),
        F.mode(F.when((F.col("distance_from_home") <= home_radius_m) & (F.col("cluster") > 0), F.col("cluster")), True).alias("homelabel"),
    )
    stays = [f"timeattop{i}location" for i in (1, 2, 3)] + [f"{stat}lengthstayatclusters" for stat in ("max", "min", "avg", "std")]
    zeros = ["numberofsignificantplaces", "numberlocationtransitions", *stays]
    return home.join(trans, seg, "left").join(clusters, seg, "left").fillna(0, zeros)
