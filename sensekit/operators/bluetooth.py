"""Bluetooth device ownership and per-ownership scan features.

Ownership: for each participant, every scanned address gets
``score = z(scans per day seen) + z(days seen)`` (population standard
deviations over the participant's addresses). A 1-D k-means with two
clusters, and with three when there are more than two addresses, is seeded
at the maximum, midpoint and minimum score truncated to integers; three
clusters win when their within-cluster sum of squares is not larger. The
cluster with the highest centre holds the participant's own devices. When
scans, days seen or their ratio are the same for every address, nothing is
classed as own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .kmeans import kmeans

SEG = ["pid", "local_segment"]
OWNERSHIP = ("all", "own", "others")
_DEVICE_FEATURES = (
    "countscans",
    "uniquedevices",
    "meanscans",
    "stdscans",
    "countscansmostfrequentdevicewithinsegments",
    "countscansmostfrequentdeviceacrosssegments",
    "countscansmostfrequentdeviceacrossdataset",
    "countscansleastfrequentdevicewithinsegments",
    "countscansleastfrequentdeviceacrosssegments",
    "countscansleastfrequentdeviceacrossdataset",
)


def _address(rows: DataFrame, address: str) -> DataFrame:
    return rows.withColumn("bt_address", F.upper(F.trim(F.col(address)))).filter(F.col("bt_address").isNotNull())


def device_frequency(rows: DataFrame, address: str = "bt_address") -> DataFrame:
    """Per participant and address: ``scans``, ``days_scanned`` (distinct local dates) and ``scans_per_day``."""
    f = _address(rows, address).groupBy("pid", "bt_address").agg(
        F.count("*").alias("scans"), F.count_distinct("local_date").alias("days_scanned")
    )
    return f.withColumn("scans_per_day", F.col("scans") / F.col("days_scanned"))


def bluetooth_ownership(rows: DataFrame, address: str = "bt_address") -> DataFrame:
    """Per participant and address: frequency, ``score``, ``clusters`` (2 or 3) and ``own_device`` (1 own, 0 other).

    ``rows`` holds ``pid``, ``local_date`` and the address column, for the
    participant's whole data (ownership does not depend on segments).
    """
    freq = device_frequency(rows, address)
    stats = freq.groupBy("pid").agg(
        F.avg("scans_per_day").alias("_m_r"), F.stddev_pop("scans_per_day").alias("_s_r"),
        F.avg("days_scanned").alias("_m_d"), F.stddev_pop("days_scanned").alias("_s_d"),
        F.stddev_pop("scans").alias("_s_s"), F.count("*").alias("_n"),
    )
    valid = (F.col("_s_r") > 0) & (F.col("_s_d") > 0) & (F.col("_s_s") > 0)
    scored = freq.join(stats, "pid").withColumn(
        "score",
        F.when(valid, (F.col("scans_per_day") - F.col("_m_r")) / F.col("_s_r") + (F.col("days_scanned") - F.col("_m_d")) / F.col("_s_d")),
    )
    usable = scored.filter(F.col("score").isNotNull())
    bounds = usable.groupBy("pid", "_n").agg(F.max("score").alias("_hi"), F.min("score").alias("_lo"))
    mid = (F.col("_hi") + F.col("_lo")) / 2
    seed_rows = F.array(
        F.struct(F.lit(2).alias("k"), F.lit(0).alias("center_id"), F.col("_hi").cast("int").alias("score")),
        F.struct(F.lit(2).alias("k"), F.lit(1).alias("center_id"), F.col("_lo").cast("int").alias("score")),
        F.struct(F.lit(3).alias("k"), F.lit(0).alias("center_id"), F.col("_hi").cast("int").alias("score")),
        F.struct(F.lit(3).alias("k"), F.lit(1).alias("center_id"), mid.cast("int").alias("score")),
        F.struct(F.lit(3).alias("k"), F.lit(2).alias("center_id"), F.col("_lo").cast("int").alias("score")),
    )
    seeds = bounds.select("pid", "_n", F.explode(seed_rows).alias("s")).select("pid", "_n", "s.*")
    seeds = seeds.filter((F.col("k") == 2) | (F.col("_n") > 2)).drop("_n")
    ks = seeds.select("pid", "k").distinct()
    points = usable.select("pid", "bt_address", "score").join(ks, "pid")
    labelled, centres = kmeans(points, seeds, ["pid", "k"], ["score"])
    sse = labelled.groupBy("pid", "k").agg(F.sum("sq_dist").alias("_sse"))
    best_k = sse.groupBy("pid").agg(
        F.when(F.max(F.when(F.col("k") == 3, F.col("_sse"))) <= F.max(F.when(F.col("k") == 2, F.col("_sse"))), 3)
        .otherwise(2).alias("k")
    )
    top = centres.groupBy("pid", "k").agg(F.min_by("center_id", F.struct(-F.col("score"), F.col("center_id"))).alias("_top"))
    own = labelled.join(best_k, ["pid", "k"]).join(top, ["pid", "k"]).select(
        "pid", "bt_address", F.col("k").alias("clusters"), (F.col("label") == F.col("_top")).cast("int").alias("own_device")
    )
    return scored.join(own, ["pid", "bt_address"], "left").select(
        "pid", "bt_address", "scans", "days_scanned", "scans_per_day", "score", "clusters",
        F.coalesce("own_device", F.lit(0)).alias("own_device"),
    )


def bluetooth_device_features(rows: DataFrame, ownership: DataFrame, address: str = "bt_address") -> DataFrame:
    """Scan features per segment instance for all, own and other devices.

    For each ownership class: ``countscans``, ``uniquedevices``, ``meanscans``,
    ``stdscans`` over the addresses seen in the instance, and the scans of the
    most and least frequent device within the instance, across all instances
    of the participant's label, and across the participant's whole data
    (this last device is chosen ignoring ownership). Ties go to the smallest
    address. Every feature but the standard deviation is 0 when undefined.
    """
    d = _address(rows, address).join(ownership.select("pid", "bt_address", "own_device"), ["pid", "bt_address"], "left")
    per = d.groupBy(*SEG, "local_segment_label", "bt_address").agg(
        F.count("*").alias("n"), F.max(F.coalesce("own_device", F.lit(0))).alias("own")
    )
    per = per.withColumn(
        "o", F.explode(F.array(F.lit("all"), F.when(F.col("own") == 1, "own").otherwise("others")))
    )
    totals = per.groupBy("pid", "local_segment_label", "o", "bt_address").agg(F.sum("n").alias("_t"))
    seg_top = totals.groupBy("pid", "local_segment_label", "o").agg(
        F.min_by("bt_address", F.struct(-F.col("_t"), F.col("bt_address"))).alias("_most_seg"),
        F.min_by("bt_address", F.struct(F.col("_t"), F.col("bt_address"))).alias("_least_seg"),
    )
    data_totals = per.filter(F.col("o") == "all").groupBy("pid", "bt_address").agg(F.sum("n").alias("_t"))
    data_top = data_totals.groupBy("pid").agg(
        F.min_by("bt_address", F.struct(-F.col("_t"), F.col("bt_address"))).alias("_most_data"),
        F.min_by("bt_address", F.struct(F.col("_t"), F.col("bt_address"))).alias("_least_data"),
    )
    j = per.join(seg_top, ["pid", "local_segment_label", "o"]).join(data_top, "pid")
    a = F.col("bt_address")
    feats = j.groupBy(*SEG, "o").agg(
        F.sum("n").alias("countscans"),
        F.count("*").alias("uniquedevices"),
        F.avg("n").alias("meanscans"),
        F.stddev_samp("n").alias("stdscans"),
        F.max("n").alias("countscansmostfrequentdevicewithinsegments"),
        F.max(F.when(a == F.col("_most_seg"), F.col("n"))).alias("countscansmostfrequentdeviceacrosssegments"),
        F.max(F.when(a == F.col("_most_data"), F.col("n"))).alias("countscansmostfrequentdeviceacrossdataset"),
        F.min("n").alias("countscansleastfrequentdevicewithinsegments"),
        F.min(F.when(a == F.col("_least_seg"), F.col("n"))).alias("countscansleastfrequentdeviceacrosssegments"),
        F.min(F.when(a == F.col("_least_data"), F.col("n"))).alias("countscansleastfrequentdeviceacrossdataset"),
    )
    wide = feats.groupBy(*SEG).pivot("o", list(OWNERSHIP)).agg(
        *[F.first(f).alias(f) for f in _DEVICE_FEATURES]
    )
    out = []
    for o in OWNERSHIP:
        for f in _DEVICE_FEATURES:
            c = F.col(f"`{o}_{f}`").cast("double")
            out.append((c if f == "stdscans" else F.coalesce(c, F.lit(0.0))).alias(f + o))
    return wide.select(*SEG, *out)
