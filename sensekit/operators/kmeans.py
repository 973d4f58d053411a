"""Lloyd's k-means for many small problems at once, as Spark jobs.

Each problem is identified by ``keys`` (for example a participant and a
cluster count). Each iteration joins the points with the current centres of
the still-moving problems (a few rows per problem), assigns every point to
its nearest centre and recomputes the centres as weighted means with a
partial aggregation. No problem is ever gathered into one task, so a
participant with millions of points costs no more memory than one with ten.

A problem stops when its centres move by at most ``tol`` times the mean
per-dimension variance of its points (squared shift, summed over centres).
Every move lowers the summed squared distance, so that point is always reached.
A centre that loses all its points keeps its position. Labels are the index of the nearest centre; ties go to the lower
index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _sq_dist(dims: list[str], centre) -> F.Column:
    return reduce(lambda a, b: a + b, [(F.col(d) - centre[d]) ** 2 for d in dims])


def _nearest(points: DataFrame, centres: DataFrame, keys: list[str], dims: list[str]) -> DataFrame:
    """Points with ``label`` (nearest centre index) and ``sq_dist`` to it."""
    packed = centres.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("center_id"), *[F.col(d) for d in dims])).alias("_cs")
    )
    j = points.join(packed, keys)
    cand = F.transform("_cs", lambda c: F.struct(_sq_dist(dims, c).alias("d2"), c["center_id"].alias("center_id")))
    best = F.array_min(cand)
    return j.withColumn("sq_dist", best["d2"]).withColumn("label", best["center_id"]).drop("_cs")


def kmeans(
    points: DataFrame,
    seeds: DataFrame,
    keys: list[str],
    dims: list[str],
    weight: str | None = None,
    tol: float = 1e-4,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means per problem; return (points with ``label`` and ``sq_dist``, final centres).

    ``points`` holds ``keys``, ``dims`` and optionally ``weight``; ``seeds``
    holds ``keys``, ``center_id`` and ``dims``: the starting centres.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    pts = points.withColumn("_w", w.cast("double"))
    # written once and left in place: each round joins them with the few centre
    # rows per problem (broadcast when small), and the new means are summed
    # map-side, so a participant with most of the points is not one task
    pts = cut_lineage(pts)
    spread = pts.groupBy(*keys).agg(
        (reduce(lambda a, b: a + b, [F.var_pop(d) for d in dims]) / len(dims) * tol).alias("_tol")
    )
    state = seeds.select(*keys, "center_id", *[F.col(d).cast("double") for d in dims]).join(spread, keys)
    state = cut_lineage(state.withColumn("_done", F.lit(False)))
    while not state.filter(~F.col("_done")).isEmpty():
        active = state.filter(~F.col("_done"))
        assigned = _nearest(pts, active, keys, dims)
        means = assigned.groupBy(*keys, F.col("label").alias("center_id")).agg(
            *[(F.sum(F.col(d) * F.col("_w")) / F.sum("_w")).alias("_new_" + d) for d in dims]
        )
        moved = active.join(means, [*keys, "center_id"], "left")
        for d in dims:
            moved = moved.withColumn("_new_" + d, F.coalesce("_new_" + d, d))
        shift = moved.groupBy(*keys).agg(
            F.sum(reduce(lambda a, b: a + b, [(F.col("_new_" + d) - F.col(d)) ** 2 for d in dims])).alias("_shift")
        )
        moved = moved.join(shift, keys).select(
            *keys, "center_id", *[F.col("_new_" + d).alias(d) for d in dims], "_tol",
            (F.col("_shift") <= F.col("_tol")).alias("_done"),
        )
        state = cut_lineage(state.filter("_done").unionByName(moved))
    centres = state.select(*keys, "center_id", *dims)
    labelled = _nearest(pts, centres, keys, dims).drop("_w")
    return labelled, centres
