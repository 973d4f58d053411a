"""Predicting a day from the most similar days of other participants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nearest import nearest_points
from ..session import cut_lineage

DAY = ["pid", "local_segment"]


def _scales(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per participant, what the days of all others say about each feature: ``mean``, ``low`` and ``span`` (max - min), as arrays.

    Sums and extremes per participant are combined and each one's own share is taken out again, so no table is made per
    participant.
    """
    per = rows.groupBy("pid").agg(
        F.count("*").alias("n"),
        *[fn(F.col(c).cast("double")).alias(f"{name}_{c}") for c in features for name, fn in (("sum", F.sum), ("count", F.count), ("min", F.min), ("max", F.max))],
    )
    extremes = [f"{name}_{c}" for c in features for name in ("min", "max")]
    pick = {c: F.min if c.startswith("min") else F.max for c in extremes}
    best = per.agg(
        F.sum("n").alias("n"),
        *[F.sum(f"{name}_{c}").alias(f"{name}_{c}") for c in features for name in ("sum", "count")],
        *[pick[c](F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), "pid"))).alias(c) for c in extremes],
    ).first()
    holder = {c: best[c].pid if best[c] else None for c in extremes}
    second = per.agg(*[pick[c](F.when(F.col("pid") != F.lit(holder[c]), F.col(c))).alias(c) for c in extremes]).first()

    def others(c: str) -> Column:
        first = best[c].value if best[c] else None
        return F.when(F.col("pid") == F.lit(holder[c]), F.lit(second[c])).otherwise(F.lit(first)).cast("double")

    mean = [F.try_divide(F.lit(best[f"sum_{c}"]) - F.coalesce(f"sum_{c}", F.lit(0.0)), F.lit(best[f"count_{c}"]) - F.col(f"count_{c}")) for c in features]
    return per.select(
        "pid", (F.lit(best.n) - F.col("n")).alias("others"), F.array(*mean).alias("mean"),
        F.array(*[others(f"min_{c}") for c in features]).alias("low"),
        F.array(*[others(f"max_{c}") - others(f"min_{c}") for c in features]).alias("span"),
    )


def nearest_days(rows: DataFrame, features: list[str], k: int) -> DataFrame:
    """The ``k`` nearest days of other participants for each day: pid, local_segment, rank, target, others (days to choose from).

    Features are scaled by the other participants' days, whose mean also stands for nulls; distance is Euclidean, ties go to
    the smallest pid, then local_segment. Of equal days, only those are searched that can be among the ``k`` first.
    """
    days = rows.select(*DAY, "target", F.array(*[F.col(c).cast("double") for c in features]).alias("x"))
    points = days.withColumn("_n", F.row_number().over(Window.partitionBy("x", "pid").orderBy("local_segment"))).where(F.col("_n") <= k)
    # whoever asks is left out: k more days stand in for theirs
    points = points.withColumn("_n", F.row_number().over(Window.partitionBy("x").orderBy(*DAY))).where(F.col("_n") <= 2 * k)
    points = points.select(F.col("pid").alias("owner"), F.col("local_segment").alias("item"), F.col("target").cast("int").alias("label"), "x")
    asked = cut_lineage(days.join(_scales(rows, features), "pid"))
    filled = F.transform("x", lambda v, i: F.coalesce(v, F.get("mean", i)))
    queries = asked.select(*DAY, F.col("pid").alias("owner"), filled.alias("x"), "mean", "low", "span")
    near = nearest_points(points, queries, DAY, k).select(*DAY, "rank", F.col("label").alias("target"))
    return near.join(asked.select(*DAY, "others"), DAY)


def neighbour_predictions(rows: DataFrame, features: list[str], neighbours: tuple[int, ...] = (3, 5, 7)) -> DataFrame:
    """For each day its ``target``, and for each N of ``neighbours`` the share of target 1 among the N nearest days of other
    participants (probability_kN) and whether that is over a half (prediction_kN); null with fewer than N such days."""
    near = nearest_days(rows, features, max(neighbours))
    shares = near.groupBy(*DAY).agg(
        *[F.when(F.first("others") >= n, F.avg(F.when(F.col("rank") <= n, F.col("target")))).alias(f"probability_k{n}") for n in neighbours]
    )
    out = rows.select(*DAY, "target").join(shares, DAY, "left")
    return out.select("*", *[(F.col(f"probability_k{n}") > 0.5).cast("int").alias(f"prediction_k{n}") for n in neighbours])
