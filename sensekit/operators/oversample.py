"""Minority oversampling: SMOTE interpolation, or plain copies for tiny classes.

Within each scope (for example a training fold), the minority class grows to
the size of the majority class. With at least ``k + 1`` minority rows every
new row lies on the segment between a minority row and one of its ``k``
nearest minority neighbours (SMOTE); with fewer, minority rows are copied.
New rows are spread evenly over the minority rows (each gets ``need // n``
or one more, the extra ones going to rows with the smallest hash), and the
neighbour and the interpolation gap come from hashes of the row and slot,
so the result is the same on every run.

Nearest neighbours are exact without comparing all pairs: repeated feature
vectors are searched once, and distinct vectors lie in cells of about
``bucket_rows`` vectors, of which only those near enough are looked into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nearest import nearest_points
from ..functions.sequence import with_row_numbers
from ..session import cut_lineage


def _vector_neighbours(vectors: DataFrame, features: list[str], scope: list[str], k: int, cell_rows: int) -> DataFrame:
    """``(scope, row_id, nn_id, d)``: the ``k`` nearest other vectors of the same scope (ties: smaller id)."""
    # the scope is one more dimension, in which others are out of reach
    x = F.array(*[F.col(f).cast("double") for f in features], F.xxhash64(*scope).cast("double"))
    points = vectors.select(*scope, "row_id", F.col("row_id").alias("owner"), F.col("row_id").alias("item"), F.lit(0).alias("label"), x.alias("x"))

    def view(value: float, last: float) -> F.Column:
        return F.array(*[F.lit(value)] * len(features), F.lit(last))

    queries = points.select("*", view(0.0, 0.0).alias("mean"), view(0.0, 0.0).alias("low"), view(1.0, 1e-200).alias("span"))
    near = nearest_points(points, queries, [*scope, "row_id"], k, cell_rows)
    return near.select(*scope, "row_id", F.col("item").alias("nn_id"), F.col("distance").alias("d"))


def nearest_neighbours(rows: DataFrame, features: list[str], scope: list[str], k: int = 5,
                       bucket_rows: int = 1024) -> DataFrame:
    """``(scope, row_id, nn_rank, nn_id)`` for the ``k`` nearest other rows.

    Repeated feature vectors are searched once: the search runs over
    distinct vectors, then each row takes its candidates from the smallest
    ``k + 1`` row ids of its own vector and of its vector's ``k`` nearest
    vectors, so a vector held by millions of rows adds at most ``k + 1``
    candidates per row. Ties go to the nearer vector in the search, then to
    the smaller id.
    """
    r = rows.withColumn("_v", F.xxhash64(*features))
    vectors = r.groupBy(*scope, "_v").agg(*[F.first(f).alias(f) for f in features]).withColumnRenamed("_v", "row_id")
    vnn = _vector_neighbours(vectors, features, scope, k, bucket_rows).select(
        *scope, F.col("row_id").alias("_v"), F.col("nn_id").alias("_u"), "d"
    )
    ids = r.select(*scope, "_v", "row_id")
    top = with_row_numbers(ids, [*scope, "_v"], ["row_id"], bucket=F.floor(F.col("row_id") / F.lit(1 << 52)), name="_idr")
    top = cut_lineage(top.filter(F.col("_idr") <= k).select(*scope, "_v", F.col("row_id").alias("nn_id")))
    own = ids.join(top, [*scope, "_v"]).filter(F.col("nn_id") != F.col("row_id")).withColumn("d", F.lit(0.0))
    near = ids.join(vnn, [*scope, "_v"]).join(
        top.withColumnRenamed("_v", "_u"), [*scope, "_u"]
    ).select(*scope, "_v", "row_id", "nn_id", "d")
    cand = own.select(*scope, "row_id", "nn_id", "d").unionByName(near.select(*scope, "row_id", "nn_id", "d"))
    w = Window.partitionBy(*scope, "row_id").orderBy("d", "nn_id")
    best = cand.withColumn("nn_rank", F.row_number().over(w)).filter(F.col("nn_rank") <= k)
    return best.select(*scope, "row_id", "nn_rank", "nn_id")


def _unit(*cols) -> F.Column:
    """A repeatable uniform number in [0, 1) from a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / float(1 << 30)


def oversample_minority(rows: DataFrame, features: list[str], label: str = "target", scope: tuple[str, ...] = (),
                        k: int = 5, id_cols: tuple[str, ...] = ("pid", "local_segment")) -> DataFrame:
    """Rows plus synthetic minority rows, with ``synthetic`` (bool) and ``source_id`` (the seed row).

    Scopes with fewer than two classes are left as they are.
    """
    scope = list(scope)
    d = rows.withColumn("row_id", F.xxhash64(*id_cols))
    if not scope:
        d, scope = d.withColumn("_scope", F.lit(0)), ["_scope"]
    counts = d.groupBy(*scope, label).agg(F.count("*").alias("_c"))
    plan = counts.groupBy(*scope).agg(
        F.min_by(F.col(label), F.struct("_c", label)).alias("_minority"),
        F.min("_c").alias("_nmin"), F.max("_c").alias("_nmax"), F.count("*").alias("_classes"),
    ).filter((F.col("_classes") > 1) & (F.col("_nmax") > F.col("_nmin")))
    plan = plan.withColumn("_need", F.col("_nmax") - F.col("_nmin"))
    minority = d.join(plan, scope)
    minority = cut_lineage(minority.filter(F.col(label) == F.col("_minority")))
    # spread the new rows: rank minority rows by hash within their scope
    ranked = with_row_numbers(minority, scope, ["row_id"], bucket=F.floor(F.col("row_id") / F.lit(1 << 52)), name="_rank")
    ranked = ranked.withColumn(
        "_copies", F.floor(F.col("_need") / F.col("_nmin")) + (F.col("_rank") < F.col("_need") % F.col("_nmin")).cast("long")
    ).filter(F.col("_copies") > 0)
    slots = ranked.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    smote = slots.filter(F.col("_nmin") > k)
    copies = slots.filter(F.col("_nmin") <= k)
    nn = nearest_neighbours(minority.filter(F.col("_nmin") > k).select(*scope, "row_id", *features), features, scope, k)
    smote = smote.withColumn("nn_rank", (F.pmod(F.xxhash64("row_id", "_slot"), F.lit(k)) + 1).cast("int"))
    smote = smote.join(nn, [*scope, "row_id", "nn_rank"])
    other = minority.select(*scope, F.col("row_id").alias("nn_id"), *[F.col(f).alias("_nn_" + f) for f in features])
    smote = smote.join(other, [*scope, "nn_id"]).withColumn("_gap", _unit("row_id", "_slot", F.lit("gap")))
    base_cols = [c for c in rows.columns if c not in features] + [c for c in scope if c not in rows.columns]
    made = smote.select(
        *base_cols, *[(F.col(f) + F.col("_gap") * (F.col("_nn_" + f) - F.col(f))).alias(f) for f in features],
        F.col("row_id").alias("source_id"),
    ).unionByName(copies.select(*base_cols, *features, F.col("row_id").alias("source_id")))
    made = made.withColumn("synthetic", F.lit(True))
    orig = d.select(*base_cols, *features, F.col("row_id").alias("source_id")).withColumn("synthetic", F.lit(False))
    return orig.unionByName(made).drop("_scope")
