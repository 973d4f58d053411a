"""Ordered-sequence helpers that do not put a whole key into one task.

Episodes, sessions and runs need the previous or next row of a device or a
participant. A plain ``Window.partitionBy(key)`` sorts all rows of a key in one
task, so one very active device would dominate a stage. These helpers window
over ``(key, bucket)`` instead, where ``bucket`` is a coarse time slice (a UTC
day by default) that is monotone in the order, and then stitch the buckets
together through a small table with one row per ``(key, bucket)``:

* :func:`with_neighbours` adds the previous and next row (as structs).
* :func:`with_run_ids` numbers runs (islands) from a boolean "starts a run"
  column, as a running count that continues across buckets.

The ``order`` columns must be a total order within ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .time import DAY_MS

_B = "_bucket"


def day_bucket(ts_col: str = "timestamp", size_ms: int = DAY_MS) -> Column:
    """Default bucket: the UTC day (or another fixed slice) of an epoch-ms column."""
    return F.floor(F.col(ts_col) / F.lit(size_ms))


def _keyed(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Rows with a non-null key and their (never null) bucket.

    Filtering the keys here, rather than letting the planner infer it on some
    branches only, keeps every branch's shuffle identical so it is reused.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).withColumn(_B, F.coalesce(bucket.cast("long"), F.lit(-(2**62))))


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column | None = None,
    prev_name: str = "prev",
    next_name: str = "next",
) -> DataFrame:
    """Add structs ``prev`` and ``next`` holding ``carry`` of the neighbouring rows.

    Neighbours are found in ``order`` within ``keys``; the first row of a key
    has a null ``prev`` and the last a null ``next``.

    Two windows, no join: the first runs per (key, bucket); the second puts
    the first and last row of every bucket of a key together (two rows per
    bucket) while other rows stay in their bucket, so a bucket's first row
    finds the previous non-empty bucket's last row, and vice versa.
    """
    bucket = bucket if bucket is not None else day_bucket(order[0])
    rec = F.struct(*[F.col(c) for c in carry])
    d = _keyed(df, keys, bucket).withColumn("_rec", rec)
    w1 = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    d = d.withColumn("_p", F.lag("_rec").over(w1)).withColumn("_n", F.lead("_rec").over(w1))
    edge = F.col("_p").isNull() | F.col("_n").isNull()
    # a column of its own: an expression in the window would shuffle the rows once for each of the two values
    d = d.withColumn("_gather", F.when(~edge, F.col(_B)))
    w2 = Window.partitionBy(*keys, "_gather").orderBy(*_cols(order))
    d = d.withColumn("_pe", F.lag("_rec").over(w2)).withColumn("_ne", F.lead("_rec").over(w2))
    return d.select(
        *df.columns,
        F.when(F.col("_p").isNull(), F.col("_pe")).otherwise(F.col("_p")).alias(prev_name),
        F.when(F.col("_n").isNull(), F.col("_ne")).otherwise(F.col("_n")).alias(next_name),
    )


def with_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    starts: Column,
    bucket: Column | None = None,
    run_name: str = "run_id",
) -> DataFrame:
    """Number runs: ``run_id`` counts rows where ``starts`` holds, up to and including this row.

    ``starts`` should be true on the first row of each key so ids begin at 1.
    Three windows, no join: a running count per (key, bucket); over the last
    rows of a key's buckets (gathered as in :func:`with_neighbours`) the sum
    of earlier buckets' counts; that offset spread over its bucket.
    """
    bucket = bucket if bucket is not None else day_bucket(order[0])
    d = _keyed(df, keys, bucket).withColumn("_s", F.coalesce(starts.cast("long"), F.lit(0)))
    w1 = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    d = d.withColumn("_local", F.sum("_s").over(w1.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_last", F.lead(F.lit(1)).over(w1).isNull()
    )
    w2 = Window.partitionBy(*keys, F.when(F.col("_last"), F.lit(None).cast("long")).otherwise(F.col(_B))).orderBy(
        *_cols(order)
    )
    d = d.withColumn("_off", F.coalesce(F.sum("_local").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w3 = Window.partitionBy(*keys, _B)
    d = d.withColumn("_boff", F.max(F.when(F.col("_last"), F.col("_off"))).over(w3))
    return d.withColumn(run_name, F.col("_boff") + F.col("_local")).drop("_s", "_local", "_last", "_off", "_boff", _B)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None = None,
    name: str = "seq",
    start: int = 0,
) -> DataFrame:
    """Number rows within ``keys`` in ``order`` from ``start``, across buckets."""
    return with_run_ids(df, keys, order, F.lit(True), bucket, name).withColumn(
        name, F.col(name) - 1 + start
    )


def with_row_index(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number rows 0, 1, 2, ... in scan order without a single-task window.

    Each partition's rows are numbered locally (``monotonically_increasing_id``
    keeps the partition in its upper bits), and a per-partition count table,
    one row per partition, supplies the offsets.
    """
    d = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id())
    d = d.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = d.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return d.join(offsets, "_pid").withColumn(name, F.col("_off") + F.col("_local")).drop(
        "_mid", "_pid", "_local", "_off"
    )
