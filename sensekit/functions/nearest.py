"""Exact nearest neighbours without comparing all rows.

Points lie in cells of about ``CELL_ROWS`` rows, cut at medians of a sample; the number of cells grows with the points. A query
first looks into its own cell. The k-th distance found there bounds the search: only cells whose box reaches that near are
looked into as well. The sample settles where cells are cut, not which points are found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage

CELL_ROWS = 1024
SAMPLED_PER_CELL = 16
TASK_QUERIES = 20_000  # queries of one cell that one task takes


def _cut(sample: np.ndarray) -> tuple[np.ndarray, ...]:
    """A tree of median cuts as arrays (dimension, or -1 in a leaf; cut; node below; node above)."""
    dim, at, below, above = [], [], [], []
    spread = np.maximum(np.ptp(sample, axis=0), 1e-300) if len(sample) else np.ones(sample.shape[1])

    def grow(rows: np.ndarray) -> int:
        node = len(dim)
        for column, empty in ((dim, -1), (at, 0.0), (below, 0), (above, 0)):
            column.append(empty)
        if len(rows) > SAMPLED_PER_CELL:
            widest = int(np.argmax(np.ptp(rows, axis=0) / spread))
            values = rows[:, widest]
            low, middle = values.min(), np.median(values)
            middle = middle if middle < values.max() else max(values[values < middle], default=low)
            if low < values.max():
                dim[node], at[node] = widest, middle
                below[node] = grow(rows[values <= middle])
                above[node] = grow(rows[values > middle])
        return node

    grow(sample)
    return tuple(np.array(column) for column in (dim, at, below, above))


def _cells(tree: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    dim, at, below, above = tree
    node = np.zeros(len(x), np.int64)
    while (inner := dim[node] >= 0).any():
        over = x[np.arange(len(x)), np.maximum(dim[node], 0)] > at[node]
        node = np.where(inner, np.where(over, above[node], below[node]), node)
    return node


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _scaled(value: np.ndarray, low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Values on a query's scale; 0 where its span is 0 or missing."""
    return np.where(span > 0, (value - low) / np.where(span > 0, span, 1.0), 0.0)


def _filled(value: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(value), mean, value)


def _search(queries: pd.DataFrame, points: pd.DataFrame, keys: list[str], k: int) -> pd.DataFrame:
    """The ``k`` nearest points of other owners for each query, none beyond its ``bound``."""
    points = points.sort_values(["owner", "item"], kind="stable")
    x = _matrix(points["x"])
    owner = pd.factorize(pd.concat([points["owner"], queries["owner"]], ignore_index=True))[0]
    asks, mean, low, span = (_matrix(queries[c])[:, :, None] for c in ("x", "mean", "low", "span"))
    bound, step, found = queries["bound"].to_numpy(np.float64), max(1, 1_000_000 // len(x)), []
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        total = 0.0
        with np.errstate(over="ignore"):
            for i in range(x.shape[1]):
                scale = low[part, i], span[part, i]
                total = total + (_scaled(asks[part, i], *scale) - _scaled(_filled(x[None, :, i], mean[part, i]), *scale)) ** 2
        distance = np.sqrt(total)
        distance[owner[len(x) :][part, None] == owner[None, : len(x)]] = np.inf
        last = np.partition(distance, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
        row, at = np.nonzero((distance <= np.fmin(last, bound[part])[:, None]) & np.isfinite(distance))
        d = distance[row, at]
        order = np.lexsort((at, d, row))
        row, at, d = row[order], at[order], d[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[first] + start, at[first], d[first]))
    row, at, d = (np.concatenate(column) for column in zip(*found))
    out = queries[keys].iloc[row].reset_index(drop=True)
    return out.assign(distance=d, **{c: points[c].to_numpy()[at] for c in ("owner", "item", "label")}).rename(columns={"owner": "near_owner"})


def nearest_points(points: DataFrame, queries: DataFrame, keys: list[str], k: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``keys``, ``rank``, ``item``, ``label`` and ``distance`` of the ``k`` nearest points of each query.

    ``points`` holds ``owner``, ``item``, ``label`` (int) and the array ``x``. ``queries`` holds ``keys``, which tell queries apart,
    ``owner``, whose own points are left out, ``x``, and its view of each dimension as arrays: ``mean`` stands for nulls of
    the points, ``low`` and ``span`` scale. Distance is Euclidean; ties go to the smallest owner, then item.
    """
    points = cut_lineage(points.select("owner", "item", "label", F.transform("x", lambda v: v.cast("double")).alias("x")))
    n = points.count()
    size = queries.select(F.size("x")).first()
    if not n or not size:
        kinds = {f.name: f.dataType for f in points.schema}
        extra = [F.lit(None).cast(t).alias(c) for c, t in (("rank", "int"), ("item", kinds["item"]), ("label", "int"), ("distance", "double"))]
        return queries.select(*keys, *extra).where(F.lit(False))
    dims = range(size[0])
    middle = points.agg(*[F.avg(F.col("x")[i]) for i in dims]).first()
    middle = np.array([0.0 if m is None else m for m in middle])
    share = min(1.0, SAMPLED_PER_CELL / cell_rows)
    sample = [r.x for r in points.select("x").sample(share, 7).collect()] if n > cell_rows else []
    tree = _cut(_filled(np.array(sample, np.float64).reshape(-1, len(dims)), middle))

    def place(frames):
        for f in frames:
            yield f.assign(cell=_cells(tree, _filled(_matrix(f["x"]), middle))) if len(f) else f.assign(cell=0)

    with_cell = T.StructType([*points.schema.fields, T.StructField("cell", T.LongType())])
    points = cut_lineage(points.mapInPandas(place, with_cell))
    per_owner = points.groupBy("cell", "owner").agg(
        F.count("*").alias("n"), *[fn(F.col("x")[i]).alias(f"{name}{i}") for i in dims for name, fn in (("lo", F.min), ("hi", F.max))],
        *[F.max(F.col("x")[i].isNull()).alias(f"gap{i}") for i in dims],
    )
    boxes = per_owner.groupBy("cell").agg(
        (F.sum("n") - F.max("n")).alias("sure"), *[F.min(f"lo{i}").alias(f"lo{i}") for i in dims],
        *[F.max(f"hi{i}").alias(f"hi{i}") for i in dims], *[F.max(f"gap{i}").alias(f"gap{i}") for i in dims],
    ).toPandas()
    lows, highs, gaps = (boxes[[f"{name}{i}" for i in dims]].to_numpy(np.float64) for name in ("lo", "hi", "gap"))
    numbers, sure = boxes["cell"].to_numpy(), boxes["sure"].to_numpy()

    def further(f: pd.DataFrame) -> list[np.ndarray]:
        """The cells beside their own that queries have to look into."""
        x, mean, low, span = (_matrix(f[c])[:, :, None] for c in ("x", "mean", "low", "span"))
        least = most = 0.0
        with np.errstate(over="ignore"):
            for i in dims:
                fill = np.where(gaps[None, :, i] > 0, mean[:, i], np.nan)
                lo, hi = (_scaled(v, low[:, i], span[:, i]) for v in (np.fmin(lows[None, :, i], fill), np.fmax(highs[None, :, i], fill)))
                q = _scaled(x[:, i], low[:, i], span[:, i])
                least = least + np.maximum(np.maximum(lo - q, q - hi), 0.0) ** 2
                most = most + np.maximum(np.abs(q - lo), np.abs(q - hi)) ** 2
        bound = f["bound"].to_numpy(np.float64) ** 2
        for i in np.flatnonzero(np.isnan(bound)):  # too few in the own cell: as far as cells that surely hold k points
            order = np.argsort(most[i])
            enough = np.flatnonzero(np.cumsum(sure[order]) >= k)
            bound[i] = most[i][order[enough[0]]] if len(enough) else np.inf
        reached = (least <= bound[:, None] * (1 + 1e-9)) & np.isfinite(least) & (numbers[None, :] != f["cell"].to_numpy()[:, None])
        return [numbers[r] for r in reached]

    def route(frames):
        for f in frames:
            for start in range(0, len(f), 1000):
                part = f.iloc[start : start + 1000]
                yield part.assign(cells=further(part))

    queries = queries.select(*keys, F.col("owner").alias("_owner"), "x", "mean", "low", "span").withColumnRenamed("_owner", "owner")
    asked = cut_lineage(queries.mapInPandas(place, T.StructType([*queries.schema.fields, T.StructField("cell", T.LongType())])))
    kinds = {f.name: f.dataType for f in points.schema}
    found = T.StructType([
        *[f for f in queries.schema.fields if f.name in keys], T.StructField("distance", T.DoubleType()),
        T.StructField("near_owner", kinds["owner"]), T.StructField("item", kinds["item"]), T.StructField("label", kinds["label"]),
    ])

    def look(asked: DataFrame) -> DataFrame:
        # many queries of one cell are dealt to several tasks, each with the cell's points
        parts = asked.groupBy("cell").agg(F.ceil(F.count("*") / TASK_QUERIES).alias("parts"))
        left = asked.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64(*keys), "parts")).drop("parts")
        right = points.join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        pairs = left.groupBy("cell", "part").cogroup(right.groupBy("cell", "part"))
        return pairs.applyInPandas(lambda q, p: _search(q, p, keys, k) if len(q) and len(p) else pd.DataFrame(columns=found.names), found)

    order = Window.partitionBy(*keys).orderBy("distance", "near_owner", "item")
    own = cut_lineage(look(asked.withColumn("bound", F.lit(None).cast("double"))))
    bounds = own.groupBy(*keys).agg(F.when(F.count("*") >= k, F.max("distance")).alias("bound"))
    asked = asked.join(bounds, keys, "left")
    others = asked.mapInPandas(route, T.StructType([*asked.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))]))
    others = cut_lineage(others.withColumn("cell", F.explode("cells")).drop("cells"))
    ranked = own.unionByName(look(others)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "item", "label", "distance")
