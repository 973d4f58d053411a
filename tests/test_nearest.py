import math
import random

from pyspark.sql import functions as F

from sensekit.functions.nearest import nearest_points


def test_points_of_many_cells_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"p{i % 7}", i, i % 2, [round(rng.gauss(0, 1), 1), None if i % 9 == 0 else rng.random(), float(i % 5)]) for i in range(300)]
    points = spark.createDataFrame(rows, "owner string, item long, label int, x array<double>")
    mean, low, span = [0.0, 0.4, 2.0], [-1.0, 0.0, 0.0], [2.0, 0.5, 0.0]
    view = [F.array(*map(F.lit, v)).alias(name) for name, v in (("mean", mean), ("low", low), ("span", span))]
    queries = points.select(F.col("item").alias("asks"), "owner", F.transform("x", lambda v: F.coalesce(v, F.lit(0.4))).alias("x"), *view)
    found = nearest_points(points, queries, ["asks"], 4, cell_rows=16).orderBy("asks", "rank").collect()

    def scaled(x):
        return [((m if v is None else v) - a) / s if s else 0.0 for v, m, a, s in zip(x, mean, low, span)]

    want = []
    for owner, item, _, x in rows:
        others = [(math.sqrt(sum((a - b) ** 2 for a, b in zip(scaled(x), scaled(y)))), o, i) for o, i, _, y in rows if o != owner]
        want += [(item, rank, i) for rank, (_, _, i) in enumerate(sorted(others)[:4], 1)]
    assert [(r.asks, r["rank"], r.item) for r in found] == want
