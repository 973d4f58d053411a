import random

import pandas as pd
from pyspark.sql import functions as F

from sensekit.functions.sequence import day_bucket, with_neighbours, with_row_index, with_run_ids

DAY = 86_400_000


def _rows(n=400, keys=3, seed=1):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = f"d{rnd.randrange(keys)}"
        # spread over several days, with empty days in between
        ts = rnd.choice([0, 1, 3, 7]) * DAY + rnd.randrange(DAY)
        out.append((k, ts, rnd.randrange(3)))
    return out


def test_neighbours_cross_bucket_edges(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, timestamp long, v int").dropDuplicates(["k", "timestamp"])
    got = with_neighbours(df, ["k"], ["timestamp"], ["timestamp", "v"]).select(
        "k", "timestamp", F.col("prev.timestamp").alias("p"), F.col("next.timestamp").alias("n")
    ).toPandas().sort_values(["k", "timestamp"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["k", "timestamp", "v"]).drop_duplicates(["k", "timestamp"]).sort_values(["k", "timestamp"])
    pdf["p"] = pdf.groupby("k")["timestamp"].shift(1)
    pdf["n"] = pdf.groupby("k")["timestamp"].shift(-1)
    pdf = pdf.reset_index(drop=True)
    assert got["p"].fillna(-1).astype("int64").tolist() == pdf["p"].fillna(-1).astype("int64").tolist()
    assert got["n"].fillna(-1).astype("int64").tolist() == pdf["n"].fillna(-1).astype("int64").tolist()


def test_neighbours_move_rows_twice(spark):
    df = spark.createDataFrame(_rows(), "k string, timestamp long, v int")
    got = with_neighbours(df, ["k"], ["timestamp", "v"], ["timestamp", "v"])
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 2
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # once by bucket, once to join the buckets' ends


def test_run_ids_continue_across_buckets(spark):
    rows = _rows(seed=2)
    df = spark.createDataFrame(rows, "k string, timestamp long, v int").dropDuplicates(["k", "timestamp"])
    w_prev = with_neighbours(df, ["k"], ["timestamp"], ["v"])
    starts = F.col("prev").isNull() | (F.col("prev.v") != F.col("v"))
    got = with_run_ids(w_prev.withColumn("s", starts).drop("prev", "next"), ["k"], ["timestamp"], F.col("s")).toPandas()
    got = got.sort_values(["k", "timestamp"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["k", "timestamp", "v"]).drop_duplicates(["k", "timestamp"]).sort_values(["k", "timestamp"])
    pdf["run"] = pdf.groupby("k")["v"].transform(lambda s: (s != s.shift()).cumsum())
    assert got["run_id"].tolist() == pdf["run"].tolist()


def test_result_does_not_depend_on_partitioning(spark):
    rows = _rows(seed=3)
    base = spark.createDataFrame(rows, "k string, timestamp long, v int").dropDuplicates(["k", "timestamp"])
    a = with_neighbours(base.repartition(1), ["k"], ["timestamp"], ["timestamp"]).select("k", "timestamp", "prev.timestamp")
    b = with_neighbours(base.repartition(7, "v"), ["k"], ["timestamp"], ["timestamp"], bucket=day_bucket("timestamp", 3_600_000)).select("k", "timestamp", "prev.timestamp")
    assert sorted(a.collect()) == sorted(b.collect())


def test_row_index_is_dense(spark):
    df = spark.range(0, 1000, numPartitions=5)
    ids = [r.row_id for r in with_row_index(df).select("row_id").collect()]
    assert sorted(ids) == list(range(1000))
