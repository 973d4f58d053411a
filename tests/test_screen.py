from pyspark.sql import functions as F

from sensekit.operators.episodes import clip_to_daily, clipped_minutes, resample_episodes, screen_episodes, unify_screen
from sensekit.streaming.screen import SCREEN_SCHEMA, read_ingested, start_screen_ingest

COLS = "pid string, device_id string, timestamp long, screen_status int, platform string"


def _episodes(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    return [(r.start_timestamp, r.end_timestamp) for r in screen_episodes(unify_screen(df)).orderBy("start_timestamp").collect()]


def test_plain_unlock_off(spark):
    rows = [("p", "a", t, s, "android") for t, s in [(1000, 1), (2000, 3), (9000, 0), (9010, 2)]]
    assert _episodes(spark, rows) == [(2000, 9000)]


def test_spurious_lock_after_off_is_ignored(spark):
    # lock 20 ms after off, then unlock and off again
    rows = [("p", "a", t, s, "android") for t, s in [(0, 3), (100, 0), (120, 2), (500, 3), (900, 0)]]
    assert _episodes(spark, rows) == [(0, 100), (500, 900)]


def test_lock_between_unlock_and_off_breaks_the_pair(spark):
    rows = [("p", "a", t, s, "android") for t, s in [(0, 3), (5000, 2), (9000, 0)]]
    assert _episodes(spark, rows) == []


def test_unlock_logged_just_before_on_moves_to_on(spark):
    rows = [("p", "a", t, s, "android") for t, s in [(1000, 3), (1300, 1), (8000, 0)]]
    assert _episodes(spark, rows) == [(1300, 8000)]


def test_unlock_far_before_on_keeps_its_time(spark):
    rows = [("p", "a", t, s, "android") for t, s in [(1000, 3), (3000, 1), (8000, 0)]]
    assert _episodes(spark, rows) == [(1000, 8000)]


def test_ios_rows_pair_unlock_and_lock(spark):
    # stray extra locks on iOS
    rows = [("p", "i", t, s, "ios") for t, s in [(0, 2), (100, 3), (700, 2), (900, 2), (1000, 3), (1500, 2)]]
    assert _episodes(spark, rows) == [(100, 700), (1000, 1500)]


def test_episode_ids_number_per_device(spark):
    rows = [("p", "a", t, s, "android") for t, s in [(0, 3), (10, 0), (20, 3), (30, 0)]]
    rows += [("p", "b", t, s, "android") for t, s in [(5, 3), (15, 0)]]
    df = spark.createDataFrame(rows, COLS)
    got = sorted((r.device_id, r.episode_id, r.start_timestamp) for r in screen_episodes(df).collect())
    assert got == [("a", 0, 0), ("a", 1, 20), ("b", 0, 5)]


def test_clipped_minutes_known_values(spark):
    # each whole minute that ends before the span does loses 1 ms: none in 30 s, two in the others
    df = spark.createDataFrame([(10_000, 40_000), (0, 150_000), (5_000, 125_000)], "a long, b long")
    got = [round(r.m, 7) for r in df.select(clipped_minutes(F.col("a"), F.col("b")).alias("m")).collect()]
    assert got == [0.5, 2.4999667, 1.9999667]


def test_clip_across_midnight_and_dst(spark):
    # an episode from 23:30 to 00:30 local on the night of a spring-forward day in New York
    df = spark.createDataFrame(
        [("p", "a", 0, 1583641800000, 1583645400000, "America/New_York")],
        "pid string, device_id string, episode_id long, start_timestamp long, end_timestamp long, local_timezone string",
    )
    rows = clip_to_daily(df).orderBy("local_segment").collect()
    assert [r.local_segment for r in rows] == [
        "daily#2020-03-07 00:00:00,2020-03-07 23:59:59",
        "daily#2020-03-08 00:00:00,2020-03-08 23:59:59",
    ]
    assert rows[0].end_timestamp == 1583643599999 and rows[1].start_timestamp == 1583643600000
    assert sum(r.end_timestamp - r.start_timestamp + 1 for r in rows) == 3600001


def test_resample_slices(spark):
    df = spark.createDataFrame([("p", "a", 0, 0, 130000)], "pid string, device_id string, episode_id long, start_timestamp long, end_timestamp long")
    got = [(r.slice, r.start_timestamp, r.end_timestamp) for r in resample_episodes(df).orderBy("slice").collect()]
    assert got == [(0, 0, 59999), (1, 60000, 119999), (2, 120000, 130000)]


def test_ingested_batch_adds_one_file_per_participant(spark, tmp_path):
    source, out = str(tmp_path / "screen"), tmp_path / "out"
    roster = spark.createDataFrame(
        [(f"p{i}", f"phone{i}", "android", None, None, None, None, None) for i in range(4)],
        "pid string, phone_device_ids string, phone_platforms string, fitbit_device_ids string, phone_start_date string, "
        "phone_end_date string, fitbit_start_date string, fitbit_end_date string",
    )
    roster.write.parquet(str(tmp_path / "roster"))
    roster = spark.read.parquet(str(tmp_path / "roster"))  # of known size: joined without a shuffle
    rows = [(t, f"phone{i}", t % 4) for i in range(4) for t in range(50)]
    spark.createDataFrame(rows + rows[:20], SCREEN_SCHEMA).repartition(3).write.parquet(source)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several tasks for few rows
    try:
        start_screen_ingest(spark, source, roster, str(out), str(tmp_path / "progress")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.device_id, r.timestamp) for r in read_ingested(spark, str(out)).collect()) == sorted((d, t) for t, d, _ in rows)
    assert [len(list(p.rglob("*.parquet"))) for p in out.glob("pid=*")] == [1] * 4
