"""Streaming ingest of screen rows.

Files of raw screen rows arrive in a folder in any order. Each micro-batch
keeps rows of roster phones, attaches ``pid`` and appends only rows not
already in the output table. The stream's progress lives in a checkpoint
folder, so a stopped job restarts where it stopped; each batch writes into its
own ``batch`` partition with dynamic overwrite, so a batch that is retried
after a failure replaces its earlier attempt instead of duplicating it.
Duplicates across batches are removed by an anti join against the output rows
of the same participants and time range, read with partition pruning and
pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.roster import device_owners, participant_devices

SCREEN_SCHEMA = "timestamp long, device_id string, screen_status int"
OUT_COLUMNS = ["pid", "device_id", "timestamp", "screen_status"]


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _append_new_rows(spark: SparkSession, owners: DataFrame, out_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates().join(owners.select("device_id", "pid"), "device_id", "inner").select(*OUT_COLUMNS)
        rows = rows.persist()
        if rows.isEmpty():
            rows.unpersist()
            return
        if _table_exists(spark, out_path):
            span = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
            seen = (
                spark.read.schema(f"{SCREEN_SCHEMA}, pid string, batch long").parquet(out_path)
                .join(rows.select("pid").distinct(), "pid", "left_semi")
                .filter(F.col("timestamp").between(span[0], span[1]))
                .filter(F.col("batch") != batch_id)
                .select(*OUT_COLUMNS)
            )
            rows = rows.join(seen, OUT_COLUMNS, "left_anti")
        # rows of one participant are brought together, so a batch adds few files to each
        (
            rows.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", F.col("pid"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pid", "batch")
            .parquet(out_path)
        )

    return run


def start_screen_ingest(
    spark: SparkSession,
    source: str,
    roster: DataFrame,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``source`` (a folder or glob of parquet files) into ``out_path``."""
    owners = device_owners(participant_devices(roster), "phone")
    reader = spark.readStream.schema(SCREEN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_append_new_rows(spark, owners, out_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """The ingested table without its batch partitions."""
    return spark.read.schema(f"{SCREEN_SCHEMA}, pid string, batch long").parquet(out_path).select(*OUT_COLUMNS)
