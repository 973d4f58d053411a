"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are longs and wall clocks are
# TIMESTAMP_NTZ, so the session zone must not shift values; ANSI errors on
# division by zero are avoided by using try_divide everywhere. JSON objects may
# repeat a key.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.sensekit.output.dir`` if set, else from
    ``spark.checkpoint.dir``. Both must name storage every executor can reach.
    """
    for key in ("spark.sensekit.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir (or spark.sensekit.output.dir) to a shared folder"
    )


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of a named output table of the study stored at ``data_dir``.

    Outputs of different input folders never share a location, so one
    study's partitions cannot leak into another's table.
    """
    scope = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sensekit/{scope}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for an intermediate table of this run."""
    return f"{shared_dir(spark)}/sensekit/_work/{name}-{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` reliably so later stages do not recompute it.

    Uses ``checkpoint()`` into the session's checkpoint folder, which survives
    the loss of executors.
    """
    spark = spark or df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
