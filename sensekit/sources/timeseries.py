"""Reading sensor rows from exported time-series measurements.

A time-series store exports each measurement as a folder of CSV files with
a header (one column per field, plus the device and the time). Fields are
sparse: a point may carry some fields and not others, so rows with every
requested value field empty carry no reading and are dropped. When the
export lacks a requested column the result is an empty table with the
requested columns, as a query for an unknown field returns nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

KEY_COLUMNS = ("timestamp", "device_id")


def read_timeseries_export(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    devices: DataFrame | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Requested ``columns`` of the measurement exported under ``path``, without all-empty readings.

    ``schema`` types the files (else every column is read as text);
    ``devices`` (with ``device_id``) keeps only rows of those devices.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    raw = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        empty = StructType([StructField(c, StringType()) for c in columns])
        return spark.createDataFrame([], empty)
    values = [c for c in columns if c not in KEY_COLUMNS]
    rows = raw.select(*columns)
    if values:
        rows = rows.dropna(how="all", subset=values)
    if devices is not None and "device_id" in columns:
        rows = rows.join(devices.select("device_id").distinct(), "device_id", "left_semi")
    return rows.select(*columns)
