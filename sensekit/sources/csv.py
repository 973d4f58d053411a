"""Reading sensor rows from CSV exports of a collection server.

Exports quote text with double quotes and escape embedded quotes with a
backslash (never by doubling them). Source column names differ by export,
so the reader renames them to the library's names through a mapping and
keeps only the mapped columns; a source without a mapped column is an
error, since later jobs rely on the full set. Only rows of the given
devices are kept, and an export without rows gives an empty table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping`` (library name -> source name) from ``df`` under the library names."""
    missing = [src for src in mapping.values() if src not in df.columns]
    if missing:
        raise ValueError(f"source lacks columns {missing}")
    return df.select(*[F.col(f"`{src}`").alias(name) for name, src in mapping.items()])


def read_sensor_csv(
    spark: SparkSession,
    path: str,
    mapping: Mapping[str, str],
    devices: DataFrame | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Rows of the CSV files under ``path`` with the mapped columns, for ``devices`` (with ``device_id``) only.

    ``schema`` gives the source columns and types (else all are text).
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", "\\").option("multiLine", True)
    raw = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    rows = conform_columns(raw, mapping)
    if devices is not None:
        rows = rows.join(devices.select("device_id").distinct(), "device_id", "left_semi").select(*mapping)
    return rows
