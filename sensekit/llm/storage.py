"""Intermediate tables of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_path


# Rows of several megabytes: sizes are checked after every row, not after a hundred, so neither writing nor reading holds many.
WIDE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def stored(df: DataFrame, name: str, **options: int) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there.

    What follows reads the files instead of computing ``df`` again, survives the
    loss of executors, and joins see the table's real size: small tables are
    broadcast and skewed partitions are split. ``options`` go to the writer.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
