"""Python steps over Arrow batches, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_ROWS = 256


def _slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def add_computed(df: DataFrame, name: str, schema: str, inputs: list[str], setup: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """``df`` plus a struct column ``name`` of type ``schema`` (DDL), computed per row from the columns ``inputs``.

    ``setup`` runs once in every task and returns the function of one row's inputs; that function returns a
    tuple in the order of ``schema``. The other columns pass through untouched.
    """
    fields = T.StructType.fromDDL(schema)
    kind = pa.struct(list(to_arrow_schema(fields)))
    columns = df.columns
    out = T.StructType([*df.schema.fields, T.StructField(name, fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for part in _slices(batches):
            rows = zip(*[part.column(columns.index(c)).to_pylist() for c in inputs])
            values = pa.array([dict(zip(fields.names, compute(*row))) for row in rows], kind)
            yield pa.RecordBatch.from_arrays([*part.columns, values], [*columns, name])

    return df.mapInArrow(run, out)


def map_rows(df: DataFrame, schema: str, function: Callable[[Iterator[tuple]], Iterable[tuple]], batch_rows: int = SLICE_ROWS,
             read_rows: int = SLICE_ROWS) -> DataFrame:
    """Rows that ``function`` makes of each task's rows, read one after the other in partition order.

    ``read_rows`` rows are turned into Python values at once: few, where single rows hold megabytes.
    """
    out = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in _slices(batches, read_rows) for row in zip(*[c.to_pylist() for c in part.columns]))
        held: list[tuple] = []
        for made in function(rows):
            held.append(made)
            if len(held) >= batch_rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    return df.mapInArrow(run, out)
