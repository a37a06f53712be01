"""Helpers shared by the text operators: Arrow batches of texts and column binding."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that a Python task holds as Python or numpy objects at a time.
SLICE_ROWS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that decoded texts stay few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of each value of column ``name``, from rows that are sorted by it."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            values = table.column(name).to_numpy()
            last = int(np.searchsorted(values, values[-1]))  # this value may go on in the next batch
            if last:
                yield table.slice(0, last)
            held = table.slice(last)
    if held is not None:
        yield held


def texts(column: pa.Array) -> list[str]:
    """The texts of a string column; a null counts as empty."""
    return [x or "" for x in column.to_pylist()]


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; a null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it.

    Lambda bodies of higher-order functions evaluate what they refer to for each element,
    so an array computed outside has to be bound before it is indexed inside.
    """
    return F.transform(F.array(value), body)[0]


def crc_remainder(key: str, modulus: int) -> Column:
    """crc32 of the key's decimal text, modulo ``modulus``: a stable hold-out split (null for a null key)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus
