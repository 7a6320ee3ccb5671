"""Apply Python functions to full texts inside Spark tasks, in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 1 << 19
_ROW_BYTES = 64


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def _to_pylist(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        return list(column.to_numpy(zero_copy_only=False))
    return column.to_pylist()


def text_slices(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    """Yield the columns as Python lists, in slices of about ``SLICE_BYTES`` of the first column."""
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    row_sizes = (
        length_func(columns[0]).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    slice_starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // SLICE_BYTES, prepend=-1)
    )
    for start, end in pairwise([*slice_starts, len(row_sizes)]):
        yield [_to_pylist(column[start:end]) for column in columns]


def record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over a DataFrame whose first column holds texts or token ids.

    For each slice of rows, ``func`` receives one list per column, with array values as NumPy
    arrays. It may return any number of rows.
    """
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in text_slices(batch.columns):
                yield record_batch(list(func(*columns)), output_schema)

    return df.mapInArrow(map_batches, schema)


def text_column(func: Callable[[list[bytes]], Iterable], data_type: str) -> Column:
    """Compute one value per ``text`` with a batched Arrow UDF. Other columns stay in the JVM."""
    output_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(list(func(*columns)), output_type)
            for columns in text_slices([texts])
        ]
        return pa.chunked_array(chunks, output_type).combine_chunks()

    return arrow_udf(apply, data_type)(utf8())


class PerWorker[Built]:
    """An object built once per Python worker from a broadcast string and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[str], Built], source: str
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
