"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.functions.sql import quoted
from playmart.llm.arrays import run_offsets

# Intermediate arrays use about twenty times as much memory as the input text.
SLICE_BYTES = 2**20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains special characters."""
    return col(quoted(name))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to prune other columns and avoid name collisions."""
    text = named(text_column).cast("string")
    return docs.select(named(id_column).alias("doc_id"), text.alias("text"))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Call this on the driver, not inside a task."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    """Build a record batch from named arrays, using the column order and types of ``schema``."""
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}, schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    size: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``size`` bytes in ``column``. Large values are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(run_offsets((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame,
    transform_factory: Callable[[], Callable[[pa.Array], Columns]],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the last column, which holds text, with the columns in ``ddl``, without a shuffle.

    ``transform_factory`` runs once per task and returns a function mapping texts to those columns.
    """
    added_schema = StructType.fromDDL(ddl)
    text_index = len(df.columns) - 1
    added_arrow_schema = to_arrow_schema(added_schema)
    positional_df = _rename_by_position(df)

    def transform_batches(batches):
        transform = transform_factory()
        for batch in slice_batches(batches, text_index, slice_bytes):
            transformed = record_batch(added_arrow_schema, transform(batch[text_index]))
            names = batch.schema.names[:text_index] + added_arrow_schema.names
            yield pa.record_batch(
                batch.columns[:text_index] + transformed.columns, names=names
            )

    output_schema = StructType(
        positional_df.schema.fields[:text_index] + added_schema.fields
    )
    return positional_df.mapInArrow(transform_batches, output_schema).toDF(
        *df.columns[:text_index], *added_schema.names
    )


def filter_by_text(
    df: DataFrame, text_column: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with all columns and no shuffle."""
    text_index = df.columns.index(text_column)
    positional_df = _rename_by_position(df)

    def filter_batches(batches):
        for batch in slice_batches(batches, text_index):
            yield batch.filter(predicate(batch[text_index]))

    return positional_df.mapInArrow(filter_batches, positional_df.schema).toDF(
        *df.columns
    )


def group_into_packets(
    keys: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Return one row per key (as ``address``), with each column's values as a list in input order.

    Shuffling these packed rows costs a few bytes per value, versus dozens with one row per value.
    """
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order]
    offsets = run_offsets(keys)
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return {"address": keys[offsets[:-1]], **list_columns}


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each list in ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each row of a list column."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))
