"""Apply vectorized functions in Spark tasks, on row slices with a bounded amount of text.

Each function takes one Arrow array per input column and returns one array or list per output column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from contextvars import copy_context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema

import tablewright
from tablewright.llm.arrays import slice_by_weight
from tablewright.plans.lineage import intermediate_results, materialize
from tablewright.schema import Columns, runtime_schema
from tablewright.session import scoped_settings
from tablewright.storage import unique_name

ArrayFunction = Callable[..., Sequence]

# Processing a slice takes roughly 20x its text size in memory. A text above this limit gets its own slice.
SLICE_BYTES = 2 << 20

# Pickle functions and models by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(tablewright)


def add_computed_columns(
    rows: DataFrame,
    input_cols: Sequence[Column | str],
    function: ArrayFunction,
    columns: Columns,
) -> DataFrame:
    """Add the ``columns`` that ``function`` computes for each row. Only ``input_cols`` are serialized to Python."""
    schema = runtime_schema(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in iter_text_slices(batch.flatten()):
                yield to_record_batch(function(*arrays), arrow_schema).to_struct_array()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it again there.
    compute_udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_name("result")
    computed_df = rows.withColumn(result_col, compute_udf(struct(*input_cols)))
    return (
        computed_df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)
    )


def map_slices(rows: DataFrame, function: ArrayFunction, columns: Columns) -> DataFrame:
    """Apply ``function`` to each slice of rows, producing any number of output rows."""
    schema = runtime_schema(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in iter_text_slices(batch.columns):
                yield to_record_batch(function(*arrays), arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def store(rows: DataFrame, rows_per_batch: int | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and delete its shuffle files from the executors."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with scoped_settings(rows.sparkSession, cleanup_conf), limit_arrow_batch_size(
        rows.sparkSession, rows_per_batch
    ):
        return materialize(rows)


def limit_arrow_batch_size(
    spark: SparkSession, rows: int | None = None
) -> AbstractContextManager:
    """Limit Arrow batches to roughly one slice, or to a row count if ``rows`` is given.

    Prefer a row count for small rows, where tracking the byte size doubles the cost per row.
    """
    byte_limits = {"maxBytesPerBatch": SLICE_BYTES * 9 // 10}
    limits = (
        {"maxRecordsPerBatch": rows, "maxBytesPerBatch": 2**31 - 1}
        if rows
        else byte_limits
    )
    return scoped_settings(
        spark,
        {f"spark.sql.execution.arrow.{key}": limit for key, limit in limits.items()},
    )


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``build_df``, then delete its intermediate results."""
    outer_context = copy_context()
    with intermediate_results():
        return outer_context.run(store, build_df())


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_text_slices(arrays: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split rows into size-bounded slices. Invalid UTF-8, which Spark allows, is replaced with U+FFFD."""
    arrays, row_bytes = list(map(_sanitize_utf8, arrays)), np.zeros(
        len(arrays[0]), np.int64
    )
    for array in arrays:
        if array.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(array).fill_null(0).to_numpy()
    return (
        [array[chunk] for array in arrays]
        for chunk in slice_by_weight(row_bytes, SLICE_BYTES)
    )


def _sanitize_utf8(array: pa.Array) -> pa.Array:
    try:
        if array.type in (pa.string(), pa.large_string()):
            array.validate(full=True)
        return array
    except pa.ArrowInvalid:
        raw_values = array.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                None if value is None else value.decode(errors="replace")
                for value in raw_values
            ],
            array.type,
        )
