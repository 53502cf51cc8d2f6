"""Apply user-defined Python functions to rows, transferring input and output as Arrow batches.

Input records are dicts keyed by column name. Results are dicts keyed by column name or tuples in column order.
Select the required columns first, since Spark cannot push column pruning through Python code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

import tablewright
from tablewright.schema import Columns, runtime_schema

Record = dict[str, Any]
Result = Record | tuple

RESULTS_PER_BATCH = 10_000

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tablewright)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[Record], Any], Iterable[Result]],
    columns: Columns,
    set_up: Callable[[], Any] = lambda: None,
) -> DataFrame:
    """Call ``function(records, set_up())`` once per partition. It may return any number of output rows."""
    schema = runtime_schema(columns)
    result_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(map(_batch_to_records, batches))
        results = iter(function(records, set_up()))
        while chunk := list(islice(results, RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, result_type))

    return rows.mapInArrow(process_partition, schema)


def map_records(
    rows: DataFrame, function: Callable[[Record], Result], columns: Columns
) -> DataFrame:
    """Map each record to exactly one output row."""
    return map_partitions(rows, lambda records, _: map(function, records), columns)


def flat_map_records(
    rows: DataFrame, function: Callable[[Record], Iterable[Result]], columns: Columns
) -> DataFrame:
    """Map each record to zero or more output rows."""
    return map_partitions(
        rows,
        lambda records, _: (row for record in records for row in function(record)),
        columns,
    )


def _batch_to_records(batch: pa.RecordBatch) -> list[Record]:
    names = batch.schema.names
    return [
        dict(zip(names, row, strict=True))
        for row in zip(*map(_values, batch.columns), strict=True)
    ]


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Integers and strings convert about 3x faster via pandas than per element."""
    if pa.types.is_integer(column.type) or pa.types.is_string(column.type):
        return column.to_pandas(integer_object_nulls=True).tolist()
    return column.to_pylist()
