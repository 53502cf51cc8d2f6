"""Create DataFrames from driver-side records, for literal inserts and small reports."""

from __future__ import annotations

import datetime
import decimal
import types
import typing
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tablewright.functions.sqltext import quoted
from tablewright.schema import Columns, as_struct, runtime_type

_SQL_TYPES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    bytes: "binary",
    decimal.Decimal: "decimal(38,18)",
    datetime.date: "date",
    datetime.datetime: "timestamp_ntz",
}


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from positional rows and a schema. A null in a NOT NULL column raises ``ValueError``."""
    schema = StructType(
        [
            StructField(field.name, runtime_type(field.dataType), field.nullable)
            for field in as_struct(columns)
        ]
    )
    struct_array = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(schema))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), schema)


def from_records(
    spark: SparkSession,
    records: Iterable[object],
    record_type: type,
    partitions: int | None = None,
) -> DataFrame:
    """Create a DataFrame from dataclass or named tuple instances, using the schema from ``record_schema``."""
    schema = record_schema(record_type)
    df = from_rows(
        spark,
        ([getattr(record, name) for name in schema.names] for record in records),
        schema,
    )
    return df.repartition(partitions) if partitions else df


def record_schema(record_type: type) -> StructType:
    """Derive a schema from the type hints of a record class.

    A field is nullable only if its type allows ``None``. ``Annotated[int, "int"]`` sets an explicit SQL type.
    """
    hints = typing.get_type_hints(record_type, include_extras=True)
    return as_struct(
        ", ".join(
            f"{quoted(name)} {_field_type_ddl(hint)}" for name, hint in hints.items()
        )
    )


def _field_type_ddl(
    hint: object, sql_type: str | None = None, constraint: str = " NOT NULL"
) -> str:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin is typing.Annotated:
        return _field_type_ddl(type_args[0], type_args[1], constraint)
    if (
        origin in (typing.Union, types.UnionType)
        and len(type_args) == 2
        and types.NoneType in type_args
    ):
        (value_hint,) = (arg for arg in type_args if arg is not types.NoneType)
        return _field_type_ddl(value_hint, sql_type, "")
    if sql_type is None and hint not in _SQL_TYPES:
        raise TypeError(f"no SQL type is known for {hint}; name one with Annotated")
    return (sql_type or _SQL_TYPES[hint]) + constraint
