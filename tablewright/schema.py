"""Schema utilities for DDL column lists with CHAR/VARCHAR types and NOT NULL constraints."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from tablewright.functions.sqltext import quoted

Columns = StructType | str


def as_struct(columns: Columns) -> StructType:
    """Return a ``StructType`` from a schema or a DDL string such as ``"id INT NOT NULL, code CHAR(6)"``."""
    return (
        columns
        if isinstance(columns, StructType)
        else StructType(list(_parse_fields(columns)))
    )


def is_bounded_text(data_type: DataType) -> bool:
    return isinstance(data_type, CharType | VarcharType)


def runtime_type(data_type: DataType) -> DataType:
    """Return the DataFrame type for a declared type, mapping CHAR and VARCHAR to STRING."""
    return StringType() if is_bounded_text(data_type) else data_type


def runtime_schema(columns: Columns) -> StructType:
    """Return the schema with runtime types, without length limits or NOT NULL constraints."""
    return StructType(
        [
            StructField(field.name, runtime_type(field.dataType))
            for field in as_struct(columns)
        ]
    )


def type_sql(data_type: DataType) -> str:
    """Format a data type as SQL, quoting nested field names and omitting nested nullability."""
    if isinstance(data_type, StructType):
        fields = (
            f"{quoted(field.name)}:{type_sql(field.dataType)}" for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)},{type_sql(data_type.valueType)}>"
    return data_type.simpleString()


@lru_cache(maxsize=256)
def _parse_fields(column_list: str) -> tuple[StructField, ...]:
    parsed = DataType.fromDDL(column_list)
    if not isinstance(parsed, StructType):
        raise ValueError(f"not a column list: {column_list!r}")
    return tuple(parsed.fields)
