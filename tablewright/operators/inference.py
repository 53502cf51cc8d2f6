"""Infer data types for string columns from a full scan, and cast the columns to those types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, coalesce, col, count, lit, when

from tablewright.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    integer_range_pattern,
)
from tablewright.functions.sqltext import literal, quoted
from tablewright.functions.times import DATE_PATTERN
from tablewright.operators.profiling import aggregate_by_column, constant_by_position

# Candidate types, narrowest first, mapped to the regex their values must match.
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "date": DATE_PATTERN,
}

_TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPE_PATTERNS)}


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-null values of each string column, in a single pass."""
    common_types = bit_and(_compatible_types_mask(col("value")))
    candidates = (
        when(common_types.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    return aggregate_by_column(
        df,
        [quoted(name) for name in df.columns],
        (col("position") + 1).alias("column_no"),
        constant_by_position(map(literal, df.columns)).alias("column_name"),
        coalesce(*candidates, lit("string")).alias("data_type"),
        count("value").alias("filled_values"),
    ).drop("position")


def cast_to_inferred_types(df: DataFrame) -> list[Column]:
    """Return expressions that cast each string column to its inferred type."""
    types = {row.column_name: row.data_type for row in infer_types(df).collect()}
    return [
        F.expr(f"CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}")
        for name in df.columns
    ]


def cast_to_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``types``, validating each value individually. Invalid values become null."""
    columns = {name: col(quoted(name)) for name in df.columns}
    casts = {
        name: _try_cast_text(text, types[name])
        for name, text in columns.items()
        if types[name] != "string"
    }
    return df.select(*(expr.alias(name) for name, expr in (columns | casts).items()))


def _compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with ``text``. Range checks use regexes, as failed casts are slow."""
    integer_mask = (
        when(
            text.rlike(rf"\A(?:{integer_range_pattern(32)})\z"),
            _TYPE_BITS["int"] + _TYPE_BITS["bigint"],
        )
        .when(text.rlike(rf"\A(?:{integer_range_pattern(64)})\z"), _TYPE_BITS["bigint"])
        .otherwise(0)
    )
    return (
        when(text.rlike(NUMBER_PATTERN), integer_mask + _TYPE_BITS["double"])
        .when(_try_cast_text(text, "date").isNotNull(), _TYPE_BITS["date"])
        .when(text.isNotNull(), 0)
    )


def _try_cast_text(text: Column, data_type: str) -> Column:
    return when(text.rlike(TYPE_PATTERNS[data_type]), text.try_cast(data_type))
