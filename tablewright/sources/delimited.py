"""Delimited text without header, quoting or trimming, parsed with column expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
)

from tablewright.functions.conversion import Conversion, first_conversion_error
from tablewright.functions.numbers import (
    INTEGER_PATTERN,
    integer_range_pattern,
    parse_integer,
)
from tablewright.functions.sqltext import literal, quoted
from tablewright.functions.text import split_fields
from tablewright.plans.lineage import with_column_no_inline
from tablewright.schema import Columns, as_struct, type_sql

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited text format with one integer or string field per column.

    An integer field contains an optional minus sign and ASCII digits, or the null token if the column
    is nullable. String fields are kept verbatim, even if they equal the null token. The methods take a
    batch or streaming DataFrame with the raw text in a ``line`` column.
    """

    columns: Columns
    separator: str = ","
    null_token: str = "NA"

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or self.separator in f"-0123456789{self.null_token}"
        ):
            raise ValueError(
                "the separator must be one character that no integer field can hold"
            )

    def is_valid(self) -> Column:
        """Validate the whole line with a single regex, so filtering requires no splitting or casting."""
        *leading_patterns, last_pattern = (
            self._field_pattern(field) for field in self._fields()
        )
        separator = re.escape(self.separator)
        line_pattern = (
            "".join(f"(?>(?:{pattern}){separator})" for pattern in leading_patterns)
            + f"(?:{last_pattern})"
        )
        return col("line").rlike(rf"\A{line_pattern}\z")

    def parse(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and typed fields of valid lines. Use ``rejects`` for invalid lines."""
        return self._typed(self._split(lines.filter(self.is_valid())), "_fields", keep)

    def parse_leniently(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse every line, setting missing or malformed fields to null and ignoring extra fields."""
        integers_only = transform(
            "_fields", lambda field: when(field.rlike(INTEGER_PATTERN), field)
        )
        validated_fields = when(self.is_valid(), col("_fields")).otherwise(
            integers_only
        )
        return self._typed(
            self._split(lines).withColumn("_checked", validated_fields),
            "_checked",
            keep,
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return invalid lines with ``field_count``, ``reason`` and the ``column_name`` that failed validation."""
        field_count = size("_fields")
        field_count_matches = field_count == len(self._fields())
        return (
            self._split(lines.filter(~self.is_valid()))
            .withColumn(
                "_fault",
                when(field_count_matches, first_conversion_error(self._conversions())),
            )
            .select(
                *map(quoted, lines.columns),
                field_count.alias("field_count"),
                coalesce("_fault.reason", lit("field_count")).alias("reason"),
                "_fault.column_name",
            )
        )

    def audit(self, lines: DataFrame) -> DataFrame:
        """Profile values by field position, regardless of how many fields each line has."""
        field = col("field")
        fields_df = lines.select(
            posexplode(split_fields(col("line"), self.separator)).alias(
                "index", "field"
            )
        )
        return (
            fields_df.withColumn("number", parse_integer(field))
            .groupBy((col("index") + 1).alias("field_no"))
            .agg(
                count("*").alias("field_count"),
                count_if(field == "").alias("empty_fields"),
                count_if(field == self.null_token).alias("na_fields"),
                count("number").alias("integer_fields"),
                F.min("number").alias("min_integer"),
                F.max("number").alias("max_integer"),
                F.max(length(field)).alias("max_length"),
            )
        )

    def _fields(self) -> list[StructField]:
        fields = as_struct(self.columns).fields
        for field in fields:
            if field.dataType != StringType() and field.dataType not in _INTEGER_BITS:
                raise TypeError(
                    f"{field.name}: delimited text holds only integer and string columns"
                )
        return fields

    def _field_pattern(self, field: StructField) -> str:
        if field.dataType not in _INTEGER_BITS:
            return f"[^{re.escape(self.separator)}]*+"
        range_pattern = integer_range_pattern(_INTEGER_BITS[field.dataType])
        return (
            f"{re.escape(self.null_token)}|{range_pattern}"
            if field.nullable
            else range_pattern
        )

    def _split(self, lines: DataFrame) -> DataFrame:
        return with_column_no_inline(
            lines, "_fields", split_fields(col("line"), self.separator)
        )

    def _typed(
        self, split_df: DataFrame, integer_source_col: str, keep: Sequence[str]
    ) -> DataFrame:
        """Extract the fields, then cast them. Two projections keep the generated code small enough for the JIT."""
        extract_exprs, cast_exprs = [], []
        for index, field in enumerate(self._fields()):
            name = quoted(field.name)
            if field.dataType in _INTEGER_BITS:
                extract_exprs.append(f"get({integer_source_col}, {index}) AS {name}")
                integer_expr = f"try_cast({name} AS {type_sql(field.dataType)})"
                cast_exprs.append(
                    f"IF({name} = {literal(self.null_token)}, NULL, {integer_expr}) AS {name}"
                )
            else:
                extract_exprs.append(f"get(_fields, {index}) AS {name}")
                cast_exprs.append(name)
        passthrough_cols = [quoted(name) for name in keep]
        return split_df.selectExpr(*passthrough_cols, *extract_exprs).selectExpr(
            *passthrough_cols, *cast_exprs
        )

    def _conversions(self) -> list[Conversion]:
        conversions = []
        for index, field in enumerate(self._fields()):
            source_expr = f"get(_fields, {index})"
            if field.dataType in _INTEGER_BITS:
                source_expr = f"nullif({source_expr}, {literal(self.null_token)})"
            conversions.append(Conversion(source_expr, StringType(), field))
        return conversions
