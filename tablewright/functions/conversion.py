"""SQL expressions that cast values to a target column's type and detect conversion errors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    VarcharType,
)

from tablewright.functions.numbers import INTEGER_PATTERN
from tablewright.functions.sqltext import literal
from tablewright.schema import is_bounded_text, runtime_type, type_sql


@dataclass(frozen=True)
class Conversion:
    """Conversion of the SQL expression ``source`` from ``source_type`` to the type of the ``target`` column.

    With ``trim_excess_spaces``, trailing spaces beyond the declared length are trimmed, as in standard SQL.
    Otherwise they count toward the length limit, and strings are never truncated.
    """

    source: str
    source_type: DataType
    target: StructField
    trim_excess_spaces: bool = False
    allow_empty_text: bool = True

    def value(self) -> str:
        """Return a SQL expression for the converted value, which is null if the source cannot be converted."""
        expr = self._cast()
        declared_type = self.target.dataType
        if self._parses_integer():
            expr = f"CASE WHEN {self._looks_like_integer()} THEN {expr} END"
        elif isinstance(declared_type, CharType):
            expr = f"rpad({expr}, {declared_type.length}, ' ')"
        elif isinstance(declared_type, VarcharType) and self.trim_excess_spaces:
            expr = f"rpad(rtrim({expr}), least(length({expr}), {declared_type.length}), ' ')"
        return expr

    def value_or_error(self, message: str) -> str:
        """Like ``value``, but invalid values raise an error with ``message``, the reason and the column name."""
        error_cases = [
            f"WHEN {condition} THEN raise_error({literal(f'{message}{reason} in column {self.target.name}.')})"
            for reason, condition in self.faults()
        ]
        return (
            f"CASE {' '.join(error_cases)} ELSE {self.value()} END"
            if error_cases
            else self.value()
        )

    def faults(self) -> Iterator[tuple[str, str]]:
        """Yield ``(reason, SQL condition)`` for each possible conversion error, in order of precedence."""
        if not self.target.nullable:
            yield "required_null", f"{self.source} IS NULL"
        cast_failed = f"{self.source} IS NOT NULL AND {self._cast()} IS NULL"
        if self._parses_integer():
            yield "not_integer", f"NOT {self._looks_like_integer()}"
            yield "overflow", cast_failed
        elif self._changes_type():
            yield "not_convertible", cast_failed
            if self._may_round():
                comparison_type = (
                    "double"
                    if isinstance(self.source_type, StringType)
                    else type_sql(self.source_type)
                )
                converted, original = (
                    f"try_cast({expr} AS {comparison_type})"
                    for expr in (self._cast(), self.source)
                )
                yield "lost_fraction", f"{converted} IS DISTINCT FROM {original}"
        if not self.allow_empty_text and self._target_type() == "string":
            yield "empty_text", f"{self._cast()} = ''"
        if is_bounded_text(self.target.dataType):
            text = f"rtrim({self._cast()})" if self.trim_excess_spaces else self._cast()
            yield "too_long", f"length({text}) > {self.target.dataType.length}"

    def _target_type(self) -> str:
        return type_sql(runtime_type(self.target.dataType))

    def _changes_type(self) -> bool:
        return type_sql(self.source_type) != self._target_type()

    def _cast(self) -> str:
        return (
            f"try_cast({self.source} AS {self._target_type()})"
            if self._changes_type()
            else self.source
        )

    def _parses_integer(self) -> bool:
        return isinstance(self.source_type, StringType) and isinstance(
            self.target.dataType, IntegralType
        )

    def _may_round(self) -> bool:
        has_fraction = isinstance(self.source_type, FractionalType | StringType)
        return has_fraction and isinstance(
            self.target.dataType, IntegralType | DecimalType
        )

    def _looks_like_integer(self) -> str:
        return f"({self.source} RLIKE {literal(INTEGER_PATTERN)})"


def first_conversion_error(conversions: Sequence[Conversion]) -> Column:
    """Return ``struct<reason, column_name>`` for the first column that fails conversion, or null if none fails."""
    cases = [
        f"WHEN {condition} THEN "
        f"named_struct('reason', {literal(reason)}, 'column_name', {literal(conversion.target.name)})"
        for conversion in conversions
        for reason, condition in conversion.faults()
    ]
    if not cases:
        return lit(None).cast("struct<reason: string, column_name: string>")
    return F.expr(f"CASE {' '.join(cases)} END")
