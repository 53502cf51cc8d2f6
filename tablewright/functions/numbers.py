"""Strict numeric parsing and integer binning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

# Stricter than Spark's casts, which also accept surrounding whitespace, a plus sign and type suffixes.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional minus sign; return null for malformed or out-of-range input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def integer_range_pattern(bits: int) -> str:
    """Return an unanchored regex for the strings that ``parse_integer`` accepts at the given bit width."""
    max_value = str(2 ** (bits - 1) - 1)
    shorter_pattern = f"[0-9]{{1,{len(max_value) - 1}}}"
    same_length_patterns = [
        f"{max_value[:position]}[0-{int(digit) - 1}][0-9]{{{len(max_value) - position - 1}}}"
        for position, digit in enumerate(max_value)
        if digit != "0"
    ]
    return f"-?0*(?:{'|'.join([shorter_pattern, *same_length_patterns, max_value])})|-0*{2 ** (bits - 1)}"


def magnitude_bin(value: Column, width: int) -> Column:
    """Bin an integer by its absolute value in steps of ``width``; nulls map to bin 0."""
    magnitude = F.abs(coalesce(value, lit(0)).cast("bigint"))
    return call_function("div", magnitude, lit(width)).cast("int")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def exact_arithmetic(
    operation: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    """Add or subtract two ``decimal(38,18)`` values, and only then round the result to a double.

    Doubles lose the digits in which close values differ. Spark gives up the last decimal to make room
    for a carry, which narrowing the values by their unused first digit avoids.
    """
    narrowed = operation(
        left.try_cast("decimal(37,18)"), right.try_cast("decimal(37,18)")
    )
    return coalesce(narrowed.cast("double"), operation(left, right).cast("double"))
