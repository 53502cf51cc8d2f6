"""Conform incoming rows to a table's schema by matching columns by position, then casting and validating them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tablewright.functions.conversion import Conversion, first_conversion_error
from tablewright.functions.sqltext import quoted
from tablewright.tables.definition import TableDefinition

_SCHEMA_MISMATCH_MESSAGE = "row does not fit the table: "


class LoadRefused(ValueError):
    """Raised when an append encounters a row that violates the table schema. No rows are committed."""


class SchemaConformer:
    """Maps the columns of ``rows`` to a table's schema by position, ignoring their names."""

    def __init__(self, rows: DataFrame, definition: TableDefinition) -> None:
        if len(rows.columns) != len(definition.schema):
            raise ValueError(
                f"the table has {len(definition.schema)} columns, the rows {len(rows.columns)}"
            )
        if len({name.lower() for name in rows.columns}) < len(rows.columns):
            rows = rows.toDF(*definition.schema.names)
        self._rows = rows
        # Disallow empty strings in partition columns, because Spark would read them back as null.
        trim = definition.trims_excess_spaces
        partition_columns = definition.folder_columns
        self._conversions = [
            Conversion(
                quoted(source.name),
                source.dataType,
                target,
                trim,
                allow_empty_text=target.name not in partition_columns,
            )
            for source, target in zip(rows.schema, definition.schema, strict=True)
        ]

    def fitting(self) -> DataFrame:
        """Return the valid rows, cast to the table schema."""
        return self._select(
            self._rows.filter(first_conversion_error(self._conversions).isNull()),
            Conversion.value,
        )

    def misfits(self) -> DataFrame:
        """Return the invalid rows unchanged, with added ``misfit_reason`` and ``misfit_column`` columns."""
        invalid_df = self._rows.withColumn(
            "_fault", first_conversion_error(self._conversions)
        ).filter("_fault IS NOT NULL")
        error_exprs = [
            "_fault.reason AS misfit_reason",
            "_fault.column_name AS misfit_column",
        ]
        return invalid_df.selectExpr("* EXCEPT (_fault)", *error_exprs)

    def all_or_fail(self) -> DataFrame:
        """Return all rows cast to the table schema; the job that writes them fails on the first invalid row."""
        return self._select(
            self._rows,
            lambda conversion: conversion.value_or_error(_SCHEMA_MISMATCH_MESSAGE),
        )

    def _select(
        self, rows: DataFrame, build_expr: Callable[[Conversion], str]
    ) -> DataFrame:
        projections = [
            (build_expr(conversion), quoted(conversion.target.name))
            for conversion in self._conversions
        ]
        if all(expression == name for expression, name in projections):
            return rows
        return rows.selectExpr(
            *(f"{expression} AS {name}" for expression, name in projections)
        )


@contextmanager
def refusing_misfits(table_name: str) -> Iterator[None]:
    """Re-raise job failures caused by ``SchemaConformer.all_or_fail`` as ``LoadRefused``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            _SCHEMA_MISMATCH_MESSAGE + r"(.*?)\. SQLSTATE", str(error)
        ):
            raise LoadRefused(f"{table_name}: {match[1]}") from error
        raise
