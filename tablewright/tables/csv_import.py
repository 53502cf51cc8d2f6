"""Import a directory of CSV files with arbitrary columns into a table with an inferred schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct

from tablewright.functions.numbers import sum_or_zero
from tablewright.functions.sqltext import quoted
from tablewright.operators.inference import cast_to_inferred_types
from tablewright.plans.lineage import intermediate_results
from tablewright.session import run_concurrently
from tablewright.sources.csv import CsvFiles
from tablewright.tables.table import Table
from tablewright.tables.warehouse import TableExists, Warehouse

SOURCE_TEXT = "source_text"


def register_csv(
    warehouse: Warehouse,
    source_dir: str,
    name: str,
    *,
    header: Sequence[str] | None = None,
    null_token: str = "",
    max_chars: int = 4096,
    keep_text: bool = False,
) -> Table:
    """Create the table ``name`` from CSV files, with column names from the header and types inferred from all rows.

    Malformed, empty and oversized lines go to the table ``<name>_rejects``. Type inference drops leading zeros,
    and a single outlier can widen an ID column to double and lose precision; ``keep_text`` adds a
    ``source_text`` struct with the raw value of every field. The files are parsed only once.
    """
    if warehouse.exists(name):
        raise TableExists(warehouse.qualify(name))
    with intermediate_results():
        files = CsvFiles(
            warehouse.spark, source_dir, header, max_chars, null_token
        ).parsed_once()
        raw_df = files.records()
        raw_columns = [struct("*").alias(SOURCE_TEXT)] if keep_text else []
        writes = [
            lambda: warehouse.append(
                name, raw_df.select(*cast_to_inferred_types(raw_df), *raw_columns)
            ),
            lambda: warehouse.append(f"{name}_rejects", files.rejects()),
        ]
        return run_concurrently(warehouse.spark, writes)[0]


def import_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Profile a ``register_csv`` table: type, non-null and distinct counts per column, plus row and reject totals."""
    df = warehouse.read(name).drop(SOURCE_TEXT)
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    value_exprs = [
        f"string({quoted(column)}{' + 0D' if dtype == 'double' else ''})"
        for column, dtype in df.dtypes
    ]
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (position, value)"
    ).filter("value IS NOT NULL")
    counts_df = (
        unpivoted_df.groupBy((col("position") + 1).alias("column_no"), "value")
        .count()
        .groupBy("column_no")
        .agg(
            sum_or_zero("count").alias("filled_values"),
            count("*").alias("distinct_values"),
        )
    )
    totals = run_concurrently(
        warehouse.spark, [df.count, warehouse.read(f"{name}_rejects").count]
    )
    columns_df = warehouse.describe(name).filter(col("column_name") != SOURCE_TEXT)
    return (
        columns_df.join(counts_df, "column_no", "left")
        .fillna(0)
        .select(
            lit(name).alias("table_name"),
            "column_name",
            "data_type",
            "filled_values",
            "distinct_values",
        )
        .withColumn("table_rows", lit(totals[0]).cast("bigint"))
        .withColumn("set_aside_lines", lit(totals[1]).cast("bigint"))
    )
