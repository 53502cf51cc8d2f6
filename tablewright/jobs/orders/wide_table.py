"""Load, describe and profile all columns of the order table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.jobs.orders.inputs import ORDER_COLUMNS, ORDER_DETAILS
from tablewright.operators.profiling import estimate_cardinalities, profile_columns
from tablewright.schema import runtime_schema
from tablewright.tables.table import Table
from tablewright.tables.warehouse import DEFAULT_NAMESPACE, Warehouse, describe_schema


def store_order_details(warehouse: Warehouse, events: DataFrame) -> Table:
    """Create and load ``order_details`` with its declared schema, quarantining rows that exceed length limits."""
    table = warehouse.create_table("order_details", ORDER_COLUMNS)
    table.append(events, quarantine="order_details_rejects")
    return table


def wide_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events with the declared schema and read them back, preserving decimal and timestamp precision."""
    return store_order_details(
        Warehouse.for_job(spark, "wide_load"), ORDER_DETAILS.read(spark, data_dir)
    ).read()


def table_schema_fetch(
    spark: SparkSession, data_dir: str, name: str = "APP.ORDER_DETAILS"
) -> DataFrame:
    """Declare ``app.order_details`` and list its columns, from the JSON that a client gets. No row is copied.

    The declaration must agree with the names and types in the order files.
    """
    actual_schema = spark.read.parquet(
        ORDER_DETAILS.path(data_dir), mergeSchema=True
    ).schema
    expected_schema = runtime_schema(ORDER_COLUMNS)
    if differences := {field.simpleString() for field in actual_schema} ^ {
        field.simpleString() for field in expected_schema
    }:
        raise ValueError(
            f"the order files and their declaration differ in {sorted(differences)}"
        )
    warehouse = Warehouse.for_job(spark, "schema_fetch", DEFAULT_NAMESPACE)
    warehouse.detach("order_details")
    warehouse.create_table("order_details", ORDER_COLUMNS)
    return describe_schema(
        spark, StructType.fromJson(json.loads(warehouse.schema_json(name)))
    )


def wide_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column against its declared type: nulls, empty strings, maximum length and overflows."""
    return profile_columns(ORDER_DETAILS.read(spark, data_dir), ORDER_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column to help choose distribution keys."""
    return estimate_cardinalities(ORDER_DETAILS.read(spark, data_dir))
