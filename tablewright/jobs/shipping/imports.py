"""Infer the schema of the shipping CSV files, register them as a table and export it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.inference import infer_types, cast_to_types
from tablewright.sources.csv import CsvFiles, export_csv, read_exported_csv
from tablewright.sources.dataset import Dataset
from tablewright.sources.text import unpack_files
from tablewright.storage import work_folder
from tablewright.tables.csv_import import SOURCE_TEXT, register_csv
from tablewright.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDER_CSV = Dataset("order_csv", "line_id bigint, file_name string, line string")

# Header columns shared by all files, mapped to the types that consumers of the export expect.
SHIPPING_COLUMNS = {
    "order_id": "bigint",
    "customer_code": "string",
    "employee_id": "int",
    "order_date": "date",
    "shipped_date": "date",
    "ship_via": "int",
    "freight": "double",
    "ship_name": "string",
    "ship_address": "string",
    "postal_code": "string",
    "notes": "string",
}


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all data rows and count its non-null values."""
    return infer_types(
        CsvFiles(
            spark, unpack_files(ORDER_CSV.read(spark, data_dir)), list(SHIPPING_COLUMNS)
        ).records()
    )


def csv_infer_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into a table with an inferred schema, export it without a header, and read the export back.

    Malformed lines go to a quarantine table. Exported values are cast from each field's raw text, so they
    do not depend on the column type inferred from other rows.
    """
    warehouse = Warehouse.for_job(spark, "shipping")
    files = unpack_files(ORDER_CSV.read(spark, data_dir))
    table = register_csv(
        warehouse, files, "orders", header=list(SHIPPING_COLUMNS), keep_text=True
    )
    log.info(
        "%s has %d rows of %s",
        table.name,
        table.count(),
        table.definition.schema.simpleString(),
    )

    typed_df = cast_to_types(table.read().select(f"{SOURCE_TEXT}.*"), SHIPPING_COLUMNS)
    export_path = f"{work_folder(spark, 'shipping_export').uri}/orders"
    export_csv(typed_df, export_path, header=False)
    return read_exported_csv(spark, export_path, typed_df.schema, header=False)
