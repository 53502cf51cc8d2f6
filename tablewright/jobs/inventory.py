"""Row count and storage checks across all data domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.flights.inputs import CARRIERS, FLIGHTS
from tablewright.jobs.offers.catalog import PARTSUPP
from tablewright.jobs.orders.inputs import ORDER_DETAILS
from tablewright.jobs.posts.inputs import POSTS
from tablewright.tables.maintenance import compact, storage_report
from tablewright.tables.warehouse import Warehouse

MAIN_DATASETS = [FLIGHTS, ORDER_DETAILS, PARTSUPP, POSTS]

# DuckDB reference query for table_row_counts, used by the tests.
ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{dataset.name}' AS table_name, count(*) AS row_count FROM {dataset.name}"
    for dataset in MAIN_DATASETS
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the main datasets as tables and return each table's row count as a post-load check."""
    warehouse = Warehouse.for_job(spark, "row_counts")
    for dataset in MAIN_DATASETS:
        warehouse.register_dataset(dataset, data_dir)
    return warehouse.row_counts([dataset.name for dataset in MAIN_DATASETS])


def table_storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three tables, restart, compact one and drop another, then restart again and return a storage report."""
    warehouse = Warehouse.for_job(spark, "storage_audit")
    flights = FLIGHTS.read(spark, data_dir)
    for predicate in ("monthi <= 6", "monthi > 6"):
        warehouse.append("flights", flights.filter(predicate))
    for dataset in (PARTSUPP, CARRIERS):
        warehouse.append(dataset.name, dataset.read(spark, data_dir))

    restarted_warehouse = warehouse.restarted()
    compact(restarted_warehouse.table("flights"))
    restarted_warehouse.drop_table("partsupp")
    return storage_report(restarted_warehouse.restarted())
