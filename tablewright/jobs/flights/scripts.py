"""Manage and query flight tables with SQL from multiple applications."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.flights.inputs import CARRIERS, FLIGHT_COLUMNS, FLIGHTS
from tablewright.operators.checks import check_row_counts_match
from tablewright.plans.lineage import materialize
from tablewright.session import create_isolated_session
from tablewright.storage import unique_name
from tablewright.tables.maintenance import compact
from tablewright.tables.table import Table
from tablewright.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

CARRIER_TOTALS = """
SELECT :stage AS stage, totals.uniquecarrier, carrier_name, flight_rows, delay_sum
FROM (SELECT uniquecarrier, count(*) AS flight_rows, sum(arrdelay) AS delay_sum FROM APP.FLIGHTS GROUP BY 1) AS totals
LEFT JOIN APP.CARRIERS USING (uniquecarrier)
"""

CREATE_AIRLINE = """
CREATE TABLE airline (
    yeari INT NOT NULL, monthi INT NOT NULL, dayofmonth INT NOT NULL, deptime INT, arrtime INT,
    uniquecarrier CHAR(6) NOT NULL
) USING column OPTIONS (trim_excess_spaces true)
"""


def client_sql_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same client SQL report before and after the owner appends to, compacts and replaces the table."""
    owner = Warehouse.for_job(spark, "live_tables", DEFAULT_NAMESPACE)
    flights = FLIGHTS.read(spark, data_dir)
    for name, dataset, table_type, df in [
        ("APP.CARRIERS", CARRIERS, "row", CARRIERS.read(spark, data_dir)),
        ("APP.FLIGHTS", FLIGHTS, "column", flights.filter("monthi <= 6")),
    ]:
        owner.detach(name)
        owner.create_table(name, dataset.columns, table_type).append(df)
        owner.detach(name)
    client = Warehouse(create_isolated_session(spark), owner.root.uri)

    def run_report(stage: str) -> DataFrame:
        return materialize(client.sql(CARRIER_TOTALS, {"stage": stage}), spark)

    reports = [run_report("attached")]
    owner.table("APP.FLIGHTS").append(flights.filter("monthi > 6"))
    reports.append(run_report("appended"))
    compact(owner.table("APP.FLIGHTS"))
    reports.append(run_report("compacted"))
    owner.drop_table("APP.FLIGHTS")
    owner.create_table("APP.FLIGHTS", FLIGHT_COLUMNS).append(
        flights.filter("cancelled = 0")
    )
    return reduce(DataFrame.union, [*reports, run_report("replaced")])


def reload_airline(
    warehouse: Warehouse, flights: DataFrame, extra_legs: Sequence[Sequence] = ()
) -> Table:
    """Run a full refresh of the ``airline`` table. Idempotent, including across restarts.

    SQL statements drop and recreate the table, then insert ``extra_legs`` and the first half of the year. The
    second half is loaded with ``Table.append``. Flights whose carrier code is null or too long are filtered out.
    """
    warehouse.sql("DROP TABLE IF EXISTS airline")
    warehouse.sql(CREATE_AIRLINE)
    for leg in extra_legs:
        warehouse.sql("INSERT INTO airline VALUES (?, ?, ?, ?, ?, ?)", leg)

    table = warehouse.table("airline")
    view_name = unique_name("legs")
    legs = flights.filter("length(rtrim(uniquecarrier)) <= 6").select(
        *table.definition.schema.names
    )
    legs.createTempView(view_name)
    try:
        warehouse.sql(
            f"INSERT INTO airline SELECT * FROM {view_name} WHERE monthi <= 6"
        )
    finally:
        warehouse.spark.catalog.dropTempView(view_name)
    table.append(legs.filter("monthi > 6"))
    check_row_counts_match(warehouse.sql("SELECT * FROM airline"), [table.scan()])
    return table
