"""Maintenance jobs for flight tables: constraints, bucketing and compaction."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tablewright.functions.numbers import sum_or_zero
from tablewright.jobs.flights.inputs import (
    BUCKETS_BY_DAY,
    DATE_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHTS,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.profiling import profile_columns
from tablewright.session import run_concurrently
from tablewright.sources.records import from_rows
from tablewright.tables.conform import LoadRefused
from tablewright.tables.maintenance import bucket_sizes, compact, count_rows_by_bucket
from tablewright.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

SCHEDULE_COLUMNS = """
    yeari int NOT NULL, monthi int NOT NULL, dayofmonth int NOT NULL, deptime int, arrtime int,
    uniquecarrier string NOT NULL
"""


def append_in_stages(
    warehouse: Warehouse, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Append named batches to the ``flights`` table in order, continuing if a batch is rejected.

    Returns one row per ``stage`` with its ``failure`` message, if any, and the table's control totals after it.
    """
    table = warehouse.create_table("flights", FLIGHT_COLUMNS, if_not_exists=True)
    report = []
    for stage, flights in batches.items():
        failure = None
        try:
            table.append(flights)
        except LoadRefused as exc:
            failure = str(exc)
        report.append(
            (
                stage,
                failure,
                *table.read().agg(count("*"), sum_or_zero("distance")).first(),
            )
        )
    return from_rows(
        warehouse.spark,
        report,
        "stage string, failure string, visible_rows bigint, distance_sum bigint",
    )


def table_bucket_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights bucketed by day of month, and report each day's bucket and that bucket's size."""
    table = Warehouse.for_job(spark, "census").create_table(
        "flights", FLIGHT_COLUMNS, options=BUCKETS_BY_DAY
    )
    table.append(FLIGHTS.read(spark, data_dir))
    counts = count_rows_by_bucket(table, ["dayofmonth"]).selectExpr(
        "dayofmonth", "stored_rows AS key_rows", "bucket_id"
    )
    return lookup_join(counts, bucket_sizes(table), ["bucket_id"])


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a bucketed table in monthly batches and compact it; return daily totals and before/after file counts."""
    table = Warehouse.for_job(spark, "compaction").create_table(
        "flights", FLIGHT_COLUMNS, options=BUCKETS_BY_DAY
    )
    flights = FLIGHTS.read(spark, data_dir)
    # The second predicate is logically redundant, but unlike the first it can be pushed down to skip other months.
    monthly_batches = [
        flights.filter(
            f"pmod(monthi, 12) = {month % 12} AND (monthi = {month} OR monthi NOT BETWEEN 1 AND 12)"
        )
        for month in range(1, 13)
    ]
    run_concurrently(spark, [partial(table.append, batch) for batch in monthly_batches])
    compaction_stats = compact(table)
    return (
        table.scan()
        .groupBy(*DATE_COLUMNS)
        .agg(count("*").alias("flight_rows"), F.sum("arrdelay").alias("delay_sum"))
        .withColumn("files_before", lit(compaction_stats.files_before).cast("bigint"))
        .withColumn("files_after", lit(compaction_stats.files_after).cast("bigint"))
    )


def required_columns_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schedule in strict mode; on a NOT NULL violation, retry with the invalid rows quarantined.

    Returns the null count per required column, whether the strict load was rejected, and the stored row count.
    """
    table = Warehouse.for_job(spark, "guard").create_table("schedule", SCHEDULE_COLUMNS)
    schedule = FLIGHTS.read(spark, data_dir).select(*table.definition.schema.names)
    strict_load_failed = False
    try:
        table.append(schedule)
    except LoadRefused as exc:
        log.warning("loading again with a quarantine after: %s", exc)
        strict_load_failed = True
        table.append(schedule, quarantine="schedule_rejects")
    required_df = schedule.select(*table.definition.required_columns)
    return profile_columns(required_df, required_df.schema).select(
        "column_name",
        "null_rows",
        lit(strict_load_failed).alias("strict_refused"),
        lit(table.count()).cast("bigint").alias("stored_rows"),
    )


def char_varchar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store carrier and aircraft codes as ``char(6)`` and ``varchar(20)``; count the flights per pair."""
    fleet = Warehouse.for_job(spark, "codes").create_table(
        "fleet",
        "uniquecarrier char(6), tailnum varchar(20)",
        options={"trim_excess_spaces": True},
    )
    fleet.append(
        FLIGHTS.read(spark, data_dir).select("uniquecarrier", "tailnum"),
        quarantine="fleet_rejects",
    )
    return (
        fleet.scan()
        .groupBy("uniquecarrier", "tailnum")
        .agg(count("*").alias("flight_rows"))
    )
