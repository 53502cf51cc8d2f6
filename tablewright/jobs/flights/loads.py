"""Load flights from Parquet and text into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from tablewright.jobs.flights.inputs import (
    BUCKETS_BY_DAY,
    FEED_FORMAT,
    FLIGHT_LINES,
    FLIGHTS,
    LEG_KEY,
    BINNED_FLIGHT_COLUMNS,
    with_delay_bin,
)
from tablewright.operators.checks import check_row_counts_match
from tablewright.operators.joins import anti_join
from tablewright.operators.ranking import top_n_per_group
from tablewright.plans.lineage import materialize
from tablewright.sources.text import read_lines, unpack_files
from tablewright.tables.merge import upsert
from tablewright.tables.table import Table
from tablewright.tables.warehouse import Warehouse

ARCHIVE_COLUMNS = BINNED_FLIGHT_COLUMNS.replace(" string", " varchar(20)")


def load_flights(warehouse: Warehouse, path: str, name: str) -> Table:
    """Add the delay bin to the flights at ``path`` and append them to a table, creating it if needed.

    A path ending in ``.parquet`` is read as Parquet, any other as feed text. Invalid lines are quarantined in
    the table ``<name>_rejects``.
    """
    table = warehouse.create_table(name, BINNED_FLIGHT_COLUMNS, if_not_exists=True)
    if path.rstrip("/").endswith(".parquet"):
        table.append(with_delay_bin(warehouse.spark.read.parquet(path)))
    else:
        lines = read_lines(warehouse.spark, path)
        rejects = FEED_FORMAT.rejects(lines)
        table.append_parsed(
            lines,
            lambda df: with_delay_bin(FEED_FORMAT.parse(df)),
            rejects,
            f"{name}_rejects",
        )
    return table


def merge_feed(archive: Table, lines: DataFrame) -> None:
    """Upsert the latest valid feed record for each flight leg, replacing any existing rows for that leg."""
    updates = FEED_FORMAT.parse(lines, keep=["line_id"]).withColumn(
        "came_from", lit("feed")
    )
    latest = top_n_per_group(updates, LEG_KEY, [desc("line_id")], 1)
    upsert(archive, latest.selectExpr(*archive.definition.schema.names), LEG_KEY)


def flight_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's text files into a new columnar table, quarantining invalid lines, and return its rows."""
    folder = unpack_files(FLIGHT_LINES.read(spark, data_dir))
    return load_flights(Warehouse.for_job(spark, "text_load"), folder, "flights").read()


def flight_parquet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the archive into seven buckets by day of month, and return the stored rows.

    String columns have a length limit; rows that exceed it are quarantined rather than truncated.
    """
    warehouse = Warehouse.for_job(spark, "parquet_load")
    flights = FLIGHTS.read(spark, data_dir)
    table = warehouse.create_table(
        "flights", ARCHIVE_COLUMNS, options=BUCKETS_BY_DAY, if_not_exists=True
    )
    table.append(with_delay_bin(flights), quarantine="flights_rejects")
    check_row_counts_match(flights, [table.read(), warehouse.read("flights_rejects")])
    return table.read()


def flight_load_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and the feed into one table with ``load_flights``, and return monthly totals."""
    warehouse = Warehouse.for_job(spark, "mixed_load")
    for path in (
        FLIGHTS.path(data_dir),
        unpack_files(FLIGHT_LINES.read(spark, data_dir)),
    ):
        load_flights(warehouse, path, "flights")
    return (
        warehouse.read("flights")
        .groupBy("yeari", "monthi")
        .agg(
            count("*").alias("flight_rows"),
            count("arrdelay").alias("delay_rows"),
            F.sum("arrdelay").alias("delay_sum"),
            F.sum("arrdelayslot").alias("slot_sum"),
        )
    )


def flight_text_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only feed files with no invalid lines, and report validation results and loaded row counts per file."""
    lines = FLIGHT_LINES.read(spark, data_dir)
    validation_results = materialize(
        lines.withColumn("invalid_id", when(~FEED_FORMAT.is_valid(), col("line_id")))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count("invalid_id").alias("invalid_lines"),
            F.min("invalid_id").alias("first_invalid_line_id"),
        )
    )
    valid_file_lines = anti_join(
        lines, validation_results.filter("invalid_lines > 0"), ["file_name"]
    )
    flights = with_delay_bin(FEED_FORMAT.parse(valid_file_lines, keep=["file_name"]))
    table = Warehouse.for_job(spark, "strict_load").append("flights", flights)
    row_counts = table.read().groupBy("file_name").agg(count("*").alias("stored_rows"))
    return validation_results.join(row_counts, "file_name", "left").fillna(
        {"stored_rows": 0}
    )


def flight_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, upsert the feed into it, and return the rows tagged with their source.

    The table is partitioned by year and month, so the merge rewrites only the partitions present in the feed.
    """
    flights = FLIGHTS.read(spark, data_dir).withColumn("came_from", lit("archive"))
    reordered_df = flights.selectExpr("* EXCEPT (yeari, monthi)", "yeari", "monthi")
    warehouse = Warehouse.for_job(spark, "feed_merge")
    archive = warehouse.create_table(
        "flights", reordered_df.schema, options={"folder_by": "yeari, monthi"}
    )
    archive.append(reordered_df)
    merge_feed(archive, FLIGHT_LINES.read(spark, data_dir))
    return archive.read().selectExpr(*flights.columns)
