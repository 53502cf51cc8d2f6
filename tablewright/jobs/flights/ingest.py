"""Ingest the flight feed incrementally, writing each line exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.functions.numbers import sum_or_zero
from tablewright.jobs.flights.inputs import (
    CARRIERS,
    FEED_FORMAT,
    FLIGHT_LINES,
    BINNED_FLIGHT_COLUMNS,
    with_carrier_name,
    with_delay_bin,
)
from tablewright.operators.ranking import add_row_numbers
from tablewright.session import run_concurrently
from tablewright.sources.text import (
    stream_lines,
    unpack_files,
    with_archived_file_names,
)
from tablewright.storage import work_folder
from tablewright.streaming.replay import StreamReplay
from tablewright.streaming.streams import Streams
from tablewright.tables.table import LoadId
from tablewright.tables.warehouse import Warehouse


def load_new_files(warehouse: Warehouse, folder: str, name: str, run_no: int) -> None:
    """Append the feed files in ``folder`` to the table ``name``, skipping files that are already loaded.

    The table ``<name>_files`` records which run loaded each file, and ``<name>_rejects`` holds the invalid lines.
    An interrupted run is completed by the next one.
    """
    flights = warehouse.create_table(
        name, f"source_file string, {BINNED_FLIGHT_COLUMNS}", if_not_exists=True
    )
    file_log = warehouse.create_table(
        f"{name}_files", "source_file string, run_no int", if_not_exists=True
    )

    def parse_lines(lines: DataFrame) -> DataFrame:
        return with_delay_bin(FEED_FORMAT.parse(lines, keep=["source_file"]))

    def write_batch(lines: DataFrame, load_id: LoadId) -> None:
        writes = [
            lambda: flights.append_parsed(
                lines,
                parse_lines,
                FEED_FORMAT.rejects(lines),
                f"{name}_rejects",
                load_id,
            ),
            lambda: file_log.append(
                lines.select("source_file", lit(run_no)).distinct(), load=load_id
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    streams = Streams(warehouse)
    streams.follow(name, stream_lines(warehouse.spark, folder), write_batch)
    streams.catch_up()


def flight_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``load_new_files`` three times as files arrive; report each file's run number and loaded row count.

    The first run sees the first half of the files by name, the second sees all of them, and the third no new ones.
    """
    lines = FLIGHT_LINES.read(spark, data_dir)
    files = add_row_numbers(lines.select("file_name").distinct(), ["file_name"])
    (midpoint_file,) = (
        files.filter(col("row_no") == (files.count() + 1) // 2)
        .agg(F.max("file_name"))
        .first()
    )
    in_first_half = col("file_name") <= lit(midpoint_file)

    warehouse = Warehouse.for_job(spark, "incremental_load")
    landing_dir = work_folder(spark, "inbox").uri
    unpack_files(lines.filter(in_first_half), landing_dir)
    load_new_files(warehouse, landing_dir, "flights", run_no=1)
    unpack_files(lines.filter(~in_first_half), landing_dir)
    load_new_files(warehouse, landing_dir, "flights", run_no=2)
    load_new_files(warehouse, landing_dir, "flights", run_no=3)

    row_counts = warehouse.read("flights").groupBy("source_file").count()
    parts = with_archived_file_names(
        warehouse.read("flights_files").join(row_counts, "source_file", "left"), files
    )
    return parts.groupBy("file_name", "run_no").agg(
        sum_or_zero("count").alias("stored_rows")
    )


def stream_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table with delay bin and carrier name, resuming after a restart; return its rows."""
    warehouse = Warehouse.for_job(spark, "feed_stream")
    table = warehouse.create_table(
        "flights", f"line_id bigint, {BINNED_FLIGHT_COLUMNS}, carrier_name string"
    )

    def parse_lines(lines: DataFrame) -> DataFrame:
        flights = with_delay_bin(FEED_FORMAT.parse(lines, keep=["line_id"]))
        return with_carrier_name(flights, CARRIERS.read(spark, data_dir))

    def write_batch(lines: DataFrame, load_id: LoadId) -> None:
        table.append_parsed(
            lines, parse_lines, FEED_FORMAT.rejects(lines), "flights_rejects", load_id
        )

    replay = StreamReplay(FLIGHT_LINES.read(spark, data_dir), arrival=col("line_id"))
    streams = Streams(warehouse)
    streams.follow("feed", replay.stream(), write_batch)
    replay.play(streams.catch_up)
    return table.read()
