"""Data quality checks for the flight feed and archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.flights.inputs import (
    DATE_COLUMNS,
    FEED_FORMAT,
    FLIGHT_LINES,
    FLIGHTS,
    LEG_KEY,
    with_delay_bin,
)
from tablewright.operators.checks import symmetric_difference, find_duplicate_keys
from tablewright.operators.joins import lookup_join, filter_by_key_ranges
from tablewright.operators.profiling import profile_key_skew
from tablewright.plans.lineage import materialize


def flight_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected feed lines, each with its rejection reason and first invalid column."""
    return FEED_FORMAT.rejects(FLIGHT_LINES.read(spark, data_dir))


def flight_text_lenient_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed line permissively, setting malformed fields to null."""
    return with_delay_bin(
        FEED_FORMAT.parse_leniently(
            FLIGHT_LINES.read(spark, data_dir), keep=["line_id"]
        )
    )


def delimited_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed by field position, for inspection before loading."""
    return FEED_FORMAT.audit(FLIGHT_LINES.read(spark, data_dir))


def flight_feed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the archive and the feed, limited to dates present in both."""
    sources = FLIGHTS.read(spark, data_dir), FEED_FORMAT.parse(
        FLIGHT_LINES.read(spark, data_dir)
    )
    archive_dates, feed_dates = (df.select(*DATE_COLUMNS).distinct() for df in sources)
    shared_dates = materialize(archive_dates.join(feed_dates, DATE_COLUMNS))
    archive, feed = (
        lookup_join(df, shared_dates, DATE_COLUMNS, "left_semi") for df in sources
    )
    return symmetric_difference(
        filter_by_key_ranges(archive, shared_dates), feed, names=("archive", "feed")
    )


def repeated_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight legs in the archive; ``distinct_reports > 1`` indicates conflicting records."""
    duplicates = find_duplicate_keys(FLIGHTS.read(spark, data_dir), LEG_KEY)
    return duplicates.withColumnsRenamed(
        {"key_rows": "report_rows", "distinct_rows": "distinct_reports"}
    )


def bucket_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of four candidate bucketing keys for the flight table."""
    return profile_key_skew(
        FLIGHTS.read(spark, data_dir),
        ["dayofmonth", "uniquecarrier", "origin", "tailnum"],
    )
