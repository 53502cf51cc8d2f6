"""Flight archive, text feed and carrier datasets, plus the constants and helpers shared by all flight jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rtrim

from tablewright.functions.numbers import magnitude_bin
from tablewright.operators.joins import lookup_join
from tablewright.sources.dataset import Dataset
from tablewright.sources.delimited import DelimitedFormat

# Flight leg schema. The column order matches both the archive and the feed.
FLIGHT_COLUMNS = """
    yeari int NOT NULL, monthi int NOT NULL, dayofmonth int NOT NULL, dayofweek int NOT NULL,
    deptime int, crsdeptime int, arrtime int, crsarrtime int, uniquecarrier string, flightnum int,
    tailnum string, actualelapsedtime int, crselapsedtime int, airtime int, arrdelay int, depdelay int,
    origin string, dest string, distance int, taxiin int, taxiout int, cancelled int,
    cancellationcode string, diverted int, carrierdelay int, weatherdelay int, nasdelay int,
    securitydelay int, lateaircraftdelay int
"""
BINNED_FLIGHT_COLUMNS = f"{FLIGHT_COLUMNS}, arrdelayslot int"

FLIGHTS = Dataset("flights", FLIGHT_COLUMNS)
FLIGHT_LINES = Dataset("flight_lines", "line_id bigint, file_name string, line string")
CARRIERS = Dataset("carriers", "uniquecarrier string, carrier_name string")

FEED_FORMAT = DelimitedFormat(FLIGHT_COLUMNS, separator=",", null_token="NA")

DATE_COLUMNS = ["yeari", "monthi", "dayofmonth"]
LEG_KEY = [*DATE_COLUMNS, "uniquecarrier", "flightnum", "tailnum", "crsdeptime"]
BUCKETS_BY_DAY = {"partition_by": "dayofmonth", "buckets": 7}

LATE_MINUTES = 15
DELAY_BIN_MINUTES = 10


def is_late(delay_column: str) -> Column:
    """Check whether a delay is at least ``LATE_MINUTES``; a null delay returns null, which counts as not late."""
    return col(delay_column) >= LATE_MINUTES


def has_known_aircraft() -> Column:
    return ~col("tailnum").isin("", "NA")


def with_delay_bin(flights: DataFrame) -> DataFrame:
    """Add ``arrdelayslot``, the ten-minute bin index of the absolute arrival delay."""
    return flights.withColumn(
        "arrdelayslot", magnitude_bin(col("arrdelay"), DELAY_BIN_MINUTES)
    )


def with_carrier_name(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``carrier_name``, null for unknown codes. Codes are fixed-width, so trailing spaces are ignored."""
    keyed_df = flights.withColumn("_code", rtrim("uniquecarrier"))
    return lookup_join(
        keyed_df,
        carriers.withColumnRenamed("uniquecarrier", "_code"),
        ["_code"],
        "left",
    ).drop("_code")
