"""Conversions that interpret ``timestamp_ntz`` values as UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, unix_seconds

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc_instant(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a ``timestamp``, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH)).cast("decimal(20,6)"))


def to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return unix_seconds(to_utc_instant(timestamp_ntz))
