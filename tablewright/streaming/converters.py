"""Registry of named converters that transform messages into table rows.

A converter maps a DataFrame of messages to a DataFrame with zero or more rows per message. The same converter
works for streaming and batch loads. It flags an invalid message with a non-null ``reject_reason``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tablewright.operators.mapping import Record, Result, flat_map_records
from tablewright.schema import Columns

Converter = Callable[[DataFrame], DataFrame]

REJECT_REASON = "reject_reason"

_converters: dict[str, tuple[Converter, Mapping[str, str]]] = {}


def register_converter(
    name: str, converter: Converter, settings: Mapping[str, str] | None = None
) -> None:
    """Register a converter and its required SQL ``settings`` under ``name``, replacing any existing entry."""
    _converters[name.lower()] = converter, settings or {}


def convert(messages: DataFrame, name: str) -> DataFrame:
    """Apply the converter registered under ``name``. Its session settings stay set because evaluation is lazy."""
    if name.lower() not in _converters:
        raise LookupError(
            f"no converter is named {name!r}; there are {sorted(_converters)}"
        )
    converter, settings = _converters[name.lower()]
    for key, value in settings.items():
        messages.sparkSession.conf.set(key, value)
    return converter(messages)


def make_message_converter(
    function: Callable[[Record], Iterable[Result]], columns: Columns
) -> Converter:
    """Build a converter from a Python function, for logic that cannot be written as column expressions."""
    return partial(flat_map_records, function=function, columns=columns)
