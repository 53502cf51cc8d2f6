"""Schema-enforced tables, validated loads and streaming tables on plain PySpark."""

from tablewright.session import build_session
from tablewright.streaming.converters import register_converter
from tablewright.streaming.streams import Streams
from tablewright.tables.conform import LoadRefused
from tablewright.tables.table import LoadId, Table
from tablewright.tables.warehouse import TableExists, Warehouse

__all__ = [
    "LoadId",
    "LoadRefused",
    "Streams",
    "Table",
    "TableExists",
    "Warehouse",
    "build_session",
    "register_converter",
]
