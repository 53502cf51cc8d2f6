"""Identifier and literal quoting for generated SQL expressions.

Per-column expressions are built as SQL strings because each ``Column`` operation is a
call into the JVM, which adds up to seconds on a table with a few hundred columns.
"""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column or table name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
