"""Independent DuckDB reference queries that the tests compare with the shipping jobs' output."""

from __future__ import annotations

from tablewright.jobs.shipping.imports import SHIPPING_COLUMNS

_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def records_sql(lines_table: str, header: list[str]) -> str:
    """Return a WITH clause that parses a table of CSV lines into a ``records`` CTE of valid data rows."""
    return f"""
WITH split AS (
    SELECT [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] AS v
    FROM {lines_table} WHERE regexp_full_match(line || ',', '(?:(?:{_FIELD_PATTERN}),){{{len(header)}}}')),
records AS (
    SELECT v FROM split WHERE v IS DISTINCT FROM {header} AND coalesce(list_max([length(x) FOR x IN v]), 0) <= 4096)
"""


def safe_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}') THEN try_cast({expr} AS {data_type}) END"


def inferred_type_sql(expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN count({safe_cast_sql(expr, data_type)}) THEN '{data_type}'"
        for data_type in _TYPE_PATTERNS
    )
    return f"CASE count({expr}) WHEN 0 THEN 'string' {when_clauses} ELSE 'string' END"


_WITH_RECORDS = records_sql("order_csv", list(SHIPPING_COLUMNS))

TYPED_ORDERS = f"{_WITH_RECORDS} FROM records SELECT " + ", ".join(
    f"{safe_cast_sql(f'v[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(SHIPPING_COLUMNS.items(), start=1)
)

INFERRED_TYPES = _WITH_RECORDS + " UNION ALL ".join(
    f"SELECT {position} AS column_no, '{name}' AS column_name, {inferred_type_sql(f'v[{position}]')} AS data_type, "
    f"count(v[{position}]) AS filled_values FROM records"
    for position, name in enumerate(SHIPPING_COLUMNS, start=1)
)
