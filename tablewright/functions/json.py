"""JSON parsing and field extraction with strict type checks.

``from_json`` coerces numbers and objects to strings when the schema specifies a string. Parsing to Spark's
variant type preserves each value's JSON type, so type mismatches can be detected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON path of the parsed value within the variant returned by parse_document.
DOCUMENT_ROOT_PATH = "$[0]"


def parse_document(text: Column) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one well-formed JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped as the
    first element of an array and accepted only if the next element is a random sentinel that producers cannot guess.
    """
    sentinel = uuid.uuid4().hex
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{sentinel}"]')))
    return get(
        F.filter(
            F.array(wrapped),
            lambda array: try_variant_get(array, "$[1]", "string") == sentinel,
        ),
        0,
    )


def json_string(document: Column, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, else null."""
    return _get_typed_value(document, path, "STRING", "string")


def json_integer(document: Column, path: str, data_type: str = "bigint") -> Column:
    """Return the value at ``path`` if it is a JSON integer that fits ``data_type``, else null."""
    return _get_typed_value(document, path, "BIGINT", data_type)


def json_array(document: Column, path: str) -> Column:
    """Return the elements of the array at ``path`` as variants, or null if it is not an array."""
    return try_variant_get(document, path, "array<variant>")


def _get_typed_value(
    document: Column, path: str, variant_type: str, data_type: str
) -> Column:
    actual_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(actual_type == variant_type, try_variant_get(document, path, data_type))
