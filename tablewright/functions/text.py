"""String splitting and concatenation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, split


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line on a literal separator, preserving empty fields, including trailing ones."""
    return split(line, re.escape(separator), -1)


def join_texts(texts: Column, separator: str = ",") -> Column:
    """Concatenate the non-null elements of an array in order; return an empty string for a null or empty array."""
    return concat_ws(separator, texts)
