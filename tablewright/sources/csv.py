"""Strict parsing of external CSV files and lossless CSV export."""

from __future__ import annotations

import copy
import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from tablewright.functions.sqltext import literal, quoted
from tablewright.plans.lineage import materialize, with_column_no_inline
from tablewright.schema import Columns, runtime_schema
from tablewright.sources.text import read_lines
from tablewright.storage import unique_name

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Spark's defaults trim values, escape with backslashes and truncate timestamps to milliseconds.
_LOSSLESS_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Values may contain line breaks, so exported files are not splittable on read.
EXPORTED_ROWS_PER_FILE = 1_000_000


class CsvFiles:
    """A validating reader for CSV files with a header and one record per line.

    Spark's built-in reader tolerates malformed quoting and fails the whole job on one oversized value.
    This reader rejects such lines individually. If ``header`` is omitted, column names are read from
    the first line of a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        header: Sequence[str] | None = None,
        max_chars: int = 4096,
        null_token: str = "",
    ) -> None:
        lines = read_lines(spark, path)
        self.header = list(header or _parse_first_record(lines))
        self._null_token = null_token
        line, values = col("line"), col("_values")
        is_too_long = (octet_length(line) > max_chars) & exists(
            values, lambda v: length(v) > max_chars
        )
        self._lines = with_column_no_inline(
            lines, "_values", _split_record(line)
        ).withColumn(
            "reason",
            when(values.isNull(), "bad_quoting")
            .when(size(values) != len(self.header), "field_count")
            .when(is_too_long, "too_long"),
        )

    def parsed_once(self) -> CsvFiles:
        """Return a copy with the parsed lines materialized, so repeated reads do not reparse the files."""
        materialized = copy.copy(self)
        materialized._lines = materialize(
            self._lines.withColumn("line", expr("IF(reason IS NULL, NULL, line)"))
        )
        return materialized

    def records(self) -> DataFrame:
        """Return valid records as string columns, converting empty values and the null token to null."""
        is_data_row = col("reason").isNull() & (col("_values") != lit(self.header))
        select_exprs = [
            f"IF(_values[{index}] IN ('', {literal(self._null_token)}), NULL, _values[{index}]) AS {quoted(name)}"
            for index, name in enumerate(self.header)
        ]
        return self._lines.filter(is_data_row).selectExpr(*select_exprs)

    def rejects(self) -> DataFrame:
        """Return the lines that failed validation, with a ``reason`` column."""
        return self._lines.filter(col("reason").isNotNull()).drop("_values")


def export_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` to a new folder as RFC 4180 CSV, with nulls as empty fields and empty strings as ``""``."""
    if len(df.columns) == 1 and not df.filter(df[0].isNull()).isEmpty():
        raise ValueError(
            "a null in the only column would be a blank line, which CSV readers skip"
        )
    df.write.options(**_LOSSLESS_DIALECT, maxRecordsPerFile=EXPORTED_ROWS_PER_FILE).csv(
        path, header=header
    )


def exported_csv_options(header: bool = True) -> dict[str, str]:
    """Return the reader options needed to read ``export_csv`` output losslessly."""
    # The reader converts any value equal to nullValue to null, so use a sentinel that is not in the data.
    return {
        **_LOSSLESS_DIALECT,
        "header": str(header),
        "multiLine": "true",
        "nullValue": unique_name("null"),
    }


def read_exported_csv(
    spark: SparkSession, path: str, columns: Columns, header: bool = True
) -> DataFrame:
    """Read CSV files written by ``export_csv``."""
    return (
        spark.read.schema(runtime_schema(columns))
        .options(**exported_csv_options(header))
        .csv(path)
    )


def _parse_first_record(lines: DataFrame) -> list[str]:
    first_row = lines.first()
    if first_row is None:
        raise ValueError("the CSV files have no header line")
    return next(csv.reader([first_row.line]))


def _split_record(line: Column) -> Column:
    """Split a line into unquoted values, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",", -1)).when(
        is_well_formed, transform(fields, unquote)
    )
