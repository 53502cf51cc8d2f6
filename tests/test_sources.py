"""Tests for reading and writing records, text, CSV and JDBC tables. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import datetime
import re
from collections import Counter
from dataclasses import dataclass
from decimal import Decimal
from typing import Annotated, NamedTuple

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tablewright.functions.numbers import integer_range_pattern
from tablewright.plans.summary import PlanSummary
from tablewright.session import scoped_settings
from tablewright.sources.csv import (
    CsvFiles,
    export_csv,
    exported_csv_options,
    read_exported_csv,
)
from tablewright.sources.delimited import DelimitedFormat
from tablewright.sources.jdbc import Database
from tablewright.sources.records import from_records, from_rows, record_schema
from tablewright.sources.text import read_lines, unpack_files, with_archived_file_names
from tablewright.storage import unique_name, work_folder
from tests.awkward_tables import EDGE_CASE_TEXTS, INTEGER_TEXTS
from tests.support import collect_multiset, collect_tuples


@dataclass
class Reading:
    sensor: Annotated[int, "int"]
    value: float | None
    day: datetime.date


class Pair(NamedTuple):
    key: int
    label: Annotated[str | None, "varchar(5)"]


def test_schema_is_derived_from_record_class(spark):
    day = datetime.date(2015, 1, 2)
    readings_df = from_records(
        spark, [Reading(1, None, day), Reading(2, 0.5, day)], Reading, partitions=2
    )
    assert (
        readings_df.schema.toDDL()
        == "sensor INT NOT NULL,value DOUBLE,day DATE NOT NULL"
    )
    assert sorted(collect_tuples(readings_df)) == [(1, None, day), (2, 0.5, day)]
    assert record_schema(Pair).toDDL() == "key BIGINT NOT NULL,label VARCHAR(5)"
    assert from_records(spark, [], Pair).isEmpty()


def test_from_rows_rejects_null_in_non_nullable_column(spark):
    with pytest.raises(ValueError):
        from_rows(spark, [(None,)], "id int NOT NULL")


@pytest.mark.parametrize("bits", [8, 16, 32, 64])
def test_integer_range_pattern_matches_numeric_bounds_check(bits):
    pattern = re.compile(integer_range_pattern(bits))
    bound = 2 ** (bits - 1)
    offsets = [
        digit * 10**exponent for digit in range(-9, 10) for exponent in range(20)
    ]
    for number in {
        boundary + offset for boundary in (-bound, 0, bound) for offset in offsets
    }:
        assert bool(pattern.fullmatch(str(number))) == (-bound <= number < bound)
        assert bool(pattern.fullmatch(f"{number:030}")) == (-bound <= number < bound)


@pytest.mark.parametrize("separator", [",", "|", "\t", ".", "\\", "]", "^"])
def test_delimited_format_matches_reference_parser(spark, separator):
    def parse_int(text):
        return (
            int(text)
            if text and re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )

    lines = [
        separator.join([a, b, c])
        for a in INTEGER_TEXTS
        for b in ("", "NA", '"')
        for c in ("1", "NA", "")
    ]
    lines += ["", "1", separator * 3, separator.join("1234")]
    fields_by_line = {line: [*line.split(separator), None, None][:3] for line in lines}
    expected_rows = {
        line: (line, parse_int(a), b, parse_int(c))
        for line, (a, b, c) in fields_by_line.items()
    }
    valid_lines = [
        line
        for line, (a, _, c) in fields_by_line.items()
        if line.count(separator) == 2
        and parse_int(a) is not None
        and (c == "NA" or parse_int(c) is not None)
    ]

    parser = DelimitedFormat("a int NOT NULL, b string, c int", separator)
    df = from_rows(spark, [(line,) for line in fields_by_line], "line string")
    assert collect_multiset(parser.parse_leniently(df, keep=["line"])) == Counter(
        expected_rows.values()
    )
    assert collect_multiset(parser.parse(df, keep=["line"])) == Counter(
        expected_rows[line] for line in valid_lines
    )
    assert {row.line for row in parser.rejects(df).collect()} == set(
        fields_by_line
    ) - set(valid_lines)


def test_delimited_format_rejects_unsupported_separators_and_types(spark):
    with pytest.raises(ValueError):
        DelimitedFormat("a int", separator="-")
    with pytest.raises(TypeError):
        DelimitedFormat("a double").is_valid()


@pytest.mark.parametrize("tasks", [1, 8])
def test_unpack_files_preserves_lines_and_file_names(spark, tasks):
    lines = [
        (1, "a/b ü.txt", "one"),
        (2, "a/b ü.txt", ""),
        (3, "", " two "),
        (4, "_x", "one"),
    ]
    lines += [
        (5, "n" * 300, "\ufeffmarked"),
        (6, "n" * 300, "\ufeff\ufeff"),
        (7, "_x", "\ufeff"),
        (8, "_x", "\ufeff"),
    ]
    archive_df = from_rows(
        spark, lines, "line_id bigint, file_name string, line string"
    ).coalesce(tasks)
    restored_df = with_archived_file_names(
        read_lines(spark, unpack_files(archive_df)), archive_df
    ).select("file_name", "line")
    assert collect_multiset(restored_df) == Counter(line[1:] for line in lines)


texts = st.none() | st.text(st.sampled_from('a ,"\\\n\r#\t\0é🙂'), max_size=6)


@given(rows=st.lists(st.tuples(texts, texts), min_size=40, max_size=80))
@example(rows=[(text, text) for text in EDGE_CASE_TEXTS])
def test_csv_round_trip_preserves_strings(spark, rows):
    output_dir = f"{work_folder(spark, 'csv').uri}/out"
    export_csv(from_rows(spark, rows, "a string, b string"), output_dir)
    assert collect_multiset(
        read_exported_csv(spark, output_dir, "a string, b string")
    ) == Counter(rows)


def test_csv_export_preserves_precision_and_writes_standard_csv(spark, tmp_path):
    schema = "price decimal(38,18), at timestamp_ntz, note string"
    rows = [
        (
            Decimal("1." + "1" * 18),
            datetime.datetime(2016, 9, 25, 3, 0, 0, 123456),
            ' a,"b"\\',
        )
    ]
    export_csv(from_rows(spark, rows, schema), str(tmp_path / "out"), header=False)
    assert (
        collect_tuples(
            read_exported_csv(spark, str(tmp_path / "out"), schema, header=False)
        )
        == rows
    )
    [file] = tmp_path.glob("out/*.csv")
    assert [record[2] for record in csv.reader(file.read_text().splitlines())] == [
        rows[0][2]
    ]


def test_csv_export_rejects_rows_that_serialize_to_blank_lines(spark, tmp_path):
    with pytest.raises(ValueError, match="blank line"):
        export_csv(
            from_rows(spark, [("a",), (None,)], "note string"), str(tmp_path / "out")
        )


def test_csv_files_parse_header_and_report_reject_reasons(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,"full name"\r\n1,"x, ""y"""\r\n2,\r\n3\r\n4,a"b\r\n5,0123456789A\r\n'
    )
    files = CsvFiles(spark, str(tmp_path), max_chars=10)
    assert files.records().columns == ["id", "full name"]
    assert collect_tuples(files.records()) == [("1", 'x, "y"'), ("2", None)]
    assert [row.reason for row in files.rejects().collect()] == [
        "field_count",
        "bad_quoting",
        "too_long",
    ]


def test_external_csv_table_infers_schema_and_keeps_files_on_drop(
    spark, warehouse, tmp_path
):
    path = str(tmp_path / "out")
    export_csv(from_rows(spark, [(1, "a"), (2, "b")], "c1 int, c2 string"), path)
    strings_df = warehouse.create_external_table(
        "as_text", "csv", {"path": path, **exported_csv_options()}
    )
    typed_df = warehouse.create_external_table(
        "typed", "csv", {"path": path, "header": "true", "inferSchema": "true"}
    )
    assert sorted(collect_tuples(strings_df)) == [("1", "a"), ("2", "b")]
    warehouse.drop_table("as_text")
    assert sorted(collect_tuples(typed_df)) == [(1, "a"), (2, "b")]


@pytest.fixture
def database(spark):
    return Database.from_settings(spark)


def test_jdbc_table_reflects_writes_and_can_be_dropped_after_its_target(
    spark, warehouse, database
):
    target_table = unique_name("legs")
    schema = "deptime INT, carrier CHAR(6) NOT NULL"
    database.create_table(target_table, schema)
    legs_df = warehouse.create_external_table(
        "legs", "jdbc", database.read_options(target_table, "deptime", 0, 2400)
    )
    assert legs_df.isEmpty()
    database.execute(f"INSERT INTO {target_table} VALUES (1002, 'AA')")
    database.append(
        target_table,
        schema,
        from_rows(spark, [(None, "UT"), (9999, "UT")], "deptime int, carrier string"),
    )
    assert collect_multiset(warehouse.read("legs")) == Counter(
        [(1002, "AA    "), (None, "UT    "), (9999, "UT    ")]
    )
    assert (
        "GreaterThan(DEPTIME"
        in PlanSummary.of(legs_df.filter("deptime > 5")).pushed_filters
    )
    database.drop_table(target_table)
    warehouse.drop_table("legs")
    assert not warehouse.exists("legs")


def test_jdbc_load_retries_after_duplicate_task_commit(spark, database, monkeypatch):
    target_table = unique_name("ids")
    original_insert = database._insert
    insert_counts = [1, 2]
    database.create_table(target_table, "id BIGINT")
    monkeypatch.setattr(
        database,
        "_insert",
        lambda *args: [original_insert(*args) for _ in range(insert_counts.pop())],
    )
    database.fill(target_table, spark.range(10))
    assert (database.count(target_table), insert_counts) == (10, [])
    with pytest.raises(ValueError, match="not empty"):
        database.fill(target_table, spark.range(10))


def test_jdbc_url_is_read_from_settings_and_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("tablewright.sources.jdbc.runs_in_one_process", lambda _: False)
    with scoped_settings(spark, {"spark.tablewright.jdbc.url": "jdbc:example:orders"}):
        assert Database.from_settings(spark).options["url"] == "jdbc:example:orders"
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(spark)
