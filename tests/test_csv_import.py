"""Tests for importing CSV directories as typed tables. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tablewright import TableExists
from tablewright.jobs.shipping.imports import ORDER_CSV, csv_infer_and_export
from tablewright.tables.csv_import import import_report, register_csv
from tests.support import collect_multiset, collect_tuples, write_dataset


def test_register_csv_infers_schema_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    (tmp_path / "a.csv").write_text(
        'ID,"unit price",day,note\n007,-0.0,2016-02-29,"a,b"\n\n1,2\n'
    )
    (tmp_path / "b.csv").write_text('ID,"unit price",day,note\n7,0,NA,\n')
    table = register_csv(warehouse, str(tmp_path), "sales", null_token="NA")
    assert collect_multiset(table.read()) == {
        (7, 0.0, date(2016, 2, 29), "a,b"): 1,
        (7, 0.0, None, None): 1,
    }
    assert collect_multiset(warehouse.read("sales_rejects").select("line")) == {
        ("",): 1,
        ("1,2",): 1,
    }
    assert sorted(collect_tuples(import_report(warehouse, "sales"))) == [
        ("sales", "day", "date", 1, 1, 2, 2),
        ("sales", "id", "int", 2, 1, 2, 2),
        ("sales", "note", "string", 1, 1, 2, 2),
        ("sales", "unit price", "double", 2, 1, 2, 2),
    ]
    with pytest.raises(TableExists):
        register_csv(warehouse, str(tmp_path), "sales")


@pytest.mark.parametrize("other_employee", ["6", "NA"])
def test_exported_values_are_parsed_independently_of_other_rows(
    spark, tmp_path, other_employee
):
    lines = [
        "9223372036854775808,001,5.0,,,,,,,01234,",
        f"9007199254740993,2,{other_employee},,,,,,,5,",
    ]
    write_dataset(
        tmp_path,
        ORDER_CSV,
        [
            {"line_id": n, "file_name": "a", "line": line}
            for n, line in enumerate(lines)
        ],
    )
    exported_df = csv_infer_and_export(spark, str(tmp_path))
    assert collect_multiset(
        exported_df.select("order_id", "customer_code", "employee_id", "postal_code")
    ) == {
        (None, "001", None, "01234"): 1,
        (9007199254740993, "2", 6 if other_employee == "6" else None, "5"): 1,
    }
