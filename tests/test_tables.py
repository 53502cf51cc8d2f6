"""Tests for creating, loading, opening and dropping tables."""

from __future__ import annotations

import json
import shutil
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from tablewright.plans.summary import PlanSummary
from tablewright.session import (
    run_concurrently,
    scoped_settings,
    create_isolated_session,
)
from tablewright.sources.records import from_rows
from tablewright.tables.conform import LoadRefused
from tablewright.tables.definition import TableDefinition
from tablewright.tables.maintenance import list_data_files, count_rows_by_bucket
from tablewright.tables.table import LoadId
from tablewright.tables.warehouse import TableExists, Warehouse
from tests.support import (
    collect_multiset,
    fail_first_attempt,
    local_path,
    collect_tuples,
)

LAYOUTS = {
    "plain": {},
    "keyed": {"partition_by": "k", "buckets": 3},
    "many buckets": {"partition_by": "k", "buckets": 20},
    "keyless": {"buckets": 3},
    "folders": {"folder_by": "v"},
    "keyed folders": {"folder_by": "v", "partition_by": "k", "buckets": 2},
}
parametrize_layouts = pytest.mark.parametrize("options", LAYOUTS.values(), ids=LAYOUTS)


def make_key_value_df(spark, num_rows, partitions=4):
    return spark.range(num_rows, numPartitions=partitions).selectExpr(
        "int(id) AS k", "int(id % 2) AS v"
    )


@pytest.mark.parametrize("kind", ["column", "ROW"])
@parametrize_layouts
def test_table_starts_empty_and_preserves_appended_rows(
    spark, warehouse, kind, options
):
    table = warehouse.create_table("t", "k int, v int", kind, options)
    assert table.count() == 0
    rows = [(1, 2), (1, 2), (None, None), (-(2**31), 2**31 - 1)]
    table.append(from_rows(spark, rows, "other int, names int"))
    table.insert(rows)
    assert (
        collect_multiset(table.read())
        == collect_multiset(table.scan())
        == collect_multiset(warehouse.sql("SELECT * FROM T"))
        == Counter(rows * 2)
    )


def test_insert_pads_with_nulls_but_append_requires_all_columns(spark, warehouse):
    table = warehouse.create_table("t", "a int, b string, c varchar(3), d array<int>")
    table.insert([(1,), (2, "x")])
    table.insert(spark.sql("SELECT 3"))
    assert sorted(collect_tuples(table.read())) == [
        (1, None, None, None),
        (2, "x", None, None),
        (3, None, None, None),
    ]
    with pytest.raises(ValueError, match="4 columns"):
        table.append(spark.sql("SELECT 3"))


@pytest.mark.parametrize(
    ("column", "value", "reason"),
    [
        ("x int NOT NULL", "int(NULL)", "required_null"),
        ("x int", "'+5'", "not_integer"),
        ("x smallint", "'32768'", "overflow"),
        ("x int", "2147483648L", "not_convertible"),
        ("x date", "'2015-02-29'", "not_convertible"),
        ("x decimal(3,1)", "100.0", "not_convertible"),
        ("x varchar(2)", "'ab '", "too_long"),
        ("x char(2)", "123", "too_long"),
    ],
)
def test_invalid_row_fails_load_or_is_quarantined(
    spark, warehouse, column, value, reason
):
    table = warehouse.create_table("t", column)
    invalid_df = spark.sql(f"SELECT {value} AS given")
    with pytest.raises(LoadRefused, match=f"{reason} in column x"):
        table.append(invalid_df)
    table.append(invalid_df, quarantine="rejects")
    assert table.count() == 0
    assert collect_tuples(warehouse.read("rejects")) == [
        (invalid_df.first().given, reason, "x")
    ]


def test_char_is_padded_and_excess_spaces_can_be_trimmed(warehouse):
    table = warehouse.create_table(
        "t", "c char(3), v varchar(3)", options={"TRIM_EXCESS_SPACES": True}
    )
    table.insert([("a", "a "), (" 🙂     ", "ab     "), (None, None)])
    assert collect_multiset(table.scan()) == Counter(
        [("a  ", "a "), (" 🙂 ", "ab "), (None, None)]
    )


def test_rejects_empty_string_in_folder_by_column(warehouse):
    table = warehouse.create_table(
        "t", "k int, day string", options={"folder_by": "day"}
    )
    with pytest.raises(LoadRefused, match="empty_text in column day"):
        table.insert([(1, "")])


def test_reopens_table_with_name_matching_spark_redaction_pattern(spark, warehouse):
    warehouse.append("url_tokens", make_key_value_df(spark, 3))
    assert warehouse.read("url_tokens").count() == 3


def test_special_column_names_and_nested_types_round_trip(spark, warehouse):
    df = spark.sql(
        "SELECT 1 AS `a.b`, named_struct('x y', array(1)) AS `select`, map('k', 1) AS `it's`"
    )
    assert collect_tuples(warehouse.append("t", df).read()) == collect_tuples(df)


@parametrize_layouts
def test_failed_append_commits_no_rows_and_can_be_retried(spark, warehouse, options):
    table = warehouse.create_table("t", "k int NOT NULL, v int", options=options)
    table.append(make_key_value_df(spark, 10))
    with pytest.raises(LoadRefused):
        table.append(
            make_key_value_df(spark, 1000).withColumn("k", nullif("k", lit(999)))
        )
    assert warehouse.table("t").count() == 10
    table.append(make_key_value_df(spark, 1000))
    assert table.count() == 1010


@parametrize_layouts
def test_retried_tasks_write_each_row_exactly_once(spark, warehouse, options):
    table = warehouse.create_table("t", "k int, v int", options=options)
    table.append(fail_first_attempt(make_key_value_df(spark, 200)))
    assert collect_multiset(table.read()) == collect_multiset(
        make_key_value_df(spark, 200)
    )


def test_supports_concurrent_appends(spark, warehouse):
    table = warehouse.create_table("t", "k int, v int", options=LAYOUTS["keyed"])
    run_concurrently(spark, [partial(table.append, make_key_value_df(spark, 50))] * 6)
    assert table.count() == 300


def test_append_with_load_id_is_idempotent_across_overwrites(spark, warehouse):
    table = warehouse.create_table("t", "k int, v int")
    for batch_id in (0, 0, 1):
        table.append(make_key_value_df(spark, 5), load=LoadId("feed", batch_id))
    assert table.count() == 10
    table.overwrite(table.read().filter("k > 0"))
    table.append(make_key_value_df(spark, 5), load=LoadId("feed", 1))
    assert table.count() == 8
    table.append(make_key_value_df(spark, 5), load=LoadId("feed", 2))
    table.append(make_key_value_df(spark, 5), load=LoadId("other", 0))
    assert table.count() == 18


def test_equal_keys_hash_to_same_bucket_across_input_types_and_write_paths(
    spark, warehouse
):
    table = warehouse.create_table(
        "t", "K int, V int", options={"Partition_By": "K, V ", "BUCKETS": "5"}
    )
    table.append(make_key_value_df(spark, 20))
    table.append(make_key_value_df(spark, 20).selectExpr("bigint(k)", "string(v)"))
    warehouse.sql("INSERT INTO t VALUES (3, 1)")
    assert count_rows_by_bucket(table, ["k", "v"]).count() == 20
    assert PlanSummary.of(table.read().groupBy("k", "v").count()).shuffles == 0


@pytest.mark.parametrize("buckets", [3, 20])
def test_skewed_key_is_written_by_multiple_tasks(spark, warehouse, buckets):
    table = warehouse.create_table(
        "t", "k int, v bigint", options={"partition_by": "k", "buckets": buckets}
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.append(
            spark.range(100_000, numPartitions=4).selectExpr("1", "xxhash64(id)")
        )
    assert list(
        collect_multiset(list_data_files(table).select("bucket_id")).values()
    ) == [4]


def test_append_respects_max_rows_per_file(spark, warehouse):
    table = warehouse.create_table(
        "t", "k int, v int", options={"column_max_delta_rows": 10, "redundancy": 2}
    )
    table.append(make_key_value_df(spark, 35, partitions=1))
    assert list_data_files(table).count() == 4


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        ("heap", {}),
        ("row", {"bukets": 1}),
        ("row", {"buckets": 0}),
        ("row", {"partition_by": "absent"}),
        ("row", {"folder_by": "k"}),
        ("row", {"folder_by": "v", "buckets": 2}),
    ],
)
def test_rejects_invalid_table_definitions(spark, kind, options):
    with pytest.raises(ValueError):
        TableDefinition.declare("k int, v int", kind, options)


@pytest.mark.parametrize("name", ["", "a.b.c", "../up", "t; DROP TABLE x", "_hidden"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.create_table(name, "k int")


def test_creating_existing_table_raises_unless_if_not_exists(warehouse):
    warehouse.create_table("t", "k int")
    assert warehouse.create_table(
        "T", "other string", if_not_exists=True
    ).definition.schema.names == ["k"]
    with pytest.raises(TableExists):
        warehouse.create_table(f"{warehouse.namespace.upper()}.t", "k int")


def test_drop_table_deletes_data_and_allows_name_reuse(spark, warehouse):
    table = warehouse.append("t", make_key_value_df(spark, 5))
    folder = table.data_folder
    warehouse.drop_table("t")
    assert not folder.exists() and not warehouse.exists("t")
    warehouse.drop_table("t", if_exists=True)
    for operation in (
        partial(warehouse.drop_table, "t"),
        partial(table.append, make_key_value_df(spark, 5)),
    ):
        with pytest.raises(LookupError):
            operation()
    assert warehouse.create_table("t", "s string").count() == 0


@parametrize_layouts
def test_reopens_table_from_storage_without_catalog_entry(
    spark, warehouse, tmp_path, options
):
    table = warehouse.create_table("t", "k int NOT NULL, v int", "row", options)
    table.append(make_key_value_df(spark, 6))
    table.overwrite(table.read().filter("k < 4"))
    warehouse.detach("t")
    shutil.copytree(local_path(warehouse.root), tmp_path / "copy")

    copied_warehouse = Warehouse(
        create_isolated_session(spark), str(tmp_path / "copy"), warehouse.namespace
    )
    [reopened] = copied_warehouse.open_all()
    assert reopened.definition == table.definition
    reopened.insert([(9, 9)])
    assert sorted(collect_tuples(copied_warehouse.sql("SELECT k FROM t"))) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (9,),
    ]

    folder = reopened.data_folder
    copied_warehouse.drop_table("t")
    assert folder.exists(), "files that this run did not make must stay"
    assert copied_warehouse.open_all() == []


def test_new_appends_are_visible_to_another_session(spark, warehouse):
    table = warehouse.append("t", make_key_value_df(spark, 5))
    client = Warehouse(create_isolated_session(spark), warehouse.root.uri)
    assert client.read(table.name.upper()).count() == 5
    table.append(make_key_value_df(spark, 5))
    assert client.read(table.name).count() == 10
    assert client.preview(table.name, 3).count() == 3


def test_cannot_detach_or_drop_table_not_owned_by_warehouse(warehouse):
    warehouse.spark.sql(f"CREATE DATABASE {warehouse.namespace}")
    warehouse.spark.sql(
        f"CREATE TABLE {warehouse.namespace}.foreign_table USING parquet AS SELECT 1 AS k"
    )
    for remove in (warehouse.detach, warehouse.drop_table):
        with pytest.raises(TableExists):
            remove("foreign_table")
    assert warehouse.read("foreign_table").count() == 1


def test_same_table_name_is_isolated_across_warehouse_roots(spark, warehouse, tmp_path):
    warehouse.append("t", make_key_value_df(spark, 5))
    warehouse.detach("t")
    other_warehouse = Warehouse(spark, str(tmp_path), warehouse.namespace)
    other_warehouse.append("t", make_key_value_df(spark, 2))
    with pytest.raises(TableExists):
        warehouse.read("t")
    other_warehouse.detach("t")
    assert warehouse.read("t").count() == 5


def test_read_refreshes_stale_catalog_location_after_overwrite(spark, warehouse):
    table = warehouse.append("t", make_key_value_df(spark, 5))
    old_folder = table.data_folder
    table.overwrite(make_key_value_df(spark, 2))
    spark.sql(f"ALTER TABLE {table.name} SET LOCATION '{old_folder.uri}'")
    assert warehouse.read("t").count() == 2


def test_key_lookup_prunes_to_single_bucket(spark, warehouse):
    table = warehouse.create_table("t", "k int, v int", "row", LAYOUTS["keyed"])
    table.append(make_key_value_df(spark, 30, partitions=1))
    bucket_id = count_rows_by_bucket(table, ["k"]).filter("k = 7").first().bucket_id
    for file in list_data_files(table).filter(col("bucket_id") != bucket_id).collect():
        # Deliberately corrupt the other buckets' files so the query fails if it opens any of them.
        Path(file.path.removeprefix("file:")).write_bytes(bytes(file.bytes))
    assert collect_tuples(warehouse.sql("SELECT * FROM t WHERE k = ?", [7])) == [(7, 1)]


def test_schema_json_and_describe_return_declared_schema(warehouse):
    table = warehouse.create_table(
        "t", "Id BIGINT NOT NULL, code CHAR(6), price DECIMAL(38, 18), at TIMESTAMP_NTZ"
    )
    assert (
        StructType.fromJson(json.loads(warehouse.schema_json("T")))
        == table.definition.schema
    )
    assert collect_tuples(warehouse.describe(table.name)) == [
        (1, "id", "bigint", False),
        (2, "code", "char(6)", True),
        (3, "price", "decimal(38,18)", True),
        (4, "at", "timestamp", True),
    ]


def test_sql_parameters_are_bound_as_literals_and_pushed_down(spark, warehouse):
    warehouse.create_table("t", "name string").insert([("a",), ("' OR ''='",)])
    result_df = warehouse.sql("SELECT * FROM t WHERE NAME = ?", ["' OR ''='"])
    assert collect_tuples(result_df) == [("' OR ''='",)]
    assert "EqualTo(name" in PlanSummary.of(result_df).pushed_filters
    assert collect_tuples(
        warehouse.sql("SELECT * FROM t WHERE name = :name", {"name": "a"})
    ) == [("a",)]
    assert spark.catalog.currentDatabase() == "default"


def test_quarantines_numbers_that_would_lose_fractional_digits(spark, warehouse):
    table = warehouse.create_table("t", "whole int, price decimal(5, 2)")
    df = spark.sql("VALUES (2D, 1.250), (1.9D, 1.250), (2D, 1.255), (NULL, NULL)")
    table.append(df, quarantine="rejects")
    assert collect_multiset(table.read().selectExpr("whole", "string(price)")) == {
        (2, "1.25"): 1,
        (None, None): 1,
    }
    reasons = collect_multiset(
        warehouse.read("rejects").select("misfit_reason", "misfit_column")
    )
    assert reasons == {("lost_fraction", "whole"): 1, ("lost_fraction", "price"): 1}


def test_large_input_without_invalid_rows_is_read_once(
    spark, warehouse, as_large_loads
):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        read_count.add(1)
        yield from batches

    df = spark.range(5, numPartitions=1).mapInArrow(count_reads, "id bigint")
    warehouse.create_table("t", "id int NOT NULL").append(df, quarantine="rejects")
    assert (
        read_count.value,
        warehouse.read("t").count(),
        warehouse.read("rejects").count(),
    ) == (1, 5, 0)


def test_single_row_inserts_into_keyless_table_are_bucketed_round_robin(warehouse):
    table = warehouse.create_table("t", "k int", options={"buckets": 7})
    for _ in range(7):
        table.insert([(1,)])
    assert collect_multiset(count_rows_by_bucket(table).select("stored_rows")) == {
        (1,): 7
    }


@pytest.mark.parametrize(
    "options", [{}, {"partition_by": "k", "buckets": 20}, {"unique_by": "k"}], ids=str
)
@pytest.mark.parametrize("value", ["CAST(NULL AS INT)", "nullif(id, id)"])
def test_quarantines_entire_load_when_all_rows_are_invalid(
    spark, warehouse, as_large_loads, options, value
):
    table = warehouse.create_table("t", "k int NOT NULL", options=options)
    table.append(spark.range(3).selectExpr(f"{value} AS k"), quarantine="rejects")
    assert (table.count(), warehouse.read("rejects").count()) == (0, 3)
