"""Test that SQL statements and the Warehouse API share the same tables and constraints."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.errors import AnalysisException

from tablewright import LoadRefused, TableExists, Warehouse
from tablewright.session import create_isolated_session
from tablewright.tables.maintenance import compact
from tablewright.tables.metadata import TableRecord
from tests.support import collect_multiset, partition_sizes, collect_tuples


@pytest.mark.parametrize(
    "text",
    [
        "SELECT * FROM T",
        "WITH all_rows AS (TABLE t) SELECT * FROM all_rows",
        "SELECT id FROM range(9) WHERE id IN (SELECT id FROM `t`)",
        "SELECT * FROM IDENTIFIER('t')",
    ],
)
def test_sql_resolves_table_references_after_restart(spark, warehouse, text):
    warehouse.append("t", spark.range(3))
    assert warehouse.restarted().sql(text).count() == 3


def test_client_table_and_view_reflect_appends_compactions_and_replacements(
    spark, warehouse
):
    table = warehouse.append("t", spark.range(2))
    client = Warehouse(
        create_isolated_session(spark), warehouse.root.uri, warehouse.namespace
    )
    client.sql("CREATE TEMPORARY VIEW v AS SELECT * FROM t")
    operations = [
        lambda: None,
        lambda: table.append(spark.range(3)),
        lambda: compact(table),
        lambda: (warehouse.drop_table("t"), warehouse.append("t", spark.range(1))),
    ]
    for operation, expected_count in zip(operations, [2, 5, 5, 1], strict=True):
        operation()
        assert [
            len(client.sql(f"SELECT * FROM {name}").collect()) for name in "vt"
        ] == [expected_count] * 2


def test_table_dropped_by_another_application_is_not_found(spark, warehouse):
    warehouse.append("t", spark.range(2))
    table_dir = warehouse.root / f"{warehouse.namespace}/t"
    dataclasses.replace(TableRecord.read(table_dir), dropped=True).write(table_dir)
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.sql("SELECT * FROM t")


def test_sql_and_api_share_table_lifecycle(spark, warehouse):
    warehouse.sql("DROP TABLE IF EXISTS t")
    warehouse.sql(
        "CREATE TABLE t (k INT NOT NULL, code CHAR(3)) USING column OPTIONS (PARTITION_BY 'k', BUCKETS 3)"
    )
    warehouse.sql("CREATE TABLE IF NOT EXISTS t (other INT)")
    with pytest.raises(TableExists):
        warehouse.sql("CREATE TABLE t (other INT)")
    table = warehouse.restarted().table("t")
    table.insert([(1, "a")])
    assert (
        table.definition.kind,
        table.definition.buckets,
        table.definition.required_columns,
    ) == ("column", 3, ["k"])
    assert collect_tuples(warehouse.sql("SELECT * FROM t")) == [(1, "a  ")]
    warehouse.sql("DROP TABLE t")
    assert (
        not warehouse.restarted().exists("t")
        and warehouse.create_table("t", "s string").count() == 0
    )


def test_create_table_as_select_is_atomic(spark, warehouse):
    table_clauses = "CLUSTERED BY (k) INTO 2 BUCKETS COMMENT 'as is'"
    warehouse.sql(
        f"CREATE TABLE t {table_clauses} AS (SELECT ? AS k) UNION SELECT 2", [1]
    )
    assert collect_multiset(warehouse.read("t")) == {
        (1,): 1,
        (2,): 1,
    } and warehouse.table("t").definition.keys == ["k"]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.sql("CREATE TABLE u AS SELECT 1 / (k - 1) AS ratio FROM t")
    assert not warehouse.exists("u")


def test_all_insert_variants_enforce_table_schema(warehouse):
    table = warehouse.create_table("t", "k int NOT NULL, v string")
    warehouse.sql("INSERT INTO t VALUES (0, 'replaced')")
    warehouse.sql("INSERT OVERWRITE t SELECT k + 1, 'a' FROM t")
    warehouse.sql("/* 🙂 */ INSERT INTO T (V, k) VALUES (?, ?);", ["b", 2])
    warehouse.sql(
        "WITH new AS (SELECT :v AS v, 3 AS k) INSERT INTO t BY NAME SELECT * FROM new",
        {"v": "c"},
    )
    warehouse.sql("INSERT INTO t VALUES ('4')")
    for invalid_values in ("(5, 'x'), (NULL, 'y')", "(5.5, 'x')"):
        with pytest.raises(LoadRefused):
            warehouse.sql(f"INSERT INTO t VALUES {invalid_values}")
    assert sorted(collect_tuples(table.read())) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, None),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "INSERT INTO t VALUES (1, 2)",
        "INSERT INTO t (absent) VALUES (1)",
        "TRUNCATE TABLE t",
        "ALTER TABLE t ADD COLUMNS (v INT)",
        "FROM range(1) INSERT INTO t SELECT NULL INSERT INTO t SELECT NULL",
        "BEGIN INSERT INTO t VALUES (NULL); END",
        "EXECUTE IMMEDIATE 'DROP TABLE t'",
        "CREATE TABLE u (k INT) USING csv",
        "CREATE TABLE u (k INT DEFAULT 1)",
    ],
)
def test_rejects_statements_that_bypass_validation(warehouse, text):
    warehouse.create_table("t", "k int NOT NULL")
    with pytest.raises(ValueError):
        warehouse.sql(text)
    assert warehouse.sql("DESCRIBE t").count() == 1


def test_many_positional_parameters_are_bound_in_order(warehouse):
    row = warehouse.sql(
        "SELECT ?, '🙂?', ? /* ? */, ?+?, r'\\', ?, ? AS `a?`", [1, 2, 3, 4, "five", 6]
    ).first()
    assert tuple(row) == (1, "🙂?", 2, 7, "\\", "five", 6)


def test_external_table_ddl_is_delegated_to_spark(warehouse, tmp_path):
    (tmp_path / "rows.csv").write_text("k\n7\n")
    warehouse.sql(
        f"CREATE TABLE t USING csv OPTIONS (path '{tmp_path}', header true, inferSchema true)"
    )
    assert collect_tuples(warehouse.read("t")) == [(7,)]
    warehouse.sql("DROP TABLE t")
    assert not warehouse.exists("t") and (tmp_path / "rows.csv").exists()


def test_join_ignoring_buckets_splits_skewed_partition(spark, warehouse):
    table_options = {"partition_by": "k"}
    events_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 1)", "xxhash64(id)"
    )
    warehouse.create_table(
        "events", "k bigint, v bigint", options=table_options
    ).append(events_df)
    warehouse.create_table("keys", "k bigint", options=table_options).append(
        spark.range(1000)
    )
    unbucketed_warehouse = warehouse.ignoring_buckets()
    unbucketed_warehouse.sql("SET spark.sql.autoBroadcastJoinThreshold = -1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        unbucketed_warehouse.sql(f"SET spark.sql.adaptive.{setting} = 50k")
    unbucketed_warehouse.sql("SET spark.sql.files.maxPartitionBytes = 1m")
    assert (
        max(
            partition_sizes(
                unbucketed_warehouse.sql(
                    "SELECT * FROM events LEFT JOIN keys USING (k)"
                )
            )
        )
        < 25_000
    )
