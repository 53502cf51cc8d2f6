"""Tests for table compaction and upserts."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tablewright.operators.checks import CountMismatch
from tablewright.sources.records import from_rows
from tablewright.storage import Location, unique_name
from tablewright.tables import layout
from tablewright.tables.maintenance import (
    CompactionResult,
    bucket_sizes,
    compact,
    list_data_files,
    storage_report,
)
from tablewright.tables.merge import upsert
from tablewright.tables.table import LoadId
from tablewright.tables.warehouse import Warehouse
from tests.support import collect_multiset, collect_tuples


def create_fragmented_table(spark, warehouse, options=None):
    table = warehouse.create_table("t", "k int, v bigint", options=options)
    for _ in range(2):
        table.append(
            spark.range(300, numPartitions=3).selectExpr("nullif(id % 50, 0)", "id")
        )
    warehouse.sql("INSERT INTO t VALUES (1, -1)")
    return table


@pytest.mark.parametrize(
    "options", [{}, {"partition_by": "k", "buckets": 3}, {"buckets": 3}], ids=str
)
def test_compaction_writes_one_file_per_bucket_and_preserves_rows(
    spark, warehouse, options
):
    table = create_fragmented_table(spark, warehouse, options)
    rows = collect_multiset(table.read())
    sizes = collect_tuples(bucket_sizes(table))
    old_folder = table.data_folder
    assert compact(table) == CompactionResult(
        files_before=6 * len(sizes) + 1, files_after=len(sizes)
    )
    assert (collect_multiset(table.read()), collect_tuples(bucket_sizes(table))) == (
        rows,
        sizes,
    )
    assert table.read().groupBy("k").count().count() == 50
    assert not old_folder.exists()


def test_compaction_writes_without_sorting(spark, warehouse, monkeypatch):
    table = create_fragmented_table(
        spark, warehouse, {"partition_by": "k", "buckets": 3}
    )
    plans = []
    write_files = layout.write_files
    original_conf = spark.conf.getAll

    def capture_plan_and_write(df, name, *args):
        plans.append(
            df.sparkSession.sql(
                f"EXPLAIN INSERT INTO {name} SELECT k, v FROM {{rows}}", rows=df
            ).first()
        )
        assert (
            spark.conf.getAll == original_conf
        ), "the caller's other writes must keep their settings"
        write_files(df, name, *args)

    monkeypatch.setattr(layout, "write_files", capture_plan_and_write)
    assert compact(table).files_after == 3
    assert [("WriteFiles" in plan, "Sort" in plan) for (plan,) in plans] == [
        (True, False)
    ] * 3


def test_compaction_skips_files_at_target_size(spark, warehouse):
    table = create_fragmented_table(spark, warehouse)
    original_uri = table.data_folder.uri
    assert compact(table, target_file_bytes=100) == CompactionResult(7, 7)
    assert table.data_folder.uri == original_uri
    assert 1 < compact(table, target_file_bytes=3000).files_after < 7


@pytest.mark.parametrize("options", [{}, {"partition_by": "k", "buckets": 2}], ids=str)
def test_compaction_rewrites_only_partitions_with_small_files(spark, tmp_path, options):
    warehouse = Warehouse(spark, str(tmp_path / "my tables"), unique_name("test"))
    table = warehouse.create_table(
        "t", "k bigint, day string", options={"folder_by": "day", **options}
    )
    table.append(spark.range(90, numPartitions=1).selectExpr("id", "'tidy'"))
    initial_files = collect_multiset(list_data_files(table))
    table.append(
        spark.range(90, numPartitions=3).selectExpr(
            "id", "IF(id % 2 = 0, 'a/b: 100%', NULL)"
        )
    )
    rows = collect_multiset(table.read())
    num_buckets = options.get("buckets", 1)
    assert compact(table) == CompactionResult(
        files_before=7 * num_buckets, files_after=3 * num_buckets
    )
    assert collect_multiset(table.read()) == rows and initial_files <= collect_multiset(
        list_data_files(table)
    )


@pytest.mark.parametrize("options", [{}, {"folder_by": "day"}], ids=str)
def test_compaction_aborts_on_row_count_mismatch(
    spark, warehouse, monkeypatch, options
):
    table = warehouse.create_table("t", "v bigint, day int", options=options)
    write_files = layout.write_files
    table.append(spark.range(70, numPartitions=7).selectExpr("id", "1"))
    monkeypatch.setattr(
        layout, "write_files", lambda df, *args: write_files(df.filter("v > 0"), *args)
    )
    with pytest.raises(CountMismatch):
        compact(table)
    assert (table.count(), list_data_files(table).count()) == (70, 7)


def create_table_with_mixed_file_sizes(spark, warehouse, options):
    table = warehouse.create_table("t", "k int, v bigint", options=options)
    table.append(spark.range(20_000, numPartitions=2).selectExpr("id", "xxhash64(id)"))
    large_files = collect_multiset(list_data_files(table))
    for batch_id in range(3):
        table.append(
            spark.range(10, numPartitions=1).selectExpr("id", "id"),
            load=LoadId("feed", batch_id),
        )
    return table, large_files


@pytest.mark.parametrize(
    "options", [{}, {"partition_by": "k", "buckets": 2}, {"buckets": 2}], ids=str
)
def test_compaction_merges_small_files_and_skips_large_files(spark, warehouse, options):
    table, large_files = create_table_with_mixed_file_sizes(spark, warehouse, options)
    rows = collect_multiset(table.read())
    sizes = collect_tuples(bucket_sizes(table))
    assert compact(table, target_file_bytes=50_000) == CompactionResult(
        5 * len(sizes), 3 * len(sizes)
    )
    table.append(spark.range(10).selectExpr("id", "id"), load=LoadId("feed", 2))
    assert large_files <= collect_multiset(list_data_files(table))
    assert (collect_multiset(table.read()), collect_tuples(bucket_sizes(table))) == (
        rows,
        sizes,
    )
    assert storage_report(warehouse).first().leftover_files == 3 * len(sizes)


def test_next_reader_completes_compaction_interrupted_between_renames(
    spark, warehouse, monkeypatch
):
    (table, _), move_once, moved = (
        create_table_with_mixed_file_sizes(spark, warehouse, {}),
        Location.move_once,
        [],
    )

    def failing_move(source, target):
        if len(moved) == 2:
            raise OSError("the application was lost")
        moved.append(move_once(source, target))

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Location, "move_once", failing_move)
        compact(table, target_file_bytes=50_000)
    reopened_table = warehouse.restarted().table("t")
    assert (reopened_table.count(), list_data_files(reopened_table).count()) == (
        20_030,
        3,
    )
    [[orphaned_uri]] = warehouse.leftovers().values()
    shutil.rmtree(orphaned_uri.removeprefix("file:"))
    assert warehouse.restarted().table("t").count() == 20_030


def test_orphaned_files_are_listed_after_restart_and_table_drop(spark, warehouse):
    original_uri = create_fragmented_table(spark, warehouse).data_folder.uri
    restarted_warehouse = warehouse.restarted()
    compact(restarted_warehouse.table("t"))
    compacted_uri = restarted_warehouse.table("t").data_folder.uri
    restarted_warehouse = restarted_warehouse.restarted()
    restarted_warehouse.drop_table("t")
    assert [row[:6] for row in collect_tuples(storage_report(restarted_warehouse))] == [
        ("t", False, 0, 0, 0, 8)
    ]
    restarted_warehouse.append("t", spark.range(3, numPartitions=1))
    assert restarted_warehouse.restarted().leftovers() == {
        warehouse.qualify("t"): [original_uri, compacted_uri]
    }


@pytest.mark.parametrize("options", [{}, {"folder_by": "month"}], ids=str)
def test_upsert_replaces_all_rows_with_matching_key(
    spark, warehouse, options, either_join
):
    schema = "id int, note string, month int"
    table = warehouse.create_table("t", schema, options=options)
    unchanged_rows = [(2, "kept", 1), (2, "kept", 1), (1, "other month", 2)]
    table.insert([(1, "old", 1), (1, "older", 1), (None, "old", None), *unchanged_rows])
    changes = [(1, "new", 1), (None, "new", None), (7, "added", 3)]
    for _ in range(2):
        upsert(table, from_rows(spark, changes, schema), ["id", "month"])
        assert collect_multiset(table.read()) == Counter(unchanged_rows + changes)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.create_table(
        "t", "id bigint, version int, block int", options={"folder_by": "block"}
    )

    def make_versioned_df(ids_df, version):
        return ids_df.select("id", lit(version), expr("id DIV 10"))

    table.append(make_versioned_df(spark.range(40), 1))
    initial_paths = set(collect_multiset(list_data_files(table).select("path")))
    with pytest.raises(ValueError, match="block"):
        upsert(table, make_versioned_df(spark.range(12, 15), 2), ["id"])
    upsert(table, make_versioned_df(spark.range(12, 15), 2), ["id", "block"])
    replaced_paths = initial_paths - set(
        collect_multiset(list_data_files(table).select("path"))
    )
    assert replaced_paths and all("/block=1/" in path for (path,) in replaced_paths)
    assert collect_multiset(table.read().select("version")) == {(1,): 37, (2,): 3}


def test_upsert_writes_one_file_per_partition(spark, warehouse, either_join):
    table = warehouse.create_table(
        "t", "id bigint, block int", options={"folder_by": "block"}
    )
    upsert(
        table,
        spark.range(400, numPartitions=4).selectExpr("id", "id % 20"),
        ["id", "block"],
    )
    assert (table.count(), list_data_files(table).count()) == (400, 20)


@pytest.mark.parametrize("options", [{}, {"partition_by": "id", "buckets": 2}], ids=str)
def test_reads_return_latest_version_regardless_of_batch_order(
    spark, warehouse, options
):
    schema = "id bigint, version int, note string"
    table = warehouse.create_table(
        "t", schema, options={"unique_by": "id", "newest_by": "version", **options}
    )
    table.append(spark.range(100, 2100).selectExpr("id", "1", "sha1(string(id))"))
    initial_files = collect_multiset(list_data_files(table))
    newer = [(1, 2, "b"), (1, 2, "a"), (None, 1, "x"), (100, 2, "up")]
    older = [(1, 1, "z"), (None, None, "y")]
    for batch in (newer, older, newer):
        table.append(from_rows(spark, batch, schema))
    assert initial_files < collect_multiset(
        list_data_files(table)
    ), "an upsert must leave the stored files alone"
    for df in (
        table.read(),
        table.scan(),
        warehouse.restarted().sql("SELECT * FROM t"),
    ):
        assert df.count() == 2002
        assert collect_multiset(df.filter("length(note) < 9")) == Counter(
            [(1, 2, "b"), (None, 1, "x"), (100, 2, "up")]
        )


def test_replayed_upsert_is_noop_and_compaction_drops_superseded_versions(
    spark, warehouse
):
    table = warehouse.create_table(
        "t",
        "id bigint, version int",
        options={"unique_by": "id", "newest_by": "version"},
    )
    for version in (1, 2, 2):
        table.append(
            spark.range(10).select("id", lit(version)), load=LoadId("feed", version)
        )
    assert table.scan_files().count() == 20
    compact(table)
    assert (
        collect_multiset(table.scan_files().select("version"))
        == collect_multiset(table.read().select("version"))
        == {(2,): 10}
    )
    warehouse.sql("DROP TABLE t")
    assert not [
        entry
        for entry in spark.catalog.listTables(warehouse.namespace)
        if not entry.isTemporary
    ]
