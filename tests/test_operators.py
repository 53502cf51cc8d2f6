"""Tests for joins, ranking, sampling, type inference and user-defined functions against plain Python results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, unix_micros

from tablewright.functions.times import to_utc_instant, to_epoch_seconds
from tablewright.operators.inference import (
    infer_types,
    cast_to_inferred_types,
    cast_to_types,
)
from tablewright.operators.joins import (
    anti_join,
    lookup_join,
    semi_join,
    split_skewed_keys,
    filter_by_key_ranges,
)
from tablewright.operators.mapping import map_partitions, map_records
from tablewright.operators.ranking import add_row_numbers, sort_rows
from tablewright.operators.regression import fit_least_squares
from tablewright.operators.sampling import stratified_sample
from tablewright.session import scoped_settings
from tablewright.sources.records import from_rows
from tests.support import (
    collect_multiset,
    fail_first_attempt,
    partition_sizes,
    collect_tuples,
)

NO_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "2k", "-1"], ids=["small lookup", "small rows", "salted"]
)
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join_for_all_strategies(
    spark, without_broadcasts, how, nulls_match, broadcast_limit
):
    df = from_rows(
        spark,
        [(key, n % 5) for key in (None, 1, 2, -1) for n in range(15)],
        "key bigint, a int",
    )
    lookup_df = spark.range(1000).selectExpr("nullif(id DIV 2, 0) AS key", "id AS b")
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = lookup_join(df, lookup_df, ["key"], how, nulls_match=nulls_match)
        assert collect_multiset(joined_df) == collect_multiset(
            df.join(lookup_df, join_condition, how).drop(lookup_df.key)
        )


def test_lookup_join_distributes_skewed_key_across_partitions(
    spark, without_broadcasts
):
    df = spark.range(9000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    with scoped_settings(spark, NO_COALESCING):
        sizes = partition_sizes(lookup_join(df, spark.range(9000).toDF("key"), ["key"]))
    assert sum(sizes) == 9000 and max(sizes) < 1000


def test_semi_and_anti_joins_ignore_right_side_duplicates_and_nulls(spark, either_join):
    left_df = from_rows(spark, [(1,), (1,), (2,), (None,)], "key int")
    right_df = from_rows(spark, [(1,), (1,), (None,)], "key int")
    assert collect_multiset(semi_join(left_df, right_df, ["key"])) == {(1,): 2}
    assert collect_multiset(anti_join(left_df, right_df, ["key"])) == {
        (2,): 1,
        (None,): 1,
    }


def test_key_range_filter_keeps_all_candidate_matches(spark):
    keys_df = from_rows(spark, [(3,), (5,)], "id bigint")
    assert sorted(collect_tuples(filter_by_key_ranges(spark.range(9), keys_df))) == [
        (3,),
        (4,),
        (5,),
    ]
    assert filter_by_key_ranges(spark.range(9), keys_df.filter("false")).isEmpty()


@pytest.mark.parametrize(("most_keys", "heavy_keys"), [(9, {None, 1}), (1, {None})])
def test_split_skewed_keys_assigns_each_row_to_exactly_one_output(
    spark, without_broadcasts, monkeypatch, most_keys, heavy_keys
):
    monkeypatch.setattr("tablewright.operators.joins.SALTED_KEYS", most_keys)
    df = from_rows(spark, [(None,)] * 5 + [(1,)] * 4 + [(2,)] * 3, "key int")
    non_skewed_df, skewed_df = split_skewed_keys(df, ["key"])
    assert collect_multiset(non_skewed_df) + collect_multiset(
        skewed_df
    ) == collect_multiset(df)
    assert collect_multiset(skewed_df) == {
        row: count
        for row, count in collect_multiset(df).items()
        if row[0] in heavy_keys
    }


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(9000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 4000, id) AS value"
    )
    with scoped_settings(spark, NO_COALESCING):
        assert max(partition_sizes(sort_rows(df, ["value"]))) < 1000


def test_row_numbers_are_globally_ordered_despite_task_retries(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 7, rng.randrange(100)]) for _ in range(500)]
    with scoped_settings(spark, NO_COALESCING):
        numbered_df = add_row_numbers(
            fail_first_attempt(from_rows(spark, zip(values), "value int")), ["value"]
        )
    assert len(partition_sizes(numbered_df)) > 4
    assert collect_tuples(numbered_df) == list(
        enumerate(sorted(values, key=lambda v: (v is not None, v)), start=1)
    )


@pytest.mark.parametrize(
    "margin", [6.0, 0.4], ids=["usual margin", "margin that needs widening"]
)
def test_stratified_sample_has_exact_size_and_uniform_distribution(
    spark, margin, either_join
):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "IF(id < 3, -1, nullif(id % 4, 0)) AS stratum"
    )
    sample = stratified_sample(
        df, "stratum", one_in=10, at_least=5, margin=margin
    ).collect()
    assert Counter(row.stratum for row in sample) == {
        -1: 3,
        None: 500,
        1: 500,
        2: 500,
        3: 500,
    }
    assert len({row.id for row in sample}) == len(sample)
    assert sum(row.sample_weight for row in sample) == pytest.approx(20_000)
    assert all(
        150 < count < 250
        for count in Counter(row.id // 2000 for row in sample).values()
    )


def test_least_squares_is_exact_at_integer_bounds(spark):
    df = spark.range(2**31 - 50, 2**31).selectExpr(
        "int(id) AS x", "int(3 * (2147483647 - id)) AS y"
    )
    model = fit_least_squares(df, ["x"], "y")
    assert (model.intercept, model.coefficients) == (3 * (2**31 - 1), {"x": -3})


def test_single_incompatible_value_widens_inferred_type(spark):
    cases = [
        ("int", ["-2147483648", "007", None]),
        ("bigint", ["1", "2147483648", "1"]),
        ("double", ["1", "9223372036854775808", "1"]),
        ("double", ["1", "-1.5", "2E-3"]),
        ("date", ["2016-02-29", None, "1999-12-31"]),
        ("string", ["2016-02-29", "2015-02-29", None]),
        ("string", ["2016-02-29", "1", None]),
        ("string", ["1", " 1", "1"]),
        ("string", ["1", "+1", "NaN"]),
        ("string", [None, None, None]),
    ]
    schema = ", ".join(f"c{index} string" for index in range(len(cases)))
    strings_df = from_rows(
        spark, zip(*(values for _, values in cases), strict=True), schema
    )
    expected = [data_type for data_type, _ in cases]
    assert [
        row.data_type for row in sorted(infer_types(strings_df).collect())
    ] == expected
    assert [
        data_type
        for _, data_type in strings_df.select(
            *cast_to_inferred_types(strings_df)
        ).dtypes
    ] == expected


def test_cast_to_types_nulls_only_invalid_values(spark):
    df = from_rows(
        spark,
        [("4", "2015-01-02", "01"), ("4.0", "soon", "2")],
        "n string, day string, code string",
    )
    typed_df = cast_to_types(df, {"n": "int", "day": "date", "code": "string"})
    assert collect_tuples(typed_df) == [(4, date(2015, 1, 2), "01"), (None, None, "2")]


def test_timestamp_ntz_converts_as_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(2016, 9, 25, 3, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    df = from_rows(spark, zip(timestamps), "time timestamp_ntz")
    instant = to_utc_instant(col("time"))
    converted_df = df.select(unix_micros(instant), to_epoch_seconds(col("time")))
    assert collect_tuples(converted_df) == [
        (1_474_772_400_000_001, 1_474_772_400),
        (-1, -1),
    ]


def test_map_records_round_trip_preserves_values(spark):
    schema = "id bigint, name string, price decimal(5,2), at timestamp_ntz, tags array<struct<text: string>>"
    rows = [
        (2**63 - 1, "é", Decimal("1.50"), datetime(2016, 9, 25, 3), [{"text": "a"}]),
        (None,) * 5,
    ]
    assert (
        collect_tuples(
            map_records(
                from_rows(spark, rows, schema).coalesce(1),
                lambda record: record,
                schema,
            )
        )
        == rows
    )


def test_setup_runs_once_per_partition_regardless_of_batch_count(spark):
    setup_calls = spark.sparkContext.accumulator(0)

    def set_up():
        setup_calls.add(1)
        return TaskContext.get().partitionId()

    def count_records(records, partition_id):
        yield partition_id, sum(1 for _ in records)

    counts_df = map_partitions(
        spark.range(50_000, numPartitions=2),
        count_records,
        "partition int, rows int",
        set_up,
    )
    assert sorted(collect_tuples(counts_df)) == [(0, 25_000), (1, 25_000)]
    assert setup_calls.value == 2
