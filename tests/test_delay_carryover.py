"""Tests for aircraft turnarounds between legs and their shuffle behaviour. All flight data is synthetic."""

from __future__ import annotations

import random

import pytest

from tablewright.jobs.flights.duckdb_sql import DELAY_CARRYOVER
from tablewright.jobs.flights.inputs import FLIGHTS
from tablewright.jobs.flights.reports import aircraft_delay_carryover
from tablewright.plans.summary import PlanSummary
from tablewright.session import scoped_settings
from tests.awkward_tables import INT_MAX, INT_MIN, make_flight
from tests.support import assert_matches_sql, collect_multiset, write_dataset


@pytest.fixture(
    params=[1000, 3, 1],
    ids=["no heavy aircraft", "some heavy", "all with a turn heavy"],
)
def any_weight(request, monkeypatch):
    monkeypatch.setattr("tablewright.operators.joins.ROWS_PER_SALT", request.param)


def report(tailnum, dep_time, arrdelay=None, depdelay=None, **date_fields) -> dict:
    return make_flight(
        tailnum=tailnum,
        crsdeptime=dep_time,
        arrdelay=arrdelay,
        depdelay=depdelay,
        **date_fields,
    )


def test_shuffles_only_reports_and_totals(spark, generated_dir):
    plan = PlanSummary.of(aircraft_delay_carryover(spark, generated_dir))
    assert plan.shuffles == 2
    assert [
        plan.operators.count(name)
        for name in ("Scan", "Sort", "Window", "BroadcastExchange")
    ] == [1, 1, 1, 0]
    assert (
        len(plan.scanned_fields) == 7 and "IsNotNull(crsdeptime)" in plan.pushed_filters
    )


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_window_uses_configured_partition_count(spark, generated_dir, setting):
    with scoped_settings(spark, {f"spark.sql.{setting}": 37}):
        assert (
            ", 37), REPARTITION_BY_NUM"
            in PlanSummary.of(aircraft_delay_carryover(spark, generated_dir)).text
        )


def test_skewed_aircraft_reports_are_aggregated_before_window(
    spark, tmp_path, without_broadcasts
):
    skewed_reports = [report("HEAVY", dep_time, 20, 20) for dep_time in (600, 900)] * 50
    write_dataset(
        tmp_path, FLIGHTS, [*skewed_reports, report("T1", 600), report("T1", 900)]
    )
    result_df = aircraft_delay_carryover(spark, str(tmp_path))
    operators = PlanSummary.of(result_df).operators
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Window")
    )
    assert collect_multiset(result_df) == {("HEAVY", 1, 1, 1): 1, ("T1", 1, 0, 0): 1}


def test_handles_duplicates_nulls_and_edge_values(spark, tmp_path, any_weight):
    reports = [
        *(
            report("conflicts", 600, *delays)
            for delays in [(15, 15), (0, 0), (None, None)]
        ),
        *(
            report("conflicts", 900, *delays)
            for delays in [(14, None), (None, 15), (0, 0)]
        ),
        *[report("conflicts", 1200, 99, 99)] * 2,
        *(report("no delays", dep_time) for dep_time in (600, 900)),
        *(report("one leg", dep_time, 20, 20) for dep_time in (600, 600, None)),
        *(report("two days", 100 * day, 20, 20, dayofmonth=day) for day in (1, 2)),
        *(
            report("odd times", dep_time, INT_MAX, INT_MAX)
            for dep_time in (INT_MIN, 0, INT_MAX)
        ),
        *(
            report("undated", dep_time, 20, 20, yeari=None)
            for dep_time in (600, 900) * 2
        ),
        report("undated", 700, 20, 20, monthi=None),
        *(
            report(tailnum, dep_time, 20, 20)
            for tailnum in (None, "", "NA", "na")
            for dep_time in (600, 900)
        ),
    ]
    write_dataset(tmp_path, FLIGHTS, reports)
    assert collect_multiset(aircraft_delay_carryover(spark, str(tmp_path))) == {
        ("conflicts", 2, 1, 1): 1,
        ("no delays", 1, 0, 0): 1,
        ("odd times", 2, 2, 2): 1,
        ("undated", 1, 1, 1): 1,
        ("na", 1, 1, 1): 1,
    }


def test_random_conflicting_reports_match_sql(spark, tmp_path, any_weight):
    rng = random.Random(1)
    reports = [
        report(
            f"T{rng.randrange(400)}",
            rng.randrange(4),
            *rng.choices([None, 14, 15], k=2),
        )
        for _ in range(2000)
    ]
    write_dataset(tmp_path, FLIGHTS, reports)
    assert_matches_sql(
        aircraft_delay_carryover(spark, str(tmp_path)), str(tmp_path), DELAY_CARRYOVER
    )
