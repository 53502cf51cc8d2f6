"""Check jobs with random, approximate or layout-dependent results against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablewright.jobs.flights import models, upkeep
from tablewright.jobs.flights.inputs import FLIGHTS
from tablewright.jobs.offers.catalog import table_preview
from tablewright.jobs.orders.wide_table import approx_column_cardinality
from tablewright.jobs.posts.duckdb_sql import FLAT_DELIVERIES
from tablewright.jobs.posts.ingest import stream_current_batch_query
from tablewright.jobs.posts.live import stream_frequent_hashtags
from tablewright.jobs.records.loads import keyless_bucket_load
from tests.awkward_tables import make_flight
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    run_duckdb_query,
    collect_tuples,
    write_dataset,
)


def test_bucket_stats_report_each_day_in_one_bucket(spark, data_dir):
    bucket_stats = upkeep.table_bucket_census(spark, data_dir).collect()
    counts_by_day = dict(
        collect_tuples(
            run_duckdb_query(
                data_dir, "SELECT dayofmonth, count(*) FROM flights GROUP BY 1"
            )
        )
    )
    assert sorted((row.dayofmonth, row.key_rows) for row in bucket_stats) == sorted(
        counts_by_day.items()
    )
    for row in bucket_stats:
        assert row.bucket_id in range(7)
        assert row.bucket_rows == sum(
            other.key_rows for other in bucket_stats if other.bucket_id == row.bucket_id
        )
        assert row.table_rows == sum(counts_by_day.values())


def test_compaction_preserves_rows_and_reduces_file_count(spark, data_dir):
    result_df = upkeep.table_compaction(spark, data_dir)
    daily_totals_sql = """
        SELECT yeari, monthi, dayofmonth, count(*) AS flight_rows, sum(arrdelay)::BIGINT AS delay_sum
        FROM flights GROUP BY ALL"""
    assert_matches_sql(
        result_df.drop("files_before", "files_after"), data_dir, daily_totals_sql
    )
    for files_before, files_after in collect_multiset(
        result_df.select("files_before", "files_after")
    ):
        assert files_after <= 7 < files_before


def test_keyless_buckets_are_balanced(spark, data_dir):
    buckets = keyless_bucket_load(spark, data_dir).collect()
    [(total,)] = collect_tuples(
        run_duckdb_query(data_dir, "SELECT count(*) FROM int_triples")
    )
    assert [row.bucket_id for row in buckets] == list(range(7))
    assert sum(row.bucket_rows for row in buckets) == total
    assert all(
        row.table_rows == total and abs(row.bucket_rows - total / 7) <= 3
        for row in buckets
    )


def test_preview_returns_subset_of_table_rows(spark, data_dir):
    preview_rows = collect_multiset(table_preview(spark, data_dir))
    table_rows = collect_multiset(run_duckdb_query(data_dir, "FROM partsupp"))
    assert preview_rows <= table_rows
    assert preview_rows.total() == min(100, table_rows.total())


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    estimates = approx_column_cardinality(spark, data_dir).collect()
    [non_null_counts] = run_duckdb_query(
        data_dir, "SELECT count(COLUMNS(*)) FROM order_details"
    ).to_pylist()
    [distinct_counts] = run_duckdb_query(
        data_dir, "SELECT count(DISTINCT COLUMNS(*)) FROM order_details"
    ).to_pylist()
    assert sorted((row.column_name, row.filled_rows) for row in estimates) == sorted(
        non_null_counts.items()
    )
    for row in estimates:
        assert row.distinct_estimate == pytest.approx(
            distinct_counts[row.column_name], rel=0.05
        )


def test_frequent_hashtag_counts_are_within_error_bound(spark, data_dir):
    tags_sql = "SELECT lower(tag.text) FROM (SELECT unnest(hashtags) AS tag FROM posts) WHERE tag.text != ''"
    tag_counts = Counter(
        tag for (tag,) in collect_tuples(run_duckdb_query(data_dir, tags_sql))
    )
    estimates = stream_frequent_hashtags(spark, data_dir).collect()
    total = tag_counts.total()
    assert {row.tag for row in estimates} >= {
        tag for tag, count in tag_counts.items() if count >= 0.005 * total
    }
    for row in estimates:
        assert row.total_uses == total
        assert tag_counts[row.tag] >= 0.004 * total
        assert 0 <= tag_counts[row.tag] - row.use_estimate <= 0.0005 * total


def test_each_delivery_appears_in_exactly_one_micro_batch(spark, data_dir):
    result_df = stream_current_batch_query(spark, data_dir)
    assert_matches_sql(result_df.drop("batch_no"), data_dir, FLAT_DELIVERIES)
    assert result_df.isEmpty() or set(
        collect_multiset(result_df.select("batch_no"))
    ) == {(1,), (2,), (3,)}


def test_stratified_sample_size_weight_and_late_share_per_carrier(spark, data_dir):
    sample_df = models.stratified_flight_sample(spark, data_dir)
    assert collect_multiset(sample_df.drop("sample_weight")) <= collect_multiset(
        run_duckdb_query(data_dir, "FROM flights")
    )
    sampled_rows = sample_df.collect()
    strata_sql = "SELECT uniquecarrier, count(*), count(*) FILTER (arrdelay >= 15) FROM flights GROUP BY 1"
    for carrier, row_count, late_count in collect_tuples(
        run_duckdb_query(data_dir, strata_sql)
    ):
        expected_size = min(row_count, max(50, math.ceil(row_count / 20)))
        carrier_rows = [row for row in sampled_rows if row.uniquecarrier == carrier]
        assert [row.sample_weight for row in carrier_rows] == [
            row_count / expected_size
        ] * expected_size
        late_share = (
            sum((row.arrdelay or 0) >= 15 for row in carrier_rows) / expected_size
        )
        assert late_share == pytest.approx(
            late_count / row_count, abs=2 / math.sqrt(expected_size)
        )


def test_classifier_scores_every_held_out_flight(spark, data_dir):
    scored_df = models.late_arrival_classifier(spark, data_dir)
    holdout_sql = """
        SELECT monthi, dayofweek, crsdeptime, uniquecarrier, origin, dest, distance, (arrdelay >= 15)::INT AS is_late
        FROM flights WHERE monthi > 9 AND arrdelay IS NOT NULL"""
    assert_matches_sql(scored_df.drop("late_probability"), data_dir, holdout_sql)
    scores = set(collect_tuples(scored_df.drop("is_late")))
    assert all(0 < row[-1] < 1 for row in scores)
    assert len({row[:-1] for row in scores}) == len(scores)


def test_classifier_ranks_held_out_flights_better_than_chance(spark, generated_dir):
    scored_pdf = pd.DataFrame(
        models.late_arrival_classifier(spark, generated_dir).toArrow().to_pydict()
    )
    is_late = scored_pdf.is_late == 1
    auc = (
        scored_pdf.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert auc >= 0.62


def test_classifier_does_not_train_on_held_out_flights(spark, tmp_path_factory):
    def predict_by_origin(holdout_delay):
        input_dir = tmp_path_factory.mktemp("flights")
        train = [
            make_flight(monthi=1, origin=origin, arrdelay=delay)
            for origin, delay in [("A", 0), ("B", 60)] * 9
        ]
        write_dataset(
            input_dir,
            FLIGHTS,
            train
            + [make_flight(origin=origin, arrdelay=holdout_delay) for origin in "ABC"],
        )
        return dict(
            collect_tuples(
                models.late_arrival_classifier(spark, str(input_dir)).select(
                    "origin", "late_probability"
                )
            )
        )

    scores = predict_by_origin(0)
    assert scores["A"] < scores["C"] < scores["B"]
    assert predict_by_origin(60) == scores


def test_regression_matches_numpy(spark, generated_dir):
    input_sql = "FROM (SELECT monthi, arrdelay, 1, depdelay, taxiout, distance FROM flights) WHERE COLUMNS(*) IS NOT NULL"
    flights = np.array(
        collect_tuples(run_duckdb_query(generated_dir, input_sql)), dtype=float
    )
    train = flights[flights[:, 0] <= 9]
    test = flights[flights[:, 0] > 9]
    weights = np.linalg.lstsq(train[:, 2:], train[:, 1])[0]
    rmse = np.sqrt(np.mean((test[:, 2:] @ weights - test[:, 1]) ** 2))
    [report] = collect_tuples(models.arrival_delay_regression(spark, generated_dir))
    assert report == pytest.approx((len(train), len(test), *weights, rmse), rel=1e-9)


@pytest.mark.parametrize("count", [0, 12])
def test_regression_reports_only_counts_when_rank_deficient(spark, tmp_path, count):
    collinear_rows = [
        make_flight(monthi=1 + n, depdelay=n, taxiout=n * n, distance=3 * n + 7)
        for n in range(count)
    ]
    write_dataset(tmp_path, FLIGHTS, collinear_rows)
    [report] = collect_tuples(models.arrival_delay_regression(spark, str(tmp_path)))
    assert report == (min(count, 9), max(count - 9, 0), None, None, None, None, None)
