"""Compare each deterministic job with its DuckDB reference query on generated, edge-case and empty tables."""

from __future__ import annotations

import pytest

from tablewright.jobs import inventory
from tablewright.jobs.flights import duckdb_sql as flight_sql
from tablewright.jobs.flights import ingest as flight_ingest
from tablewright.jobs.flights import loads as flight_loads
from tablewright.jobs.flights import quality as flight_quality
from tablewright.jobs.flights import reports as flight_reports
from tablewright.jobs.flights import scripts as flight_scripts
from tablewright.jobs.flights import upkeep as flight_upkeep
from tablewright.jobs.offers import catalog as offer_catalog
from tablewright.jobs.offers import duckdb_sql as offer_sql
from tablewright.jobs.orders import duckdb_sql as order_sql
from tablewright.jobs.orders import families as order_families
from tablewright.jobs.orders import trading as order_trading
from tablewright.jobs.orders import trees as order_trees
from tablewright.jobs.orders import wide_table as order_table
from tablewright.jobs.posts import duckdb_sql as post_sql
from tablewright.jobs.posts import ingest as post_ingest
from tablewright.jobs.posts import live as post_live
from tablewright.jobs.posts import reports as post_reports
from tablewright.jobs.records import duckdb_sql as record_sql
from tablewright.jobs.records import loads as record_loads
from tablewright.jobs.shipping import duckdb_sql as shipping_sql
from tablewright.jobs.shipping import imports as shipping_imports
from tablewright.plans.summary import PlanSummary
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    flight_loads.flight_text_load: flight_sql.VALID_FEED_ROWS,
    flight_loads.flight_parquet_load: flight_sql.VALID_ARCHIVE_ROWS,
    flight_loads.flight_load_by_extension: flight_sql.COMBINED_MONTHLY_TOTALS,
    flight_loads.flight_text_strict_files: flight_sql.FILE_VALIDATION_RESULTS,
    flight_loads.flight_feed_merge: flight_sql.MERGED_ARCHIVE,
    flight_ingest.flight_incremental_load: flight_sql.FILES_BY_RUN,
    flight_ingest.stream_flight_lines: flight_sql.FEED_ROWS_WITH_CARRIER_NAME,
    flight_scripts.client_sql_live_tables: flight_sql.CARRIER_TOTALS_BY_STAGE,
    flight_upkeep.required_columns_guard: flight_sql.REQUIRED_COLUMN_NULLS,
    flight_upkeep.char_varchar_columns: flight_sql.PADDED_CODE_PAIRS,
    flight_quality.flight_text_rejects: flight_sql.REJECTED_LINES,
    flight_quality.flight_text_lenient_parse: flight_sql.LENIENT_FEED_ROWS,
    flight_quality.delimited_field_audit: flight_sql.FIELD_AUDIT,
    flight_quality.flight_feed_diff: flight_sql.FEED_DIFFERENCES,
    flight_quality.repeated_flight_reports: flight_sql.DUPLICATE_LEGS,
    flight_quality.bucket_key_skew: flight_sql.KEY_SKEW,
    flight_reports.late_arrival_share: flight_sql.LATE_SHARE,
    flight_reports.worst_delays_top: flight_sql.WORST_DELAYS,
    flight_reports.diverted_aircraft_days: flight_sql.DIVERTED_DAYS,
    flight_reports.delay_slot_histogram: flight_sql.DELAY_HISTOGRAM,
    flight_reports.carrier_month_report: flight_sql.CARRIER_MONTHS,
    flight_reports.route_delay_ranking: flight_sql.WORST_ROUTES,
    flight_reports.delay_cause_rollup: flight_sql.DELAY_CAUSE_TOTALS,
    flight_reports.aircraft_delay_carryover: flight_sql.DELAY_CARRYOVER,
    flight_reports.airport_min_legs: flight_sql.FEWEST_LEGS,
    flight_reports.approx_delay_percentiles: flight_sql.DELAY_PERCENTILES,
    order_families.order_family: order_sql.FAMILY_EXTRACT,
    order_families.order_family_summary: order_sql.FAMILY_SUMMARY,
    order_families.merged_order_families: order_sql.FAMILY_GROUPS,
    order_families.keyed_tables_join: order_sql.EVENTS_WITH_ROOTS,
    order_families.stream_order_family: order_sql.FOLLOWED_FAMILY_EVENTS,
    order_trees.order_chain_depth: order_sql.CHAIN_DEPTHS,
    order_trees.order_subtree_totals: order_sql.SUBTREE_TOTALS,
    order_trees.missing_parent_orders: order_sql.MISSING_PARENTS,
    order_trees.order_routing_matrix: order_sql.ROUTING_MATRIX,
    order_trading.sql_text_query: order_sql.RECENT_ORDERS,
    order_trading.order_price_arithmetic: order_sql.PRICE_METRICS,
    order_trading.ticker_daily_volume: order_sql.DAILY_VOLUMES,
    order_trading.order_state_upsert: order_sql.CURRENT_STATES,
    order_table.wide_table_load: order_sql.VALID_EVENTS,
    order_table.table_schema_fetch: order_sql.DECLARED_COLUMNS,
    order_table.wide_table_profile: order_sql.COLUMN_PROFILE,
    post_ingest.post_stream_table: post_sql.FLAT_POSTS,
    post_ingest.post_stream_restart: post_sql.FLAT_DELIVERIES,
    post_ingest.post_backfill_and_stream: post_sql.DELIVERIES_BY_LOAD,
    post_ingest.stream_json_posts: post_sql.FLAT_JSON_POSTS,
    post_ingest.stream_hashtag_rows: post_sql.HASHTAG_ROWS,
    post_live.stream_latest_posts: post_sql.LATEST_POSTS,
    post_live.stream_hashtag_windows: post_sql.HASHTAG_WINDOWS,
    post_live.stream_country_totals: post_sql.COUNTRY_TOTALS,
    post_reports.hashtag_top_by_language: post_sql.TOP_TAGS,
    post_reports.post_reply_threads: post_sql.REPLY_THREADS,
    post_reports.partition_function_map: post_sql.MENTIONS,
    shipping_imports.csv_inferred_schema: shipping_sql.INFERRED_TYPES,
    shipping_imports.csv_infer_and_export: shipping_sql.TYPED_ORDERS,
    record_loads.column_table_load: record_sql.ALL_TRIPLES,
    record_loads.row_table_load: record_sql.ROW_TABLE_TRIPLES,
    record_loads.keyed_table_positional_load: record_sql.RENAMED_RECORDS,
    record_loads.row_inserts_visible: record_sql.VISIBLE_AFTER_EACH_CALL,
    record_loads.csv_export_external_table: record_sql.RECORDS_AS_TEXT,
    record_loads.int_text_conversion: record_sql.TEXT_CONVERSIONS,
    offer_catalog.client_key_lookup: offer_sql.OFFERS_FOR_ONE_PART,
    offer_catalog.table_reopen: offer_sql.ALL_OFFERS,
    offer_catalog.table_create_drop_lifecycle: offer_sql.LIFECYCLE_STATES,
    offer_catalog.cheapest_supplier: offer_sql.CHEAPEST_SUPPLIERS,
    inventory.table_row_counts: inventory.ROW_COUNTS_SQL,
}

JOBS_WITH_JOINS = [
    flight_loads.flight_text_strict_files,
    flight_loads.flight_feed_merge,
    flight_quality.flight_feed_diff,
    flight_quality.repeated_flight_reports,
    flight_reports.diverted_aircraft_days,
    flight_reports.carrier_month_report,
    flight_reports.airport_min_legs,
    order_families.order_family,
    order_families.merged_order_families,
    order_families.stream_order_family,
    order_trees.order_chain_depth,
    order_trees.order_subtree_totals,
    order_trees.order_routing_matrix,
    post_reports.post_reply_threads,
]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, job, data_dir):
    result_df = job(spark, data_dir)
    assert not PlanSummary.of(result_df).pairs_all_rows
    assert_matches_sql(result_df, data_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", JOBS_WITH_JOINS, ids=lambda job: job.__name__)
def test_job_matches_sql_without_broadcasts(
    spark, job, awkward_dir, without_broadcasts
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [
        flight_loads.flight_text_load,
        flight_loads.flight_parquet_load,
        post_ingest.stream_json_posts,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_when_rejects_are_counted_first(
    spark, job, awkward_dir, as_large_loads
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])
