"""Tests for the query plans, output ordering and storage side effects of jobs."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tablewright.jobs.flights import quality, reports
from tablewright.jobs.flights.ingest import load_new_files
from tablewright.jobs.flights.inputs import FLIGHTS
from tablewright.jobs.flights.loads import load_flights
from tablewright.jobs.flights.upkeep import append_in_stages
from tablewright.jobs.inventory import table_storage_audit
from tablewright.jobs.offers.catalog import cheapest_supplier, client_key_lookup
from tablewright.jobs.orders import families, trading, wide_table
from tablewright.jobs.posts.reports import hashtag_top_by_language
from tablewright.jobs.records.loads import load_key_values, load_typed_records
from tablewright.operators.classifier import fit_odds_model
from tablewright.plans.summary import PlanSummary
from tablewright.sources.records import from_rows
from tests.awkward_tables import make_flight_line
from tests.support import collect_multiset, run_duckdb_query, collect_tuples

# Per job: (max shuffles, max scanned fields, filter that must be pushed down to the scan).
PLAN_BUDGETS = {
    quality.flight_text_rejects: (0, 3, ""),
    quality.flight_text_lenient_parse: (0, 2, ""),
    quality.flight_feed_diff: (1, 30, "GreaterThanOrEqual(monthi,12)"),
    quality.bucket_key_skew: (2, 4, ""),
    reports.late_arrival_share: (1, 1, ""),
    reports.worst_delays_top: (0, 8, "IsNotNull(arrdelay)"),
    reports.diverted_aircraft_days: (1, 11, "EqualTo(diverted,1)"),
    reports.carrier_month_report: (1, 6, ""),
    reports.route_delay_ranking: (2, 3, "IsNotNull(dest)"),
    reports.approx_delay_percentiles: (2, 2, "IsNotNull(origin)"),
    families.order_family: (2, 194, "EqualTo(src_sys,CRIO)"),
    families.order_family_summary: (2, 6, "GreaterThanOrEqual(trd_date,20160413)"),
    trading.sql_text_query: (0, 6, "EqualTo(src_sys,CRIO)"),
    trading.ticker_daily_volume: (2, 6, "EqualTo(sys_order_stat_cd,FILLED)"),
    wide_table.approx_column_cardinality: (1, 194, ""),
    hashtag_top_by_language: (3, 5, "IsNotNull(author.lang)"),
    client_key_lookup: (0, 5, "EqualTo(ps_partkey,2)"),
    cheapest_supplier: (2, 4, "GreaterThan(ps_availqty,0)"),
}

# VARCHAR columns of the order table, grouped by declared length. Unlisted ones are VARCHAR(20).
ORDER_TEXT_LENGTHS = {
    1: """solicited_fg cncl_by_fg rule80af limit_order_disp_ind merged_order_fg reg_nms_prints rule92
        synthetic_fg anonymous_order_fg cb_swap_order_fg as_of_trd_fg""",
    4: """order_restr short_sell_exempt_cd dest_id_src reject_reason_cd multileg_rpt_type order_action_type
        barrier_style auto_ioi_ref_type trading_type order_trd_type""",
    32: """ticker_symbol""",
    64: """sys_order_id sys_parent_order_id sys_alt_order_id sys_root_order_id glb_root_order_id rcvd_order_id
        event_initiator_id trdr_sys_logon_id sys_acct_id_src cust_exch_acct_id sys_security_alt_id
        exec_instr merged_to_order_id client_order_refid client_order_orig_refid sent_to_order_id
        reg_nms_link_id discretion_price basket_order_id sls_person_id parent_clrefid created_by
        external_trdr_id sys_client_acct_id sys_trdr_id src_feed_ref_cd sys_security_id
        glb_root_order_id_suffix exch_participant_id ioi_qty cmsn sys_leg_ref_id exch_order_id deal_id
        cxl_reason""",
    120: """sys_order_stat_desc_txt""",
    128: """data_sndg_sys_nm parent_order_sys_nm glb_root_order_sys_nm cust_acct_mnemonic channel_nm digest_key""",
    256: """locate_id locate_broker credit_breach_override info_barrier_id""",
    512: """security_desc""",
    2000: """locate_override_reason reg_nms_excep_txt rule92_override_txt exmpt_stgy_price_inst setl_instrs
        comment_txt""",
}


@pytest.mark.parametrize("job", PLAN_BUDGETS, ids=lambda job: job.__name__)
def test_plan_stays_within_budget(spark, generated_dir, job):
    plan, (max_shuffles, max_fields, pushed_filter) = (
        PlanSummary.of(job(spark, generated_dir)),
        PLAN_BUDGETS[job],
    )
    assert plan.shuffles <= max_shuffles
    assert 0 < len(plan.scanned_fields) <= max_fields
    assert pushed_filter in plan.pushed_filters
    assert not plan.runs_python


@pytest.mark.parametrize("job", PLAN_BUDGETS, ids=lambda job: job.__name__)
def test_disabling_broadcasts_adds_only_join_shuffles(
    spark, generated_dir, job, without_broadcasts
):
    plan = PlanSummary.of(job(spark, generated_dir))
    assert plan.shuffles <= PLAN_BUDGETS[job][0] + 2 * plan.operators.count(
        "SortMergeJoin"
    )
    assert plan.operators.count("Scan") <= 8


def test_classifier_scan_count_is_linear_in_feature_count(spark, without_broadcasts):
    df = spark.range(200)
    for num_features in (1, 4):
        model = fit_odds_model(
            df, [col("id") % (2 + n) for n in range(num_features)], col("id") % 2 == 0
        )
        assert (
            PlanSummary.of(model.score(df, "odds")).operators.count("Scan")
            == 3 * num_features
        )


def test_schema_fetch_returns_declared_types_without_copying_rows(
    spark, generated_dir, tmp_path
):
    lengths = {
        name: length
        for length, names in ORDER_TEXT_LENGTHS.items()
        for name in names.split()
    }
    source_schema = collect_tuples(
        run_duckdb_query(
            generated_dir,
            "SELECT column_name, lower(column_type) FROM (DESCRIBE order_details)",
        )
    )
    expected = [
        (
            name,
            (
                f"varchar({lengths.get(name, 20)})"
                if data_type == "varchar"
                else data_type.replace("integer", "int")
            ),
        )
        for name, data_type in source_schema
    ]
    assert (
        collect_tuples(
            wide_table.table_schema_fetch(spark, generated_dir).select(
                "column_name", "data_type"
            )
        )
        == expected
    )
    assert not spark.table("app.order_details").inputFiles()
    spark.range(1).write.parquet(str(tmp_path / "order_details.parquet"))
    with pytest.raises(ValueError, match="differ"):
        wide_table.table_schema_fetch(spark, str(tmp_path))


def test_storage_audit_counts_live_rows_and_orphaned_files(spark, data_dir):
    report = {
        row.table_name: row for row in table_storage_audit(spark, data_dir).collect()
    }
    assert {name: row.table_exists for name, row in report.items()} == {
        "flights": 1,
        "carriers": 1,
        "partsupp": 0,
    }
    assert report["flights"].live_rows == FLIGHTS.read(spark, data_dir).count()
    assert report["partsupp"][2:5] == (0, 0, 0) and report["carriers"][5:] == (0, 0)
    assert all(
        report[name].leftover_files and report[name].leftover_bytes
        for name in ("flights", "partsupp")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, generated_dir):
    assert (
        PlanSummary.of(hashtag_top_by_language(spark, generated_dir)).operators.count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_join_on_parsed_fields_splits_each_line_once(spark, generated_dir):
    assert (
        PlanSummary.of(quality.flight_feed_diff(spark, generated_dir)).text.count(
            "split("
        )
        == 1
    )


def test_order_family_extract_is_sorted(spark, generated_dir):
    sort_keys = [
        (row.glb_root_order_id, row.trd_date)
        for row in families.order_family(spark, generated_dir).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_every_input_line_is_loaded_or_rejected(warehouse, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        make_flight_line(arrdelay=-19),
        make_flight_line(arrdelay=None),
        "",
        make_flight_line(deptime="+5"),
    ]
    (tmp_path / "legs.txt").write_text("\n".join(lines))
    table = load_flights(warehouse, str(tmp_path / "legs.txt"), "legs")
    assert collect_multiset(table.read().select("arrdelay", "arrdelayslot")) == {
        (-19, 1): 1,
        (None, 0): 1,
    }
    assert table.definition.required_columns == [
        "yeari",
        "monthi",
        "dayofmonth",
        "dayofweek",
    ]
    assert collect_tuples(warehouse.read("legs_rejects").select("line", "reason")) == [
        (lines[2], "field_count"),
        (lines[3], "not_integer"),
    ]


def test_incremental_load_ingests_each_file_once(warehouse, tmp_path):
    for run_no, filename in enumerate(["b.txt", "a.txt", None], start=1):
        if filename:
            (tmp_path / filename).write_text(make_flight_line())
        load_new_files(warehouse, str(tmp_path), "legs", run_no)
    assert warehouse.read("legs").count() == 2
    loaded_files = collect_tuples(warehouse.read("legs_files"))
    assert {(Path(file).name, run_no) for file, run_no in loaded_files} == {
        ("b.txt", 1),
        ("a.txt", 2),
    }


def test_rejected_batch_is_reported_and_leaves_table_unchanged(
    spark, warehouse, awkward_dir
):
    flights_df = FLIGHTS.read(spark, awkward_dir)
    null_year_df = flights_df.replace(2016, None, "yeari")
    accepted, rejected, repeated = append_in_stages(
        warehouse, {"good": flights_df, "bad": null_year_df, "again": flights_df}
    ).collect()
    assert (
        accepted.failure is None and "required_null in column yeari" in rejected.failure
    )
    assert (
        accepted.visible_rows
        == rejected.visible_rows
        == repeated.visible_rows / 2
        == flights_df.count()
    )


def test_keyed_table_accepts_row_inserts_and_bulk_append(spark, warehouse):
    table = load_key_values(
        warehouse,
        [(1, 11), (2, 11)],
        from_rows(spark, [(1, 2), (1, 2)], "a int, b int"),
    )
    assert collect_multiset(table.read()) == {(1, 11): 1, (2, 11): 1, (1, 2): 2}


def test_records_failing_type_conversion_are_quarantined_unchanged(spark, warehouse):
    records = [(1, "007", "a", "b"), (2, "+5", "a", "b"), (3, "1", "x" * 21, None)]
    table = load_typed_records(
        warehouse,
        [(9, 11)],
        from_rows(spark, records, "k int, v string, a string, b string"),
    )
    assert collect_multiset(table.read()) == {
        (1, 7, "a", "b"): 1,
        (9, 11, None, None): 1,
    }
    assert sorted(collect_tuples(warehouse.read("typed_records_rejects"))) == [
        (*records[1], "not_integer", "value"),
        (*records[2], "too_long", "other1"),
    ]
