"""The trading order events dataset: one row per order version in a source system."""

from __future__ import annotations

from tablewright.sources.dataset import Dataset

# Declared schema, in table column order. Raw string values may exceed their declared lengths.
ORDER_COLUMNS = """
    single_order_did bigint, sys_order_id varchar(64), sys_order_ver int, data_sndg_sys_nm varchar(128),
    src_sys varchar(20), sys_parent_order_id varchar(64), sys_parent_order_ver smallint,
    parent_order_trd_date varchar(20), parent_order_sys_nm varchar(128), sys_alt_order_id varchar(64),
    trd_date varchar(20), give_up_broker varchar(20), event_rcv_ts timestamp_ntz,
    sys_root_order_id varchar(64), glb_root_order_id varchar(64), glb_root_order_sys_nm varchar(128),
    glb_root_order_rcv_ts timestamp_ntz, sys_order_stat_cd varchar(20), sys_order_stat_desc_txt varchar(120),
    dw_stat_cd varchar(20), event_ts timestamp_ntz, order_owner_firm_id varchar(20),
    rcvd_order_id varchar(64), event_initiator_id varchar(64), trdr_sys_logon_id varchar(64),
    solicited_fg varchar(1), rcvd_from_firmid_cd varchar(20), rcv_desk varchar(20),
    sys_acct_id_src varchar(64), cust_acct_mnemonic varchar(128), cust_slang varchar(20),
    sys_acct_type varchar(20), cust_exch_acct_id varchar(64), sys_security_alt_id varchar(64),
    ticker_symbol varchar(32), ticker_symbol_suffix varchar(20), product_cat_cd varchar(20), side varchar(20),
    limit_price decimal(38,18), stop_price decimal(38,18), order_qty decimal(18,4),
    total_executed_qty decimal(18,4), avg_price decimal(38,18), day_executed_qty decimal(18,4),
    day_avg_price decimal(38,18), remng_qty decimal(18,4), cncl_qty decimal(18,4), cncl_by_fg varchar(1),
    expire_ts timestamp_ntz, exec_instr varchar(64), time_in_force varchar(20), rule80af varchar(1),
    dest_firmid_cd varchar(20), sent_to_conduit varchar(20), sent_to_mpid varchar(20),
    rcv_method_cd varchar(20), limit_order_disp_ind varchar(1), merged_order_fg varchar(1),
    merged_to_order_id varchar(64), rcv_dept_id varchar(20), route_method_cd varchar(20),
    locate_id varchar(256), locate_ts timestamp_ntz, locate_override_reason varchar(2000),
    locate_broker varchar(256), order_brch_seq_txt varchar(20), ignore_cd varchar(20),
    client_order_refid varchar(64), client_order_orig_refid varchar(64), order_type_cd varchar(20),
    sent_to_order_id varchar(64), ask_price decimal(38,18), ask_qty decimal(18,4), bid_price decimal(38,18),
    bid_qty decimal(18,4), reg_nms_excep_cd varchar(20), reg_nms_excep_txt varchar(2000),
    reg_nms_link_id varchar(64), reg_nms_prints varchar(1), reg_nms_stop_time timestamp_ntz,
    sent_ts timestamp_ntz, rule92 varchar(1), rule92_override_txt varchar(2000), rule92_ratio decimal(25,10),
    exmpt_stgy_begin_time timestamp_ntz, exmpt_stgy_end_time timestamp_ntz,
    exmpt_stgy_price_inst varchar(2000), exmpt_stgy_qty decimal(18,4), capacity varchar(20),
    discretion_qty decimal(18,4), discretion_price varchar(64), brchid_cd varchar(20),
    basket_order_id varchar(64), pt_strtgy_cd varchar(20), setl_date varchar(20), setl_type varchar(20),
    setl_curr_cd varchar(20), setl_instrs varchar(2000), comment_txt varchar(2000), channel_nm varchar(128),
    flow_cat varchar(20), flow_class varchar(20), flow_tgt varchar(20), order_flow_entry varchar(20),
    order_flow_channel varchar(20), order_flow_desk varchar(20), flow_sub_cat varchar(20),
    strtgy_cd varchar(20), rcvd_from_vendor varchar(20), rcvd_from_conduit varchar(20),
    sls_person_id varchar(64), synthetic_fg varchar(1), synthetic_type varchar(20), fxrt decimal(25,8),
    parent_clrefid varchar(64), ref_time_id int, opt_contract_qty decimal(18,4), ocean_product_id bigint,
    created_by varchar(64), created_date timestamp_ntz, firm_acct_id bigint, dest varchar(20),
    cntry_cd varchar(20), dw_single_order_cat varchar(20), client_acct_id bigint,
    external_trdr_id varchar(64), anonymous_order_fg varchar(1), sys_security_alt_src varchar(20),
    curr_cd varchar(20), event_type_cd varchar(20), sys_client_acct_id varchar(64),
    sys_firm_acct_id varchar(20), sys_trdr_id varchar(64), dest_id int, opt_put_or_call varchar(20),
    src_feed_ref_cd varchar(64), digest_key varchar(128), eff_ts timestamp_ntz, entry_ts timestamp_ntz,
    opt_strike_price decimal(38,18), opt_maturity_date varchar(20), order_restr varchar(4),
    short_sell_exempt_cd varchar(4), quote_time timestamp_ntz, sls_credit varchar(20),
    sys_security_id varchar(64), sys_security_id_src varchar(20), sys_src_sys_id varchar(20),
    sys_order_id_unique_suffix varchar(20), dest_id_src varchar(4), glb_root_src_sys_id varchar(20),
    glb_root_order_id_suffix varchar(64), sys_root_order_id_suffix varchar(20),
    sys_parent_order_id_suffix varchar(20), credit_breach_percent decimal(25,10),
    credit_breach_override varchar(256), info_barrier_id varchar(256), exch_participant_id varchar(64),
    reject_reason_cd varchar(4), directed_dest varchar(20), reg_nms_link_type varchar(20),
    conver_ratio decimal(18,9), stock_ref_price decimal(38,18), cb_swap_order_fg varchar(1),
    ev decimal(38,18), sys_data_modified_ts timestamp_ntz, cmsn_type varchar(20),
    sys_credit_trdr_id varchar(20), sys_entry_user_id varchar(20), open_close_cd varchar(20),
    as_of_trd_fg varchar(1), handling_instr varchar(20), security_desc varchar(512),
    minimum_qty decimal(21,6), cust_or_firm varchar(20), maximum_show decimal(21,6),
    security_sub_type varchar(20), multileg_rpt_type varchar(4), order_action_type varchar(4),
    barrier_style varchar(4), auto_ioi_ref_type varchar(4), peg_offset_val decimal(10,2),
    auto_ioi_offset decimal(28,12), ioi_price decimal(28,12), tgt_price decimal(28,12), ioi_qty varchar(64),
    ioi_order_qty decimal(18,4), cmsn varchar(64), sys_leg_ref_id varchar(64), trading_type varchar(4),
    exch_order_id varchar(64), deal_id varchar(64), order_trd_type varchar(4), cxl_reason varchar(64)
"""

ORDER_DETAILS = Dataset("order_details", ORDER_COLUMNS)

# Default filters for the family jobs: the earliest trade date (a yyyyMMdd string) and the source system.
SINCE = "20160413"
SYSTEM = "CRIO"
