"""Independent DuckDB reference queries that the tests compare with the output of the order jobs."""

from __future__ import annotations

import re

from tablewright.jobs.orders.inputs import ORDER_COLUMNS

_TYPES = dict(re.findall(r"(\w+) (\w+(?:\([0-9,]+\))?)", ORDER_COLUMNS))
_LENGTHS = dict(re.findall(r"(\w+) varchar\((\d+)\)", ORDER_COLUMNS))

_FAMILY_EVENTS = """order_details WHERE trd_date >= '20160413' AND glb_root_order_id IN (
    SELECT glb_root_order_id FROM order_details WHERE trd_date >= '20160413' AND src_sys = 'CRIO')"""

FAMILY_EXTRACT = f"SELECT '5-CTFIX_ORDER' AS srcfl, * FROM {_FAMILY_EVENTS}"

FOLLOWED_FAMILY_EVENTS = f"""
SELECT single_order_did, glb_root_order_id, sys_order_id, sys_order_ver, src_sys, trd_date, event_ts
FROM {_FAMILY_EVENTS}
"""

FAMILY_SUMMARY = f"""
SELECT glb_root_order_id, count(*) AS event_rows, count(DISTINCT sys_order_id) AS order_count,
    count(DISTINCT src_sys) AS system_count, min(event_ts) AS first_event, max(event_ts) AS last_event,
    coalesce(sum(total_executed_qty) FILTER (place = 1 AND sys_order_id IS NOT NULL), 0) AS executed_qty
FROM (SELECT *, row_number() OVER (
          PARTITION BY glb_root_order_id, sys_order_id ORDER BY total_executed_qty DESC NULLS LAST) AS place
      FROM {_FAMILY_EVENTS})
GROUP BY glb_root_order_id
"""

FAMILY_GROUPS = """
WITH RECURSIVE events AS (SELECT * FROM order_details WHERE glb_root_order_id IS NOT NULL),
merges AS (
    SELECT DISTINCT a.glb_root_order_id AS one, b.glb_root_order_id AS other
    FROM events a JOIN events b ON a.merged_to_order_id = b.sys_order_id),
links AS (SELECT one, other FROM merges UNION SELECT other, one FROM merges),
reached(origin, member) AS (
    SELECT glb_root_order_id, glb_root_order_id FROM events
    UNION SELECT origin, other FROM reached JOIN links ON member = one)
SELECT origin AS glb_root_order_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached GROUP BY origin
"""

_WITH_ANCESTORS = """
WITH RECURSIVE nodes AS (
    SELECT sys_order_id AS id, min(sys_parent_order_id) AS parent, coalesce(max(total_executed_qty), 0) AS quantity
    FROM order_details WHERE sys_order_id IS NOT NULL GROUP BY 1),
ancestry(below, above) AS (
    SELECT id, id FROM nodes
    UNION SELECT below, parent FROM ancestry JOIN nodes ON above = id WHERE parent IN (SELECT id FROM nodes))
"""

CHAIN_DEPTHS = f"""{_WITH_ANCESTORS}
SELECT below AS sys_order_id,
    CASE WHEN bool_or(parent IS NULL) THEN 'root'
         WHEN bool_or(parent NOT IN (SELECT id FROM nodes)) THEN 'missing' ELSE 'cycle' END AS chain_end,
    CASE WHEN bool_or(parent IS NULL OR parent NOT IN (SELECT id FROM nodes)) THEN count(*) - 1 END::INT AS depth
FROM ancestry JOIN nodes ON above = id GROUP BY below
"""

SUBTREE_TOTALS = f"""{_WITH_ANCESTORS}
SELECT above AS sys_order_id, count(*) AS descendant_count, sum(quantity) AS descendant_qty
FROM ancestry JOIN nodes ON below = id WHERE below != above GROUP BY above
"""

MISSING_PARENTS = """
SELECT sys_parent_order_id, count(*) AS referring_rows, count(DISTINCT sys_order_id) AS referring_orders
FROM order_details child
WHERE sys_parent_order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM order_details parent WHERE parent.sys_order_id = child.sys_parent_order_id)
GROUP BY 1
"""

ROUTING_MATRIX = """
SELECT parent.src_sys AS parent_sys, child.src_sys AS child_sys,
    count(DISTINCT child.sys_order_id) AS child_orders, count(DISTINCT parent.sys_order_id) AS parent_orders
FROM order_details child JOIN order_details parent ON parent.sys_order_id = child.sys_parent_order_id
WHERE child.sys_order_id IS NOT NULL GROUP BY 1, 2
"""

RECENT_ORDERS = """
SELECT sys_order_id, glb_root_order_id, trd_date, ticker_symbol, order_qty
FROM order_details WHERE trd_date >= '20160413' AND src_sys = 'CRIO'
"""

PRICE_METRICS = """
SELECT single_order_did, order_qty::DOUBLE * limit_price::DOUBLE AS notional,
    total_executed_qty::DOUBLE / nullif(order_qty, 0)::DOUBLE AS fill_ratio,
    coalesce(try(ask_price - bid_price)::DOUBLE, ask_price::DOUBLE - bid_price::DOUBLE) AS spread,
    coalesce(try(ask_price + bid_price)::DOUBLE, ask_price::DOUBLE + bid_price::DOUBLE) / 2 AS mid_price,
    CASE WHEN side = 'BUY' AND limit_price >= ask_price OR side IN ('SELL', 'SHORT') AND limit_price <= bid_price
        THEN 1 ELSE 0 END AS marketable
FROM order_details
"""

DAILY_VOLUMES = """
SELECT ticker_symbol, trd_date, count(*) AS fills, sum(total_executed_qty) AS executed_qty,
    sum(total_executed_qty::DOUBLE * avg_price::DOUBLE) / executed_qty::DOUBLE AS weighted_price
FROM (SELECT DISTINCT sys_order_id, ticker_symbol, trd_date, total_executed_qty, avg_price
      FROM order_details WHERE sys_order_stat_cd = 'FILLED' AND total_executed_qty > 0)
WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2
"""

CURRENT_STATES = """
SELECT DISTINCT ON (sys_order_id) * FROM (
    SELECT sys_order_id, sys_order_ver, event_ts, single_order_did, glb_root_order_id, src_sys,
        sys_order_stat_cd, order_qty, total_executed_qty
    FROM order_details WHERE sys_order_id IS NOT NULL)
ORDER BY ALL DESC NULLS LAST
"""

VALID_EVENTS = "SELECT * FROM order_details WHERE " + " AND ".join(
    f"coalesce(length({name}), 0) <= {length}" for name, length in _LENGTHS.items()
)

DECLARED_COLUMNS = "SELECT *, true AS is_nullable FROM (VALUES {}) AS t(column_no, column_name, data_type)".format(
    ", ".join(
        f"({position}, '{name}', '{data_type.removesuffix('_ntz')}')"
        for position, (name, data_type) in enumerate(_TYPES.items(), start=1)
    )
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows, count({name}) AS filled_rows, "
    + (
        f"count(*) FILTER ({name} = ''), max(length({name}))::INT, count(*) FILTER (length({name}) > {_LENGTHS[name]})"
        if name in _LENGTHS
        else "NULL::BIGINT AS empty_rows, NULL::INT AS max_length, NULL::BIGINT AS too_long_rows"
    )
    + " FROM order_details"
    for name in _TYPES
)

EVENTS_WITH_ROOTS = """
WITH roots AS (
    SELECT glb_root_order_id AS root, event_ts AS root_ts, src_sys AS root_sys FROM order_details
    WHERE sys_order_id = glb_root_order_id
    QUALIFY row_number() OVER (PARTITION BY root ORDER BY event_ts NULLS LAST, src_sys NULLS LAST) = 1)
SELECT single_order_did, sys_order_id, glb_root_order_id, event_ts, root IS NOT NULL AS has_root, root_ts, root_sys
FROM order_details LEFT JOIN roots ON root = glb_root_order_id
"""
