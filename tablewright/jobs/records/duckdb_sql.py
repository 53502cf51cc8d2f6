"""Independent DuckDB reference queries that the tests compare with the record jobs' output."""

ALL_TRIPLES = "SELECT * FROM int_triples"

ROW_TABLE_TRIPLES = (
    "SELECT *, 0::BIGINT AS rows_before, 'row' AS table_kind FROM int_triples"
)

RENAMED_RECORDS = "SELECT col1 AS key1, val AS value, other1, other2 FROM keyed_records"

RECORDS_AS_TEXT = "SELECT col1::VARCHAR AS c1, other2 AS c2 FROM keyed_records"

VISIBLE_AFTER_EACH_CALL = " UNION ALL ".join(
    f"""SELECT {call_no} AS call_no, count(*) AS visible_rows, coalesce(sum(col2), 0)::BIGINT AS col2_sum
    FROM int_triples WHERE coalesce(col1 & 7, 0) <= {call_no}"""
    for call_no in range(8)
)

TEXT_CONVERSIONS = """
SELECT col1, col1::VARCHAR AS col1_text, val,
    CASE WHEN regexp_full_match(val, '-?[0-9]+') THEN try_cast(val AS INT) END AS val_int,
    val IS NULL OR coalesce(val_int::VARCHAR = val, false) AS lossless
FROM keyed_records
"""
