"""Independent DuckDB reference queries that the tests compare with the output of the offer jobs."""

ALL_OFFERS = "SELECT * FROM partsupp"

OFFERS_FOR_ONE_PART = "SELECT * FROM partsupp WHERE ps_partkey = 2"

LIFECYCLE_STATES = """
SELECT step_no, column_count IS NOT NULL AS table_exists, column_count,
    loads * (SELECT count(*) FROM partsupp) AS row_count
FROM (VALUES (1, NULL, NULL), (2, 5, 0), (3, 5, 1), (4, 5, 1), (5, NULL, NULL), (6, 1, 0))
    AS steps(step_no, column_count, loads)
"""

CHEAPEST_SUPPLIERS = """
SELECT ps_partkey, ps_suppkey, ps_supplycost,
    count(DISTINCT ps_suppkey) OVER (PARTITION BY ps_partkey) AS supplier_count
FROM partsupp WHERE ps_availqty > 0 AND ps_supplycost IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ps_partkey ORDER BY ps_supplycost, ps_suppkey) = 1
"""
