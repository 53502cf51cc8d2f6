"""Load simple records into column, row, keyed and keyless tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, pmod

from tablewright.functions.numbers import parse_integer, sum_or_zero
from tablewright.sources.csv import export_csv, exported_csv_options
from tablewright.sources.dataset import Dataset
from tablewright.sources.records import from_rows
from tablewright.storage import work_folder
from tablewright.tables.maintenance import bucket_sizes
from tablewright.tables.table import Table
from tablewright.tables.warehouse import Warehouse

INT_TRIPLES = Dataset("int_triples", "col1 int, col2 int, col3 int")
KEYED_RECORDS = Dataset(
    "keyed_records", "col1 int, val string, other1 string, other2 string"
)


def column_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a column table from the input schema, append the records and read them back."""
    records = INT_TRIPLES.read(spark, data_dir)
    table = Warehouse.for_job(spark, "column_load").create_table(
        "triples", records.schema, "column"
    )
    table.append(records)
    return table.read()


def row_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records into a row table and return them with the pre-load row count and the table kind."""
    warehouse = Warehouse.for_job(spark, "row_load")
    records = INT_TRIPLES.read(spark, data_dir)
    rows_before = warehouse.create_table("triples", records.schema, "row").count()
    table = warehouse.append("triples", records)
    metadata_columns = {
        "rows_before": lit(rows_before).cast("bigint"),
        "table_kind": lit(table.definition.kind),
    }
    return table.read().withColumns(metadata_columns)


def keyless_bucket_load(
    spark: SparkSession, data_dir: str, num_buckets: int = 7
) -> DataFrame:
    """Distribute records across buckets without a partition key and return the bucket sizes."""
    records = INT_TRIPLES.read(spark, data_dir)
    table = Warehouse.for_job(spark, "keyless").create_table(
        "triples", records.schema, options={"buckets": num_buckets}
    )
    table.append(records)
    return bucket_sizes(table)


def keyed_table_positional_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records into a keyed table, matching columns by position rather than name, and read them back."""
    table = Warehouse.for_job(spark, "positional_load").create_table(
        "keyed",
        "Key1 INT, Value STRING, other1 STRING, other2 STRING",
        options={"PARTITION_BY": "Key1"},
    )
    table.append(KEYED_RECORDS.read(spark, data_dir))
    return table.read()


def load_key_values(
    warehouse: Warehouse,
    pairs: Iterable[tuple[int, int]],
    bulk_df: DataFrame,
    num_buckets: int = 1,
) -> Table:
    """Create a key-value table, insert ``pairs`` one statement at a time, and append ``bulk_df``."""
    options = {"partition_by": "key1", "buckets": num_buckets}
    table = warehouse.create_table("key_values", "key1 int, value int", options=options)
    for pair in pairs:
        warehouse.sql("INSERT INTO key_values VALUES (?, ?)", pair)
    table.append(bulk_df)
    return table


def load_typed_records(
    warehouse: Warehouse,
    partial_rows: Iterable[Sequence],
    records: DataFrame,
    num_buckets: int = 1,
) -> Table:
    """Create a table with a composite key, insert ``partial_rows``, and append the valid ``records``.

    Strings are cast to the declared types. Records that fail are quarantined in ``typed_records_rejects``.
    """
    schema = "Key1 INT, Value INT, other1 VARCHAR(20), other2 STRING"
    options = {"partition_by": "Key1, Value ", "buckets": num_buckets}
    table = warehouse.create_table("typed_records", schema, options=options)
    table.insert(partial_rows)
    table.append(records, quarantine="typed_records_rejects")
    return table


def row_inserts_visible(
    spark: SparkSession, data_dir: str, calls: int = 8
) -> DataFrame:
    """Insert all records in successive calls and return the visible row count and ``col2`` sum after each."""
    records = INT_TRIPLES.read(spark, data_dir)
    table = Warehouse.for_job(spark, "row_inserts").create_table(
        "triples", records.schema
    )
    call_no_col = coalesce(pmod("col1", lit(calls)), lit(0))
    results = []
    for call_no in range(calls):
        table.insert(records.filter(call_no_col == call_no))
        results.append(
            (call_no, *table.read().agg(count("*"), sum_or_zero("col2")).first())
        )
    return from_rows(
        spark, results, "call_no int, visible_rows bigint, col2_sum bigint"
    )


def csv_export_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a table of edge-case strings to CSV and read it back losslessly as an external table."""
    warehouse = Warehouse.for_job(spark, "csv_export")
    table = warehouse.create_table("notes", "c1 integer, c2 string", "row")
    table.append(KEYED_RECORDS.read(spark, data_dir).select("col1", "other2"))
    export_path = f"{work_folder(spark, 'notes_export').uri}/notes"
    export_csv(table.read(), export_path)
    exported_df = warehouse.create_external_table(
        "exported_notes", "csv", {"path": export_path, **exported_csv_options()}
    )
    # Dropping an external table only removes its catalog entry, so the DataFrame can still read the files.
    warehouse.drop_table("exported_notes")
    return exported_df


def int_text_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert between integers and strings, flagging whether each string round-trips losslessly."""
    text = col("val")
    return (
        KEYED_RECORDS.read(spark, data_dir)
        .select(
            "col1",
            col("col1").cast("string").alias("col1_text"),
            text,
            parse_integer(text).alias("val_int"),
        )
        .withColumn("lossless", col("val_int").cast("string").eqNullSafe(text))
    )
