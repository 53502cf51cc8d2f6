"""Map table definitions to Spark DDL and file writers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    spark_partition_id,
)

from tablewright.functions.sqltext import literal, quoted
from tablewright.operators.ranking import max_row_sql
from tablewright.schema import runtime_schema, type_sql
from tablewright.storage import unique_name
from tablewright.tables.definition import TableDefinition

HOME_PROPERTY = "tablewright.home"
BUCKET = "_bucket"

# Without a shuffle, each task writes one file per bucket and partition. Above this limit, the files get too small.
MAX_FILES_PER_TASK = 16


def home_id(table_root: str) -> str:
    """Hash a table's root path to identify it in the catalog, which redacts paths containing words like "token"."""
    return hashlib.sha256(table_root.encode()).hexdigest()


def create_table_sql(
    name: str, definition: TableDefinition, table_root: str, data_folder: str
) -> str:
    """Return the DDL that registers the table stored under ``table_root`` in the Spark catalog."""
    columns = ", ".join(
        f"{quoted(field.name)} {type_sql(field.dataType)}"
        for field in definition.schema
    )
    options = {"recursiveFileLookup": "true"}
    clauses = []
    if definition.folder_columns:
        options = {"partitionOverwriteMode": "dynamic"}
        clauses.append(
            f"PARTITIONED BY ({_column_list_sql(definition.folder_columns)})"
        )
    if definition.keys:
        clauses.append(
            f"CLUSTERED BY ({_column_list_sql(definition.keys)}) INTO {definition.buckets} BUCKETS"
        )
    return (
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"OPTIONS ({_properties_sql(options | definition.load_options)}) {' '.join(clauses)} "
        f"LOCATION {literal(f'{table_root}/{data_folder}')} "
        f"TBLPROPERTIES ({_properties_sql({HOME_PROPERTY: home_id(table_root), 'tablewright.kind': definition.kind})})"
    )


def versions_table_name(name: str) -> str:
    """Return the name of the catalog table with all row versions of a ``unique_by`` table; ``name`` is a view."""
    return f"{name}__versions"


def backing_table_name(name: str, definition: TableDefinition) -> str:
    """Return the name of the catalog table defined over the data files of the table ``name``."""
    return versions_table_name(name) if definition.unique_by else name


def create_view_sql(name: str, definition: TableDefinition) -> str:
    """Return the DDL for the view ``name``, which exposes the latest row version for each key."""
    max_row_expr, columns = max_row_sql(
        definition.schema.names, definition.unique_by, definition.newest_by
    )
    keys = _column_list_sql(definition.unique_by)
    return (
        f"CREATE VIEW {name} AS SELECT {', '.join(columns)} "
        f"FROM (SELECT {keys}, {max_row_expr} FROM {versions_table_name(name)} GROUP BY {keys})"
    )


def prepare_bucketed_write(
    rows: DataFrame, definition: TableDefinition, bucket_offset: int = 0
) -> DataFrame:
    """Prepare rows for ``write_files``: assign ``BUCKET`` round-robin if unkeyed, or rebalance for many buckets.

    A bucket is a set of files, not a task, so many tasks can write the rows of a skewed key. This still
    holds after a rebalance, which, unlike a repartition, splits oversized partitions. Small loads need
    different values of ``bucket_offset``, or they would all start at the same bucket.
    """
    if definition.buckets and not definition.keys:
        round_robin_index = (
            monotonically_increasing_id() + F.hash(spark_partition_id()) + bucket_offset
        )
        return rows.withColumn(BUCKET, pmod(round_robin_index, lit(definition.buckets)))
    if definition.keys and definition.buckets > MAX_FILES_PER_TASK:
        return _rebalance(rows, definition)
    return rows


def repartition_by_folder(rows: DataFrame, definition: TableDefinition) -> DataFrame:
    """Rebalance a partitioned table's rows by partition and bucket into as few tasks and files as their size allows."""
    return _rebalance(rows, definition) if definition.folder_columns else rows


def write_files(
    rows: DataFrame,
    name: str,
    definition: TableDefinition,
    folder: str,
    options: Mapping[str, str],
) -> None:
    """Write rows to an empty directory, using the bucket and partition layout of the table ``name``."""
    if definition.keys:
        # Spark only writes bucketed files through a catalog table. Dropping the external table keeps the files.
        staging_table = unique_name(name)
        try:
            writer = rows.drop(BUCKET).write.bucketBy(
                definition.buckets, definition.keys
            )
            if definition.kind == "row":
                writer = writer.sortBy(definition.keys)
            writer.partitionBy(definition.folder_columns).saveAsTable(
                staging_table, "parquet", path=folder, **options
            )
        finally:
            rows.sparkSession.sql(f"DROP TABLE IF EXISTS {staging_table}")
    elif definition.buckets:
        rows.write.save(folder, "parquet", "append", partitionBy=BUCKET, **options)
    else:
        rows.drop(BUCKET).write.save(
            folder, "parquet", "append", definition.folder_columns or None, **options
        )


def read_files(
    spark: SparkSession,
    definition: TableDefinition,
    folder: str,
    only: Sequence[str] = (),
) -> DataFrame:
    """Scan a table's files, or just the paths in ``only``, in evenly sized splits that ignore bucketing."""
    reader = spark.read.schema(runtime_schema(definition.schema))
    options = (
        {"basePath": folder}
        if definition.folder_columns
        else {"recursiveFileLookup": True}
    )
    return reader.options(**options).parquet(*(only or [folder]))


def file_bucket_id(path: Column, definition: TableDefinition) -> Column:
    """Extract the bucket ID from a data file's path, defaulting to 0 for unbucketed files."""
    pattern = (
        r"_([0-9]+)\.[^/]*\z" if definition.keys else rf"/{BUCKET}=([0-9]+)/[^/]*\z"
    )
    return coalesce(regexp_extract(path, pattern, 1).try_cast("int"), lit(0))


def is_in_bucket(bucket_id: int, definition: TableDefinition) -> Column:
    """Return a predicate that prunes a ``read_files`` scan to one bucket's files before any file is opened."""
    if definition.keys:
        return col("_metadata.file_name").contains(f"_{bucket_id:05}.")
    if not definition.buckets:
        return lit(True)
    path = col("_metadata.file_path")
    in_bucket_dir = path.contains(f"/{BUCKET}={bucket_id}/")
    return (
        in_bucket_dir | ~path.contains(f"/{BUCKET}=")
        if bucket_id == 0
        else in_bucket_dir
    )


def _rebalance(rows: DataFrame, definition: TableDefinition) -> DataFrame:
    bucket_id = (
        pmod(F.hash(*map(quoted, definition.keys)), lit(definition.buckets))
        if definition.keys
        else lit(0)
    )
    return (
        rows.withColumn(BUCKET, bucket_id)
        .hint("rebalance", *definition.folder_columns, BUCKET)
        .drop(BUCKET)
    )


def _column_list_sql(columns: Iterable[str]) -> str:
    return ", ".join(map(quoted, columns))


def _properties_sql(settings: Mapping[str, str]) -> str:
    return ", ".join(
        f"{literal(key)} = {literal(value)}" for key, value in settings.items()
    )
