"""Storage statistics and small-file compaction for tables."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tablewright.operators.checks import CountMismatch
from tablewright.session import (
    run_concurrently,
    scoped_settings,
    create_isolated_session,
)
from tablewright.sources.records import from_rows
from tablewright.storage import Location, unique_name
from tablewright.tables import layout
from tablewright.tables.table import Table
from tablewright.tables.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 1024 * 1024
MIN_BYTES_PER_TASK = 8 * 1024 * 1024

# A table with unique keys is fully rewritten once its fraction of superseded rows exceeds this threshold.
MAX_SUPERSEDED_RATIO = 0.2


@dataclass(frozen=True)
class CompactionResult:
    files_before: int
    files_after: int


def count_rows_by_bucket(table: Table, columns: Sequence[str] = ()) -> DataFrame:
    """Count ``stored_rows`` grouped by ``bucket_id`` and ``columns``, deriving the bucket from the file path."""
    file_counts_df = (
        table.scan_files()
        .groupBy(col("_metadata.file_path").alias("_file"), *columns)
        .count()
    )
    bucket_col = layout.file_bucket_id(col("_file"), table.definition).alias(
        "bucket_id"
    )
    return file_counts_df.groupBy(bucket_col, *columns).agg(
        F.sum("count").alias("stored_rows")
    )


def bucket_sizes(table: Table) -> DataFrame:
    """Return ``bucket_rows`` and the ``table_rows`` total for every bucket, including empty buckets."""
    bucket_counts, table_rows = run_concurrently(
        table.spark, [count_rows_by_bucket(table).collect, table.scan_files().count]
    )
    sizes = dict.fromkeys(range(table.definition.buckets or 1), 0) | dict(bucket_counts)
    if sum(sizes.values()) != table_rows:
        raise CountMismatch(
            f"{table.name} has {table_rows} rows, but its buckets hold {sum(sizes.values())}"
        )
    report = [(bucket, row_count, table_rows) for bucket, row_count in sizes.items()]
    return from_rows(
        table.spark, report, "bucket_id int, bucket_rows bigint, table_rows bigint"
    )


def list_data_files(table: Table) -> DataFrame:
    """List the ``path``, ``bytes`` and ``bucket_id`` of each data file without opening it."""
    files_df = _list_files_recursive(table.spark, [table.data_folder.uri])
    return files_df.withColumn(
        "bucket_id", layout.file_bucket_id(col("path"), table.definition)
    )


def storage_report(warehouse: Warehouse) -> DataFrame:
    """Report row counts and live and leftover file usage per table, including dropped tables. Read-only."""

    def get_file_stats(folders: list[str]) -> tuple[int, int]:
        file_count, total_bytes = (
            _list_files_recursive(spark, folders)
            .agg(count("*"), F.sum("bytes"))
            .first()
            if folders
            else (0, 0)
        )
        return file_count, total_bytes or 0

    def build_report_row(name: str, table: Table | None) -> tuple:
        live_stats = (
            (table.count(), *get_file_stats([table.data_folder.uri]))
            if table
            else (0, 0, 0)
        )
        return (
            name.removeprefix(f"{warehouse.namespace}."),
            bool(table),
            *live_stats,
            *get_file_stats(leftovers[name]),
        )

    spark = warehouse.spark
    leftovers = warehouse.leftovers()
    tables = {table.name: table for table in warehouse.open_all()}
    schema = """table_name string, table_exists boolean, live_rows bigint, live_files bigint, live_bytes bigint,
        leftover_files bigint, leftover_bytes bigint"""
    rows = run_concurrently(
        spark, [partial(build_report_row, name, tables.get(name)) for name in leftovers]
    )
    return from_rows(spark, rows, schema)


def compact(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact each bucket's small files into files of roughly the target size, leaving other files untouched.

    The new files are committed only if their row count matches that of the files they replace. As with any
    scan, the table's files are listed on the driver.
    """
    files = list_data_files(table).collect()
    if (
        table.definition.unique_by
        and table.count() < (1 - MAX_SUPERSEDED_RATIO) * table.scan_files().count()
    ):
        table.overwrite(table.scan_files())
    elif small_files := _find_compaction_candidates(table, files, target_file_bytes):
        is_full_rewrite = len(small_files) == len(files)
        selected_paths = [] if is_full_rewrite else [file.path for file in small_files]
        df = layout.read_files(
            _create_compaction_session(table.spark),
            table.definition,
            table.data_folder.uri,
            selected_paths,
        )
        if table.definition.folder_columns:
            replaced_paths = _relative_paths(table.data_folder, small_files)
            table.replace_files(
                replaced_paths,
                partial(_compact_by_folder, table, df, target_file_bytes),
            )
        elif is_full_rewrite:
            table.rewrite(
                partial(_compact_by_bucket, table, df, small_files, target_file_bytes)
            )
        else:
            write_fn = partial(
                _compact_by_bucket, table, df, small_files, target_file_bytes
            )
            table.replace_files(
                _collapse_to_load_paths(table, small_files, files), write_fn
            )
    return CompactionResult(len(files), list_data_files(table).count())


def _create_compaction_session(spark: SparkSession) -> SparkSession:
    """Return a session that skips the pre-write sort for tasks writing a single bucket or partition folder.

    By default Spark sorts each task's rows by bucket, buffering them uncompressed at about 15x their file size.
    With this setting it sorts only once a task opens a second file, or if the table's files are sorted by key.
    """
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
    return session


def _find_compaction_candidates(
    table: Table, files: Sequence[Row], target_file_bytes: int
) -> list[Row]:
    """Return the small files that share a bucket (and partition folder, if any) with another small file."""
    is_partitioned = bool(table.definition.folder_columns)

    def get_group_key(file: Row) -> tuple:
        return file.bucket_id, is_partitioned and file.path.rpartition("/")[0]

    # Partition folders are compacted with a shuffle, whose size is several times that of the output files.
    small_files = [
        file
        for file in files
        if file.bytes <= target_file_bytes / (16 if is_partitioned else 2)
    ]
    file_counts = Counter(map(get_group_key, small_files))
    return [file for file in small_files if file_counts[get_group_key(file)] > 1]


def _collapse_to_load_paths(
    table: Table, small: Sequence[Row], files: Sequence[Row]
) -> list[str]:
    """Return the paths to replace, collapsing a fully compacted load to its folder to avoid leaving it empty."""
    replaced_paths = set(_relative_paths(table.data_folder, small))
    retained_loads = {
        path.partition("/")[0]
        for path in _relative_paths(table.data_folder, files)
        if path not in replaced_paths
    }
    return sorted(
        {
            path if path.partition("/")[0] in retained_loads else path.partition("/")[0]
            for path in replaced_paths
        }
    )


def _compact_by_folder(
    table: Table, rows: DataFrame, target_file_bytes: int, folder: Location
) -> list[str]:
    repartitioned_df = layout.repartition_by_folder(rows, table.definition)
    options = table.definition.file_options
    write_fn = partial(
        layout.write_files,
        repartitioned_df,
        table.name,
        table.definition,
        folder.uri,
        options,
    )
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": target_file_bytes},
    ):
        _write_and_verify_count(table, rows, folder, [write_fn])
    return _relative_paths(
        folder, _list_files_recursive(table.spark, [folder.uri]).collect()
    )


def _compact_by_bucket(
    table: Table,
    rows: DataFrame,
    small: Sequence[Row],
    target_file_bytes: int,
    folder: Location,
) -> list[str]:
    """Compact each bucket without a shuffle by coalescing it to one task per output file."""
    file_counts = Counter(file.bucket_id for file in small)
    bytes_by_bucket = Counter()
    for file in small:
        bytes_by_bucket[file.bucket_id] += file.bytes
    bucket_stats = [
        (bucket, file_count, bytes_by_bucket[bucket])
        for bucket, file_count in file_counts.items()
    ]
    target_file_counts = _plan_files_per_bucket(
        bucket_stats, target_file_bytes, table.spark.sparkContext.defaultParallelism
    )
    folder_names = {
        bucket: unique_name(f"compacted_{bucket}") for bucket in target_file_counts
    }

    def write_bucket(bucket: int) -> None:
        bucket_df = rows.filter(
            layout.is_in_bucket(bucket, table.definition)
        ).withColumn(layout.BUCKET, lit(bucket))
        target_uri = (folder / folder_names[bucket]).uri
        options = table.definition.file_options
        layout.write_files(
            bucket_df.coalesce(target_file_counts[bucket]),
            table.name,
            table.definition,
            target_uri,
            options,
        )

    _write_and_verify_count(
        table,
        rows,
        folder,
        [partial(write_bucket, bucket) for bucket in target_file_counts],
    )
    return list(folder_names.values())


def _write_and_verify_count(
    table: Table,
    rows: DataFrame,
    folder: Location,
    write_fns: Sequence[Callable[[], None]],
) -> None:
    rows_before, *_ = run_concurrently(table.spark, [rows.count, *write_fns])
    rows_after = layout.read_files(table.spark, table.definition, folder.uri).count()
    if rows_after != rows_before:
        raise CountMismatch(
            f"compacting {table.name} turned {rows_before} rows into {rows_after}"
        )


def _list_files_recursive(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.load(folders, "binaryFile", recursiveFileLookup=True).selectExpr(
        "path", "length AS bytes"
    )


def _relative_paths(folder: Location, files: Sequence[Row]) -> list[str]:
    return [file.path.removeprefix(f"{folder.uri}/") for file in files]


def _plan_files_per_bucket(
    bucket_stats: Sequence[tuple[int, int, int]], target_file_bytes: int, num_cores: int
) -> dict[int, int]:
    """Compute the number of output files per bucket from ``(bucket, file count, bytes)`` tuples.

    If the table is too small for one full-size file per core, use smaller files, provided the file count still halves.
    """
    bytes_per_task = max(
        MIN_BYTES_PER_TASK, sum(size for _, _, size in bucket_stats) // num_cores
    )
    return {
        bucket: max(
            min(file_count, math.ceil(size / target_file_bytes)),
            min(file_count // 2, size // bytes_per_task),
        )
        for bucket, file_count, size in bucket_stats
    }
