"""Read text files line by line, and restore text files from tables of archived lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    regexp_extract,
    row_number,
    sha2,
    spark_partition_id,
    when,
)

from tablewright.plans.lineage import RowCounter
from tablewright.storage import work_folder

_LINE_COLUMNS = ("value AS line", "_metadata.file_path AS source_file")
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder recursively, into ``line`` and ``source_file`` columns."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Streaming version of ``read_lines`` that processes each file in a folder once, regardless of its age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.text(input_dir, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def unpack_files(lines: DataFrame, output_dir: str | None = None) -> str:
    """Restore archived lines (``line_id``, ``file_name``, ``line``) as text files and return the output path.

    Each archived file becomes a subfolder of part files, so large files are written in parallel without
    a shuffle. Subfolders are named by a hash of the file name, which may not itself be a valid path.
    If ``output_dir`` is omitted, the files go to a temporary folder that is deleted on application exit.
    """
    if output_dir is None:
        temp_dir = work_folder(lines.sparkSession, "text")
        temp_dir.remove_at_exit_if_own()
        output_dir = temp_dir.uri
    lines = lines.withColumn("file", sha2("file_name", 256))
    bom_counter = RowCounter()
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    _write_part_files(
        bom_counter.on(lines, has_bom).filter(~has_bom), output_dir, ["file"]
    )
    if bom_counter.total != 0:
        # Readers strip a leading byte order mark (BOM) from each part file, so prepend an extra one to its first line.
        bom_lines = lines.filter(has_bom).withColumn("task", spark_partition_id())
        is_first = (
            row_number().over(Window.partitionBy("file", "task").orderBy("line_id"))
            == 1
        )
        escaped_line = concat(when(is_first, _BYTE_ORDER_MARK).otherwise(""), "line")
        _write_part_files(
            bom_lines.withColumn("line", escaped_line), output_dir, ["file", "task"]
        )
    return output_dir


def with_archived_file_names(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the original ``file_name`` for each ``source_file`` that ``unpack_files`` wrote from ``lines``."""
    file_names_df = (
        lines.select("file_name").distinct().withColumn("_file", sha2("file_name", 256))
    )
    keyed_df = df.withColumn(
        "_file", regexp_extract("source_file", "/file=([0-9a-f]{64})/", 1)
    )
    return keyed_df.join(file_names_df, "_file", "left").drop("_file")


def _write_part_files(
    lines: DataFrame, output_dir: str, partition_cols: list[str]
) -> None:
    sorted_df = lines.sortWithinPartitions(*partition_cols, "line_id").select(
        *partition_cols, "line"
    )
    sorted_df.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        *partition_cols
    ).text(output_dir)
