"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.schema import runtime_schema
from tablewright.sources.dataset import Dataset
from tablewright.storage import Location


def write_dataset(
    data_dir: Path, dataset: Dataset, rows: list[dict], files: int = 3
) -> None:
    """Write rows round-robin across Parquet files, filling missing columns with null."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir()
    schema = to_arrow_schema(runtime_schema(dataset.columns))
    for file_idx in range(files):
        pq.write_table(
            pa.Table.from_pylist(rows[file_idx::files], schema),
            dataset_dir / f"part-{file_idx}.parquet",
        )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet dataset in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_multiset(data: DataFrame | pa.Table) -> Counter:
    return Counter(collect_tuples(data))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order and float rounding error."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = collect_multiset(actual.select(exact_cols))
    expected_rows = collect_multiset(expected.select(exact_cols))
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"
    for row, expected_row in zip(
        _sorted_double_values(actual, exact_cols, float_cols),
        _sorted_double_values(expected, exact_cols, float_cols),
        strict=True,
    ):
        approx_row = tuple(
            value and pytest.approx(value, rel=1e-12, abs=0) for value in expected_row
        )
        assert row == approx_row, f"{row} is not {expected_row}"


def partition_sizes(df: DataFrame) -> list[int]:
    return list(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def local_path(location: Location) -> Path:
    return Path(location.uri.removeprefix("file:"))


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def _sorted_double_values(
    table: pa.Table, exact_cols: list[str], float_cols: list[str]
) -> list[tuple]:
    """Return each row's floats, sorted by the exact columns and rounded floats so rounding error rarely affects order."""
    rows = zip(
        collect_tuples(table.select(exact_cols)),
        collect_tuples(table.select(float_cols)),
        strict=False,
    )
    return [
        values
        for _, values in sorted(
            rows, key=lambda row: repr((row[0], [v and f"{v:.6g}" for v in row[1]]))
        )
    ]
