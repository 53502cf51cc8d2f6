"""Named Parquet inputs with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.schema import as_struct, runtime_schema
from tablewright.storage import Location


@dataclass(frozen=True)
class Dataset:
    """The Parquet file or folder ``<name>.parquet`` inside a data folder.

    Reading with an explicit schema avoids Spark's schema inference job.
    """

    name: str
    columns: str

    @property
    def column_names(self) -> list[str]:
        return as_struct(self.columns).names

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(runtime_schema(self.columns)).parquet(
            self.path(data_dir)
        )

    def read_stream(
        self, spark: SparkSession, data_dir: str, **options: str
    ) -> DataFrame:
        """Read the dataset in place as a stream; files added to its folder arrive in new micro-batches."""
        path = self.path(data_dir)
        if Location(spark, path).is_file():
            # The file stream source only accepts folders and globs, so match a single file with a glob.
            folder, _, file_name = path.rpartition("/")
            path = f"{folder}/{{{file_name}}}"
        return (
            spark.readStream.schema(runtime_schema(self.columns))
            .options(**options)
            .parquet(path)
        )
