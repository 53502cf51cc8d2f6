"""Table definitions: schema, table kind and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from tablewright.schema import Columns, as_struct

DEFAULT_BUCKETS = 8

# Both kinds use Parquet. Row tables are optimized for lookups: their files are sorted by key, with small row groups.
_FILE_OPTIONS_BY_KIND = {
    "column": {},
    "row": {"parquet.block.size": str(8 * 1024 * 1024)},
}

# Options that are stored in the table metadata but have no effect, since the file system handles these concerns.
_RECORDED_OPTIONS = {"column_batch_size", "persistent", "redundancy"}
_LAYOUT_OPTIONS = {
    "partition_by",
    "buckets",
    "folder_by",
    "column_max_delta_rows",
    "trim_excess_spaces",
}
_UPSERT_OPTIONS = {"unique_by", "newest_by"}


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, kind (``column`` or ``row``) and options. All names are normalized to lowercase.

    Options:
        partition_by: comma-separated bucketing keys; rows with equal keys share a bucket.
        buckets: the number of buckets. Without bucketing keys, rows are distributed round-robin.
        folder_by: trailing columns used for directory partitioning, which lets scans and merges prune partitions.
        column_max_delta_rows: the maximum number of rows per file written by a load.
        trim_excess_spaces: ``true`` trims trailing spaces that exceed a declared string length.
        unique_by: key columns, which make every append an upsert. Reads return one row per key; null is a valid key.
        newest_by: version columns; the row with the highest values is kept per key, and other columns break ties.
    """

    schema: StructType
    kind: str
    options: Mapping[str, str]

    @classmethod
    def declare(
        cls,
        columns: Columns,
        kind: str = "column",
        options: Mapping[str, object] | None = None,
    ) -> TableDefinition:
        fields = [
            StructField(field.name.lower(), field.dataType, field.nullable)
            for field in as_struct(columns)
        ]
        options = {name.lower(): str(value) for name, value in (options or {}).items()}
        return cls(StructType(fields), kind.lower(), options)

    def __post_init__(self) -> None:
        column_names = self.schema.names
        if self.kind not in _FILE_OPTIONS_BY_KIND:
            raise ValueError(f"the kind must be 'column' or 'row', not {self.kind!r}")
        if (
            unknown := set(self.options)
            - _LAYOUT_OPTIONS
            - _UPSERT_OPTIONS
            - _RECORDED_OPTIONS
        ):
            raise ValueError(f"unknown table options: {sorted(unknown)}")
        if unknown := {*self.keys, *self.unique_by, *self.newest_by} - set(
            column_names
        ):
            raise ValueError(f"the options name unknown columns: {sorted(unknown)}")
        if self.newest_by and not self.unique_by:
            raise ValueError("newest_by needs unique_by")
        if self.unique_by and self.folder_columns:
            raise ValueError("a table with unique_by cannot have folder_by columns")
        if self.buckets is not None and self.buckets < 1:
            raise ValueError("a table needs at least one bucket")
        if (
            self.folder_columns
            and self.folder_columns != column_names[-len(self.folder_columns) :]
        ):
            raise ValueError(
                "folder_by must name the last columns of the table, in order"
            )
        if self.folder_columns and self.buckets and not self.keys:
            raise ValueError(
                "the buckets of a table with folders need partition_by keys"
            )

    @property
    def keys(self) -> list[str]:
        return self._column_list("partition_by")

    @property
    def folder_columns(self) -> list[str]:
        return self._column_list("folder_by")

    @property
    def unique_by(self) -> list[str]:
        return self._column_list("unique_by")

    @property
    def newest_by(self) -> list[str]:
        return self._column_list("newest_by")

    @property
    def buckets(self) -> int | None:
        if "buckets" in self.options:
            return int(self.options["buckets"])
        return DEFAULT_BUCKETS if self.keys else None

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def trims_excess_spaces(self) -> bool:
        return self.options.get("trim_excess_spaces", "false").lower() == "true"

    @property
    def file_options(self) -> dict[str, str]:
        """Parquet writer options for all of the table's files."""
        return dict(_FILE_OPTIONS_BY_KIND[self.kind])

    @property
    def load_options(self) -> dict[str, str]:
        """Parquet writer options for files that have not been compacted yet."""
        max_records = self.options.get("column_max_delta_rows")
        return self.file_options | (
            {"maxRecordsPerFile": max_records} if max_records else {}
        )

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "kind": self.kind,
            "options": dict(self.options),
        }

    @classmethod
    def from_json(cls, data: Mapping) -> TableDefinition:
        return cls(StructType.fromJson(data["schema"]), data["kind"], data["options"])

    def _column_list(self, option: str) -> list[str]:
        return [
            name.strip().lower()
            for name in self.options.get(option, "").split(",")
            if name.strip()
        ]
