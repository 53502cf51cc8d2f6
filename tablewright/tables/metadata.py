"""Table metadata in storage and in the Spark catalog."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from tablewright.storage import Location
from tablewright.tables.definition import TableDefinition
from tablewright.tables.layout import HOME_PROPERTY, versions_table_name


@dataclass(frozen=True)
class TableRecord:
    """Table metadata persisted to storage, since the Spark catalog may not outlive the application.

    ``rewritten_loads`` maps each source to its last load included in a rewrite. ``leftovers`` lists obsolete
    data folders that may still exist. ``pending_moves`` is a write-ahead log for changes that need multiple
    renames: writing it commits the change, and the next reader of the record completes the moves.
    """

    definition: TableDefinition
    data_folder: str
    rewritten_loads: Mapping[str, int] = field(default_factory=dict)
    dropped: bool = False
    leftovers: Sequence[str] = ()
    pending_moves: Sequence[Sequence[str]] = ()

    @classmethod
    def read(
        cls, table_root: Location, *, even_if_dropped: bool = False
    ) -> TableRecord | None:
        """Read the record in ``table_root`` and apply any pending moves. Return None if there is no table."""
        metadata_file = table_root / "table.json"
        if not metadata_file.exists():
            return None
        metadata = json.loads(metadata_file.read_text())
        record = cls(
            **metadata
            | {"definition": TableDefinition.from_json(metadata["definition"])}
        )
        for source, target in record.pending_moves:
            (table_root / source).move_once(table_root / target)
        return (
            replace(record, pending_moves=())
            if even_if_dropped or not record.dropped
            else None
        )

    def existing_leftovers(self, table_root: Location) -> list[str]:
        return [name for name in self.leftovers if (table_root / name).exists()]

    def leaving(
        self, table_root: Location, folder_name: str, **changes: object
    ) -> TableRecord:
        """Return a copy of the record with ``changes`` applied and ``folder_name`` added to ``leftovers``."""
        return replace(
            self,
            leftovers=[*self.existing_leftovers(table_root), folder_name],
            **changes,
        )

    def write(self, table_root: Location) -> None:
        (table_root / "table.json").write_text(
            json.dumps(vars(self) | {"definition": self.definition.to_json()})
        )


@dataclass(frozen=True)
class CatalogEntry:
    """A table in the Spark catalog. ``home_id`` is set if a warehouse registered it."""

    location: str
    home_id: str | None
    owns_files: bool
    drop_statements: Sequence[str]

    @classmethod
    def find(cls, spark: SparkSession, name: str) -> CatalogEntry | None:
        if not spark.catalog.tableExists(name):
            return None
        entry = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )
        if entry["type"] == "VIEW" and (
            versions_entry := cls.find(spark, versions_table_name(name))
        ):
            return replace(
                versions_entry,
                drop_statements=[f"DROP VIEW {name}", *versions_entry.drop_statements],
            )
        # Spark reports JDBC tables as managed, although dropping one deletes no data.
        owns_files = (
            entry["type"] == "MANAGED" and entry.get("provider", "").lower() != "jdbc"
        )
        home_id = entry.get("table_properties", {}).get(HOME_PROPERTY)
        return cls(
            entry.get("location", ""), home_id, owns_files, [f"DROP TABLE {name}"]
        )

    def drop(self, spark: SparkSession) -> None:
        for statement in self.drop_statements:
            spark.sql(statement)
