"""The entry point for creating, opening, querying and dropping tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from tablewright.functions.sqltext import literal
from tablewright.schema import Columns, runtime_schema
from tablewright.session import create_isolated_session
from tablewright.sources.dataset import Dataset
from tablewright.sources.records import from_rows
from tablewright.storage import Location, work_folder
from tablewright.tables import layout
from tablewright.tables.definition import TableDefinition
from tablewright.tables.metadata import CatalogEntry, TableRecord
from tablewright.tables.statements import Parameters, Statement
from tablewright.tables.table import LoadId, Table, clean_up_data_folder

log = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "app"


class TableExists(ValueError):
    """A table name is already in use."""


class Warehouse:
    """A collection of tables stored under one root folder and registered in Spark's catalog.

    Table names are case-insensitive and have the form ``table`` or ``namespace.table``. Tables persist across
    applications: a warehouse with the same root discovers them, with or without a persistent metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.namespace = namespace.lower()
        self._named_in_views: list[str] = []

    @classmethod
    def for_job(
        cls, spark: SparkSession, label: str, namespace: str | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the shared folder, using a unique namespace by default."""
        root = work_folder(spark, label)
        log.info("the tables of this job are below %s", root.uri)
        return cls(spark, root.uri, namespace or root.name)

    def ignoring_buckets(self) -> Warehouse:
        """Return this warehouse in an isolated session tuned for joins and aggregations on a skewed key.

        Bucketed scans avoid a shuffle, but assign each bucket to a single task. This session reads tables in
        evenly sized splits instead, and adaptive query execution spreads skewed join partitions across tasks.
        """
        spark = create_isolated_session(self.spark)
        spark.conf.set("spark.sql.sources.bucketing.enabled", "false")
        spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        return Warehouse(spark, self.root.uri, self.namespace)

    def restarted(self) -> Warehouse:
        """Simulate an application restart: detach all tables, release ownership and return a fresh warehouse."""
        for name in self.table_names():
            self.detach(name)
        self.root.disown()
        return Warehouse(
            create_isolated_session(self.spark), self.root.uri, self.namespace
        )

    def qualify(self, name: str) -> str:
        """Return the lowercase ``namespace.table`` name. The first dot separates the namespace from the table."""
        qualified_name = (name if "." in name else f"{self.namespace}.{name}").lower()
        if not re.fullmatch(r"[a-z]\w*\.[a-z]\w*", qualified_name, re.ASCII):
            raise ValueError(f"not a table name: {qualified_name!r}")
        return qualified_name

    def exists(self, name: str) -> bool:
        return self.is_stored(name) or self.spark.catalog.tableExists(
            self.qualify(name)
        )

    def is_stored(self, name: str) -> bool:
        return self._record(name) is not None

    def create_table(
        self,
        name: str,
        columns: Columns,
        kind: str = "column",
        options: Mapping[str, object] | None = None,
        *,
        if_not_exists: bool = False,
    ) -> Table:
        """Create an empty table. See ``TableDefinition`` for the supported kinds and options."""
        definition = TableDefinition.declare(columns, kind, options)
        if self.exists(name):
            if if_not_exists:
                return self.table(name)
            raise TableExists(self.qualify(name))
        table_dir = self._home(name)
        previous_record = TableRecord.read(table_dir, even_if_dropped=True)
        stale_folders = (
            previous_record.existing_leftovers(table_dir) if previous_record else []
        )
        record = TableRecord(
            definition, table_dir.new_folder("data").name, leftovers=stale_folders
        )
        self._register(name, record)
        record.write(table_dir)
        return Table(self, self.qualify(name), table_dir, definition)

    def create_external_table(
        self,
        name: str,
        source: str,
        options: Mapping[str, str],
        columns: Columns | None = None,
        *,
        if_not_exists: bool = False,
    ) -> DataFrame:
        """Register external data, such as CSV files or a JDBC table, as a table and return it as a DataFrame.

        ``source`` and ``options`` are the same as for a Spark reader. The schema is inferred if ``columns`` is omitted.
        """
        if self.exists(name):
            if if_not_exists:
                return self.read(name)
            raise TableExists(self.qualify(name))
        self._create_namespace(self._namespace_of(name))
        if "path" in options:
            # The catalog would resolve a relative path against the namespace's folder.
            options = {**options, "path": Location(self.spark, options["path"]).uri}
        schema = None if columns is None else runtime_schema(columns)
        return self.spark.catalog.createTable(
            self.qualify(name), source=source, schema=schema, **options
        )

    def register_dataset(self, dataset: Dataset, data_dir: str) -> DataFrame:
        """Register a Parquet dataset as an external table with the same name."""
        return self.create_external_table(
            dataset.name, "parquet", {"path": dataset.path(data_dir)}, dataset.columns
        )

    def table(self, name: str) -> Table:
        """Open the latest version of a stored table, re-registering it if its catalog entry is missing or stale."""
        record = self._record(name)
        if record is None:
            raise LookupError(
                f"no table {self.qualify(name)} is stored below {self.root.uri}"
            )
        qualified_name = self.qualify(name)
        table_dir = self._home(name)
        entry = self._catalog_entry(name)
        if entry and entry.home_id != layout.home_id(table_dir.uri):
            raise TableExists(
                f"the catalog has another table named {qualified_name}; detach that one first"
            )
        if not (entry and entry.location.endswith(record.data_folder)):
            self.detach(name)
            self._register(name, record)
        if record.definition.folder_columns:
            self.spark.catalog.recoverPartitions(qualified_name)
        self.spark.catalog.refreshTable(
            layout.backing_table_name(qualified_name, record.definition)
        )
        return Table(self, qualified_name, table_dir, record.definition)

    def table_names(self, *, even_if_dropped: bool = False) -> list[str]:
        """List the qualified names of the tables stored under the root."""
        return [
            f"{namespace}.{table}"
            for namespace in self.root.folder_names()
            for table in (self.root / namespace).folder_names()
            if TableRecord.read(
                self.root / f"{namespace}/{table}", even_if_dropped=even_if_dropped
            )
        ]

    def open_all(self) -> list[Table]:
        """Open every table under the root so that ``spark.sql`` can query them directly after a restart."""
        return [self.table(name) for name in self.table_names()]

    def leftovers(self) -> dict[str, list[str]]:
        """Return the stale data folders of each table, including dropped tables. Their owner may delete them."""
        table_dirs = {
            name: self._home(name) for name in self.table_names(even_if_dropped=True)
        }
        return {
            name: [
                (path / old).uri
                for old in TableRecord.read(
                    path, even_if_dropped=True
                ).existing_leftovers(path)
            ]
            for name, path in table_dirs.items()
        }

    def append(self, name: str, df: DataFrame, *, load: LoadId | None = None) -> Table:
        """Append a DataFrame to a table, creating a column table from its schema if the table does not exist."""
        table = self.create_table(name, runtime_schema(df.schema), if_not_exists=True)
        table.append(df, load=load)
        return table

    def read(self, name: str) -> DataFrame:
        """Read a stored or external table as a DataFrame."""
        return (
            self.table(name).read()
            if self._record(name)
            else self.spark.table(self.qualify(name))
        )

    def preview(self, name: str, num_rows: int = 100) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows, scanning only as much of the table as needed."""
        return self.read(name).limit(num_rows)

    def sql(self, query: str, parameters: Parameters = None) -> DataFrame:
        """Run Spark SQL, resolving unqualified table names in this warehouse's namespace.

        Stored tables referenced by the query are refreshed first. ``CREATE TABLE``, ``INSERT`` and
        ``DROP TABLE`` behave like ``create_table``, ``Table.insert`` and ``drop_table``; other changes to a stored
        table are rejected. Parameters are bound as values to ``?`` or ``:name`` placeholders.
        """
        statement = Statement(self.spark, query, parameters)
        names = statement.table_names + (
            self.table_names() if statement.computes_names else []
        )
        if statement.kind.startswith("CreateView"):
            self._named_in_views += names
        stored_names = [
            name
            for name in dict.fromkeys(names + self._named_in_views)
            if self._bring_up_to_date(name)
        ]
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        self._create_namespace(self.namespace)
        catalog.setCurrentDatabase(self.namespace)
        try:
            return statement.run(
                self, names_stored_table=any(name in stored_names for name in names)
            )
        finally:
            catalog.setCurrentDatabase(previous_database)

    def schema(self, name: str) -> StructType:
        """Return a table's declared schema, including string length limits and nullability."""
        record = self._record(name)
        return record.definition.schema if record else self.read(name).schema

    def schema_json(self, name: str) -> str:
        """Return the declared schema as JSON that can be restored with ``StructType.fromJson``."""
        return self.schema(name).json()

    def describe(self, name: str) -> DataFrame:
        """Return one row per declared column of a table."""
        return describe_schema(self.spark, self.schema(name))

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of the given tables in a single query."""
        row_count = count("*").alias("row_count")
        count_dfs = [
            self.read(name).select(lit(name.lower()).alias("table_name"), row_count)
            for name in names
        ]
        return reduce(DataFrame.union, count_dfs)

    def detach(self, name: str) -> None:
        """Unregister a stored table from Spark's catalog, if present, without deleting its files.

        This frees the name for a warehouse with a different root. Raises ``TableExists`` if the table
        was not registered by this library.
        """
        if entry := self._catalog_entry(name):
            if entry.home_id is None:
                raise TableExists(
                    f"{self.qualify(name)} does not belong to a warehouse"
                )
            entry.drop(self.spark)

    def drop_table(self, name: str, *, if_exists: bool = False) -> None:
        """Drop a table. External data is never deleted; for stored tables, see ``clean_up_data_folder``."""
        record = self._record(name)
        entry = self._catalog_entry(name)
        if not (record or entry or if_exists):
            raise LookupError(f"no table {self.qualify(name)}")
        if entry:
            if entry.owns_files or entry.home_id not in (
                None,
                layout.home_id(self._home(name).uri),
            ):
                raise TableExists(
                    f"{self.qualify(name)} is not this warehouse's to drop"
                )
            entry.drop(self.spark)
        if record:
            table_dir = self._home(name)
            record.leaving(table_dir, record.data_folder, dropped=True).write(table_dir)
            clean_up_data_folder(table_dir / record.data_folder)

    def _bring_up_to_date(self, name: str) -> bool:
        """Refresh a stored table, or unregister it if another application dropped it. Return whether it is stored."""
        record = TableRecord.read(self._home(name), even_if_dropped=True)
        if record and not record.dropped:
            return bool(self.table(name))
        if (
            record
            and (entry := self._catalog_entry(name))
            and entry.home_id == layout.home_id(self._home(name).uri)
        ):
            entry.drop(self.spark)
        return False

    def _home(self, name: str) -> Location:
        return self.root / self.qualify(name).replace(".", "/")

    def _record(self, name: str) -> TableRecord | None:
        return TableRecord.read(self._home(name))

    def _catalog_entry(self, name: str) -> CatalogEntry | None:
        return CatalogEntry.find(self.spark, self.qualify(name))

    def _register(self, name: str, record: TableRecord) -> None:
        self._create_namespace(self._namespace_of(name))
        table_uri = self._home(name).uri
        qualified_name = self.qualify(name)
        definition = record.definition
        backing_table = layout.backing_table_name(qualified_name, definition)
        self.spark.sql(
            layout.create_table_sql(
                backing_table, definition, table_uri, record.data_folder
            )
        )
        if definition.unique_by:
            self.spark.sql(layout.create_view_sql(qualified_name, definition))

    def _namespace_of(self, name: str) -> str:
        return self.qualify(name).partition(".")[0]

    def _create_namespace(self, namespace: str) -> None:
        if not self.spark.catalog.databaseExists(namespace):
            namespace_dir = self.root / namespace
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {literal(namespace_dir.uri)}"
            )


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """List a schema's columns in order. As in standard SQL, a plain ``timestamp`` has no time zone."""
    sql_type_names = {TimestampNTZType(): "timestamp", TimestampType(): "timestamp_ltz"}
    columns = [
        (
            ordinal,
            field.name.lower(),
            sql_type_names.get(field.dataType, field.dataType.simpleString()),
            field.nullable,
        )
        for ordinal, field in enumerate(schema, start=1)
    ]
    return from_rows(
        spark,
        columns,
        "column_no int, column_name string, data_type string, is_nullable boolean",
    )
