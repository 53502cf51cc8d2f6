"""Atomic appends, reads and rewrites for a declared table.

Each table is stored under a single root folder::

    table.json            the table definition and the name of the current data folder
    data_<id>/<load>/     Parquet files, one subfolder per append
    replaced_<id>/        small files replaced by compaction

An append writes to a staging folder, which is renamed into the data folder on completion. This isolates
failed and concurrent appends from each other. A rewrite writes a new data folder and switches to it;
it must not run concurrently with any other write to the table.

A table with ``folder_by`` columns is a partitioned Spark table instead, written with ``insertInto``.

Tables with ``unique_by`` are merge-on-read: an append writes only the latest version of each key in the batch, so its
cost depends only on the batch size. Reads return each key's latest version, and compaction drops superseded ones.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from tablewright.functions.sqltext import literal
from tablewright.operators.ranking import max_row_per_key
from tablewright.plans.lineage import RowCounter
from tablewright.plans.sizing import estimate_size_bytes
from tablewright.schema import runtime_schema
from tablewright.session import run_concurrently
from tablewright.sources.records import from_rows
from tablewright.storage import Location, unique_name
from tablewright.tables import layout
from tablewright.tables.conform import SchemaConformer, refusing_misfits
from tablewright.tables.definition import TableDefinition
from tablewright.tables.metadata import TableRecord

if TYPE_CHECKING:
    from tablewright.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

Selection = Callable[[DataFrame], DataFrame]

# Up to this size, writing valid and rejected rows concurrently is faster than checking for rejects first.
SMALL_INPUT_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class LoadId:
    """An idempotency key for an append. Load numbers must increase within each source."""

    source: str
    number: int = 0

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.source)
            or self.number < 0
        ):
            raise ValueError(f"not a usable load id: {self}")

    @property
    def folder_name(self) -> str:
        return f"{self.source}.{self.number}"


class Table:
    """A handle to a stored table, returned by ``Warehouse.create_table`` or ``Warehouse.table``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        table_root: Location,
        definition: TableDefinition,
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.definition = definition
        self._home = table_root
        self._files_name = layout.backing_table_name(name, definition)

    @property
    def data_folder(self) -> Location:
        return self._home / self._record().data_folder

    def read(self) -> DataFrame:
        """Read all rows through the catalog, so that joins and aggregations on the bucket keys avoid a shuffle."""
        return self.spark.table(self.name)

    def scan(self) -> DataFrame:
        """Read all rows in evenly sized splits. Prefer this to ``read`` when buckets may be heavily skewed."""
        return self._newest(self.scan_files())

    def scan_files(self) -> DataFrame:
        """Like ``scan``, but include superseded row versions for tables with ``unique_by``."""
        return layout.read_files(self.spark, self.definition, self.data_folder.uri)

    def read_load(self, load: LoadId) -> DataFrame:
        """Read the rows of a single load that has not yet been rewritten."""
        return layout.read_files(
            self.spark, self.definition, (self.data_folder / load.folder_name).uri
        )

    def count(self) -> int:
        return self.read().count()

    def has_load(self, load: LoadId) -> bool:
        record = self._record()
        if load.number <= record.rewritten_loads.get(load.source, -1):
            return True
        return (self._home / f"{record.data_folder}/{load.folder_name}").exists()

    def append(
        self,
        df: DataFrame,
        *,
        quarantine: str | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Append rows, matching columns by position and casting them to the declared types.

        Any invalid row raises ``LoadRefused`` and nothing is written, unless ``quarantine`` names
        a table for rejected rows. Appending an already committed ``load`` is a no-op.
        """
        make_conformer = partial(SchemaConformer, definition=self.definition)
        if quarantine is None:
            with refusing_misfits(self.name):
                self._store(make_conformer(df).all_or_fail(), load)
        else:
            rejected_df = make_conformer(df).misfits()
            self._store_or_reject(
                df,
                lambda input_df: make_conformer(input_df).fitting(),
                rejected_df,
                quarantine,
                load,
            )

    def append_parsed(
        self,
        raw_df: DataFrame,
        parse: Selection,
        rejected_df: DataFrame,
        quarantine: str,
        load: LoadId | None = None,
    ) -> None:
        """Append ``parse(raw_df)`` and quarantine ``rejected_df``. ``parse`` must return at most one row per record."""
        with refusing_misfits(self.name):
            self._store_or_reject(
                raw_df,
                lambda input_df: SchemaConformer(
                    parse(input_df), self.definition
                ).all_or_fail(),
                rejected_df,
                quarantine,
                load,
            )

    def insert(self, rows: DataFrame | Iterable[Sequence]) -> None:
        """Append rows by position, padding missing trailing columns with nulls.

        Each call runs a Spark job and writes at least one file, so batch rows where possible.
        """
        schema = runtime_schema(self.definition.schema)
        if not isinstance(rows, DataFrame):
            rows = from_rows(
                self.spark,
                ([*row, *[None] * (len(schema) - len(row))] for row in rows),
                schema,
            )
        self.append(rows.selectExpr("*", *["NULL"] * (len(schema) - len(rows.columns))))

    def overwrite(self, df: DataFrame, *, load: LoadId | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        For a table with ``folder_by`` columns, only the partitions present in ``df`` are overwritten.
        """
        conformed_df = SchemaConformer(df, self.definition).all_or_fail()
        with refusing_misfits(self.name):
            if self.definition.folder_columns:
                self._insert_into_folders(conformed_df, load, overwrite=True)
            elif not (load and self.has_load(load)):
                self.rewrite(
                    lambda folder: self._write(conformed_df, folder), load=load
                )

    def rewrite(
        self, write_fn: Callable[[Location], None], *, load: LoadId | None = None
    ) -> None:
        """Populate a new data folder with ``write_fn`` and switch the table to it on success."""
        record = self._record()
        last_loads = self._last_loads()
        if load:
            last_loads[load.source] = load.number
        with self._new_folder("data") as folder:
            write_fn(folder)
        record.leaving(
            self._home,
            record.data_folder,
            data_folder=folder.name,
            rewritten_loads=last_loads,
        ).write(self._home)
        self.spark.sql(
            f"ALTER TABLE {self._files_name} SET LOCATION {literal(folder.uri)}"
        )
        clean_up_data_folder(self._home / record.data_folder)

    def replace_files(
        self,
        replaced_paths: Sequence[str],
        write_fn: Callable[[Location], Sequence[str]],
    ) -> None:
        """Replace the given data files or subfolders with the output of ``write_fn``, leaving the rest in place.

        ``write_fn`` receives an empty staging folder and returns the relative paths to move into the data folder.
        ``replaced_paths`` are retained as leftovers. A crash leaves the table in either its old or its new state.
        """
        record = self._record()
        archive_name = unique_name("replaced")
        with self._new_folder("load") as staging_folder:
            moves = [
                (f"{staging_folder.name}/{path}", f"{record.data_folder}/{path}")
                for path in write_fn(staging_folder)
            ]
        moves += [
            (f"{record.data_folder}/{path}", f"{archive_name}/{path}")
            for path in replaced_paths
        ]
        record.leaving(
            self._home,
            archive_name,
            rewritten_loads=self._last_loads(),
            pending_moves=moves,
        ).write(self._home)
        self._record().write(self._home)
        staging_folder.remove_if_own()
        self.spark.catalog.refreshTable(self._files_name)

    def _newest(self, df: DataFrame) -> DataFrame:
        keys = self.definition.unique_by
        return max_row_per_key(df, keys, self.definition.newest_by) if keys else df

    def _write(self, df: DataFrame, folder: Location) -> None:
        is_round_robin = self.definition.buckets and not self.definition.keys
        bucket_offset = self.data_folder.entry_count() if is_round_robin else 0
        bucketed_df = layout.prepare_bucketed_write(
            self._newest(df), self.definition, bucket_offset
        )
        layout.write_files(
            bucketed_df,
            self.name,
            self.definition,
            folder.uri,
            self.definition.load_options,
        )

    def _store(self, df: DataFrame, load: LoadId | None) -> bool:
        """Append ``df`` unless its load is already committed, and return whether it was written."""
        if self.definition.folder_columns:
            self._insert_into_folders(df, load, overwrite=False)
        elif load and self.has_load(load):
            return False
        else:
            with self._new_folder("load") as staging_folder:
                self._write(df, staging_folder)
                staging_folder.publish_as(
                    self.data_folder
                    / (load.folder_name if load else staging_folder.name)
                )
            self.spark.catalog.refreshTable(self._files_name)
        return True

    def _store_or_reject(
        self,
        df: DataFrame,
        select_valid: Selection,
        rejected_df: DataFrame,
        quarantine: str,
        load: LoadId | None,
    ) -> None:
        """Append valid rows and quarantine rejected rows.

        Large inputs are scanned for rejects only if the row counts do not rule them out or the load was already committed.
        """
        if estimate_size_bytes(df) <= SMALL_INPUT_BYTES:
            write_rejects = partial(
                self.warehouse.append, quarantine, rejected_df, load=load
            )
            run_concurrently(
                self.spark,
                [partial(self._store, select_valid(df), load), write_rejects],
            )
            return
        input_counter = RowCounter()
        valid_counter = RowCounter()
        was_written = self._store(
            valid_counter.on(select_valid(input_counter.on(df))), load
        )
        all_valid = (
            was_written
            and input_counter.total is not None
            and input_counter.total == valid_counter.total
        )
        self.warehouse.append(
            quarantine, rejected_df.limit(0) if all_valid else rejected_df, load=load
        )

    def _insert_into_folders(
        self, df: DataFrame, load: LoadId | None, overwrite: bool
    ) -> None:
        if load:
            raise ValueError(
                "a table with folder_by columns does not track loads; merge into it instead"
            )
        df.write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)

    @contextmanager
    def _new_folder(self, prefix: str) -> Iterator[Location]:
        """Create a staging folder next to the data folder, and remove it if the block raises."""
        folder = self._home.new_folder(prefix)
        try:
            yield folder
        except BaseException:
            folder.remove_if_own()
            raise

    def _last_loads(self) -> dict[str, int]:
        last_loads = dict(self._record().rewritten_loads)
        for folder_name in self.data_folder.folder_names():
            source, _, number = folder_name.rpartition(".")
            if source and number.isdigit():
                last_loads[source] = max(int(number), last_loads.get(source, -1))
        return last_loads

    def _record(self) -> TableRecord:
        record = TableRecord.read(self._home)
        if record is None or record.definition != self.definition:
            raise LookupError(f"table {self.name} was dropped or declared anew")
        return record


def clean_up_data_folder(data_folder: Location) -> None:
    """Remove an unused data folder, unless it was created by an earlier run."""
    if not data_folder.remove_if_own():
        log.warning(
            "%s is no longer used; it is left in place because an earlier run made it",
            data_folder.uri,
        )
