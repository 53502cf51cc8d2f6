"""Execute SQL statements with the same semantics as the warehouse API.

Spark's parser determines the statement type and the tables it references. ``CREATE TABLE``, ``INSERT`` and
``DROP TABLE`` are dispatched to the corresponding API calls; everything else is passed through to Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import TYPE_CHECKING

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.sqltext import quoted
from tablewright.schema import runtime_schema

if TYPE_CHECKING:
    from tablewright.tables.warehouse import Warehouse

Parameters = Sequence | Mapping[str, object] | None

# Maps each USING provider to a table kind. Omitting the provider creates a row table.
_KIND_OF_PROVIDER = {"": "row", "row": "row", "column": "column", "parquet": "column"}

_READING_COMMANDS = (
    "Describe",
    "Show",
    "Explain",
    "CreateView",
    "Cache",
    "Uncache",
    "Refresh",
    "Analyze",
)
_BYPASSING_COMMANDS = (
    "CompoundBody",
    "UnresolvedExecuteImmediate",
    "CreateTableLike",
    "ReplaceTable",
)


class Statement:
    """A single SQL statement and its parameter values."""

    def __init__(
        self, spark: SparkSession, text: str, parameters: Parameters = None
    ) -> None:
        if parameters and not isinstance(parameters, Mapping):
            text, parameters = _convert_to_named_parameters(spark, text, parameters)
        self._spark = spark
        self._text = text
        self._parameters = dict(parameters or {})
        self._parser = spark._jsparkSession.sessionState().sqlParser()
        plan = self._parser.parsePlan(text)
        self._outline = (
            plan.logicalPlan() if plan.nodeName() == "ExplainCommand" else plan
        ).treeString()
        self._plan = plan.child() if plan.nodeName() == "UnresolvedWith" else plan
        self.kind: str = self._plan.nodeName()

    @property
    def table_names(self) -> list[str]:
        return _extract_table_names(self._outline)

    @property
    def computes_names(self) -> bool:
        """Return whether an ``IDENTIFIER`` clause may reference additional tables."""
        return "PlanWithUnresolvedIdentifier" in self._outline

    def run(self, warehouse: Warehouse, names_stored_table: bool) -> DataFrame:
        """Execute the statement, rejecting it if it could bypass the warehouse to modify a stored table."""
        handlers = {
            "CreateTable": self._create,
            "CreateTableAsSelect": self._create,
            "InsertIntoStatement": self._insert,
            "DropTable": self._drop,
        }
        if self.kind in handlers:
            if handlers[self.kind](warehouse):
                return self._spark.range(0).select()
        elif self.kind.startswith(_BYPASSING_COMMANDS) or (
            names_stored_table and self._writes()
        ):
            raise ValueError(
                f"cannot run {self.kind}: change tables by single CREATE TABLE, INSERT and DROP TABLE statements, "
                "or by Table.overwrite"
            )
        return self._query(self._text)

    def _create(self, warehouse: Warehouse) -> bool:
        name = _get_target_table(self._plan.name())
        spec = self._plan.tableSpec()
        provider = spec.provider().get().lower() if spec.provider().isDefined() else ""
        options = {
            pair._1().lower(): pair._2().toString()
            for pair in _items(spec.optionExpression().options())
        }
        if spec.location().isDefined() or "path" in options or provider == "jdbc":
            return False
        if provider not in _KIND_OF_PROVIDER:
            raise ValueError(
                f"a {provider} table needs a path; see Warehouse.create_external_table"
            )
        if self._plan.ignoreIfExists() and warehouse.exists(name):
            return True
        kind = _KIND_OF_PROVIDER[provider]
        options = options | self._layout_options()
        if self.kind == "CreateTable":
            schema = StructType.fromJson(json.loads(self._plan.tableSchema().json()))
            if any(set(field.metadata) - {"comment"} for field in schema):
                raise ValueError(
                    "stored tables have no default values or generated columns"
                )
            warehouse.create_table(name, schema, kind, options)
            return True
        source_df = self._query(self._text_after_as())
        table = warehouse.create_table(
            name, runtime_schema(source_df.schema), kind, options
        )
        try:
            table.append(source_df)
        except Exception:
            warehouse.drop_table(name)
            raise
        return True

    def _insert(self, warehouse: Warehouse) -> bool:
        name = _get_target_table(self._plan.table())
        if not warehouse.is_stored(name):
            return False
        if self._plan.partitionSpec().nonEmpty():
            raise ValueError(
                "give the values of folder columns in the rows, not in a PARTITION clause"
            )
        # Removing the INSERT clause leaves a valid query, even when a WITH clause precedes it.
        insert_clause = self._plan.origin()
        source_df = self._query(
            self._text[: insert_clause.startIndex().get()]
            + self._text[insert_clause.stopIndex().get() + 1 :]
        )
        table = warehouse.table(name)
        table_columns = table.definition.schema.names
        specified_columns = _items(self._plan.userSpecifiedCols())
        insert_columns = specified_columns or (
            source_df.columns
            if self._plan.byName()
            else table_columns[: len(source_df.columns)]
        )
        insert_columns = [column.lower() for column in insert_columns]
        if len(set(insert_columns) & set(table_columns)) != len(
            source_df.columns
        ) or len(insert_columns) != len(source_df.columns):
            raise ValueError(
                f"cannot store {len(source_df.columns)} values in the columns {insert_columns} of {table.name}"
            )
        source_df = source_df.toDF(*insert_columns).selectExpr(
            *(
                quoted(column) if column in insert_columns else "NULL"
                for column in table_columns
            )
        )
        (table.overwrite if self._plan.overwrite() else table.append)(source_df)
        return True

    def _drop(self, warehouse: Warehouse) -> bool:
        name = _get_target_table(self._plan.child())
        if is_stored := warehouse.is_stored(name):
            warehouse.drop_table(name)
        return is_stored

    def _layout_options(self) -> dict[str, str]:
        """Convert ``PARTITIONED BY`` and ``CLUSTERED BY`` clauses to table options."""
        options, folder_columns = {}, []
        for transform in _items(self._plan.partitioning()):
            columns = ", ".join(
                column.fieldNames()[0] for column in transform.references()
            )
            if transform.name() == "identity":
                folder_columns.append(columns)
            elif transform.name() == "bucket":
                options = {
                    "partition_by": columns,
                    "buckets": transform.arguments()[0].toString(),
                }
            else:
                raise ValueError(
                    f"stored tables cannot be partitioned by {transform.name()}"
                )
        return options | (
            {"folder_by": ", ".join(folder_columns)} if folder_columns else {}
        )

    def _text_after_as(self) -> str:
        for match in re.finditer(r"\bAS\b", self._text, re.IGNORECASE):
            with suppress(ParseException):
                self._parser.parseQuery(self._text[match.end() :])
                return self._text[match.end() :]
        raise ValueError("write AS before the query of a CREATE TABLE")

    def _writes(self) -> bool:
        command_class = self._spark._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.catalyst.plans.logical.Command"
        )
        is_command = (
            command_class.isInstance(self._plan)
            or "'InsertIntoStatement" in self._outline
        )
        return is_command and not self.kind.startswith(_READING_COMMANDS)

    def _query(self, text: str) -> DataFrame:
        return self._spark.sql(text, self._parameters)


def _convert_to_named_parameters(
    spark: SparkSession, text: str, values: Sequence
) -> tuple[str, dict[str, object]]:
    """Convert each ``?`` to a named parameter, as Spark 4.1 binds more than four positional parameters out of order."""
    char_stream = spark._jvm.org.antlr.v4.runtime.CharStreams.fromString(
        text.encode().upper().decode()
    )
    tokens = spark._jvm.org.apache.spark.sql.catalyst.parser.SqlBaseLexer(
        char_stream
    ).getAllTokens()
    placeholder_offsets = [
        start for token in tokens if text[start := token.getStartIndex()] == "?"
    ]
    if len(placeholder_offsets) != len(values):
        raise ValueError(
            f"the statement has {len(placeholder_offsets)} parameters, but {len(values)} values were given"
        )
    for start in reversed(placeholder_offsets):
        text = f"{text[:start]} :at_{start} {text[start + 1 :]}"
    return text, {
        f"at_{start}": value
        for start, value in zip(placeholder_offsets, values, strict=True)
    }


def _extract_table_names(plan_string: str) -> list[str]:
    """Extract simple one- or two-part table names, as only those can refer to warehouse tables."""
    table_pattern = r"Unresolved(?:Relation|Table|TableOrView|Identifier) \[(?:spark_catalog, )?([a-z]\w*(?:, [a-z]\w*)?)\]"
    names = re.findall(table_pattern, plan_string, re.ASCII | re.IGNORECASE)
    return list(dict.fromkeys(name.lower().replace(", ", ".") for name in names))


def _get_target_table(plan) -> str:
    if not (names := _extract_table_names(plan.treeString())):
        raise ValueError("name the table to change as table or namespace.table")
    return names[0]


def _items(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
