"""Publish the offers as a table and access it from other sessions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tablewright.session import create_isolated_session
from tablewright.sources.dataset import Dataset
from tablewright.sources.records import from_rows
from tablewright.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

log = logging.getLogger(__name__)

PARTSUPP = Dataset(
    "partsupp",
    "ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost decimal(15,2), ps_comment string",
)
PARTITION_BY_PART_KEY = {"partition_by": "ps_partkey"}


def client_key_lookup(
    spark: SparkSession, data_dir: str, article: int = 2
) -> DataFrame:
    """Publish the offers as ``app.partsupp`` and look up part key ``article`` from a separate client session."""
    owner = Warehouse.for_job(spark, "lookup", DEFAULT_NAMESPACE)
    owner.detach("APP.PARTSUPP")
    owner.create_table(
        "APP.PARTSUPP", PARTSUPP.columns, "row", PARTITION_BY_PART_KEY
    ).append(PARTSUPP.read(spark, data_dir))

    client = Warehouse(create_isolated_session(spark), owner.root.uri)
    log.debug("preview: %s", client.preview("App.PartSupp").collect())
    log.info("schema: %s", client.schema_json("App.PartSupp"))
    return client.sql("SELECT * FROM App.PartSupp WHERE PS_PARTKEY = ?", [article])


def table_preview(spark: SparkSession, data_dir: str, num_rows: int = 100) -> DataFrame:
    """Return up to ``num_rows`` arbitrary offers without a full table scan."""
    return PARTSUPP.read(spark, data_dir).limit(num_rows)


def table_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the in-stock offers, reopen the table from storage in a new session, append the rest and read it back."""
    in_stock = coalesce(col("ps_availqty") > 0, lit(False))
    warehouse = Warehouse.for_job(spark, "reopen")
    table = warehouse.create_table(
        "offers", PARTSUPP.columns, options=PARTITION_BY_PART_KEY
    )
    table.append(PARTSUPP.read(spark, data_dir).filter(in_stock))
    warehouse.detach("offers")

    new_session = create_isolated_session(spark)
    reopened_table = Warehouse(
        new_session, warehouse.root.uri, warehouse.namespace
    ).table("offers")
    reopened_table.append(PARTSUPP.read(new_session, data_dir).filter(~in_stock))
    return reopened_table.read()


def table_create_drop_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an idempotent sequence of create, load and drop commands; report the table's state after each step."""
    warehouse = Warehouse.for_job(spark, "lifecycle")
    table_name = "offers"
    commands = [
        lambda: warehouse.drop_table(table_name, if_exists=True),
        lambda: warehouse.create_table(
            table_name, PARTSUPP.columns, if_not_exists=True
        ),
        lambda: warehouse.table(table_name).append(PARTSUPP.read(spark, data_dir)),
        lambda: warehouse.create_table(table_name, "id int", if_not_exists=True),
        lambda: warehouse.drop_table(table_name),
        lambda: warehouse.create_table(table_name, "id int"),
    ]
    states = []
    for step_no, command in enumerate(commands, start=1):
        command()
        if warehouse.exists(table_name):
            df = warehouse.read(table_name)
            states.append((step_no, True, len(df.columns), df.count()))
        else:
            states.append((step_no, False, None, None))
    return from_rows(
        spark,
        states,
        "step_no int, table_exists boolean, column_count int, row_count bigint",
    )


def cheapest_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's cheapest in-stock supplier and the candidate count, breaking ties by lowest supplier key."""
    best_offers = (
        PARTSUPP.read(spark, data_dir)
        .filter("ps_availqty > 0 AND ps_supplycost IS NOT NULL")
        .groupBy("ps_partkey", "ps_suppkey")
        .agg(F.min("ps_supplycost").alias("ps_supplycost"))
    )
    return (
        best_offers.groupBy("ps_partkey")
        .agg(
            F.min(struct("ps_supplycost", "ps_suppkey")).alias("best"),
            count("*").alias("supplier_count"),
        )
        .select("ps_partkey", "best.ps_suppkey", "best.ps_supplycost", "supplier_count")
    )
