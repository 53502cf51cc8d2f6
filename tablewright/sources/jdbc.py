"""Read and write relational database tables through Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import runs_in_one_process
from tablewright.storage import unique_name

SETTINGS_PREFIX = "spark.tablewright.jdbc."
EMBEDDED_URL = "jdbc:derby:memory:tablewright;create=true"
MAX_LOAD_ATTEMPTS = 3


class Database:
    """A database configured with Spark JDBC options: ``url`` and, if needed, ``user``, ``password``, etc.

    ``numPartitions`` limits the number of concurrent connections. Table names and column definitions
    are passed through verbatim and must use the database's SQL dialect.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]) -> None:
        self.spark = spark
        self.options = {
            "numPartitions": "8",
            "batchsize": "10000",
            "fetchsize": "10000",
            **options,
        }

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create an instance from the ``spark.tablewright.jdbc.*`` session settings.

        If no URL is set, local mode falls back to the in-memory Derby database bundled with Spark. That
        database is not visible to other processes, so a URL is required on a cluster.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options and not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(spark, {"url": EMBEDDED_URL, **options})

    def execute(self, sql: str) -> None:
        """Execute a single SQL statement that returns no rows."""
        with self._statement() as statement:
            statement.executeUpdate(sql)

    def create_table(self, table: str, columns: str) -> None:
        self.execute(f"CREATE TABLE {table} ({columns})")

    def drop_table(self, table: str) -> None:
        self.execute(f"DROP TABLE {table}")

    def count(self, table: str) -> int:
        with self._statement() as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result_set.next()
            return result_set.getLong(1)

    def fill(self, table: str, df: DataFrame) -> None:
        """Insert every row exactly once into an empty table that has no concurrent writers.

        Tasks commit independently, so a task retried after its commit inserts duplicates. A row count
        check detects this and the load is retried from scratch. A failed load leaves the table empty.
        """
        if self.count(table):
            raise ValueError(f"{table} is not empty")
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            succeeded = False
            try:
                self._insert(table, df)
                succeeded = self.count(table) == expected_count
            finally:
                if not succeeded:
                    self.execute(f"DELETE FROM {table}")
            if succeeded:
                return
        raise RuntimeError(f"could not load exactly {expected_count} rows into {table}")

    def append(self, table: str, columns: str, df: DataFrame) -> None:
        """Append ``df`` atomically via a staging table. ``columns`` holds the target's column definitions."""
        staging_table = unique_name(table)
        self.create_table(staging_table, columns)
        try:
            self.fill(staging_table, df)
            self.execute(f"INSERT INTO {table} SELECT * FROM {staging_table}")
        finally:
            self.drop_table(staging_table)

    def read_options(
        self, table: str, partition_col: str, lower_bound: int, upper_bound: int
    ) -> dict[str, str]:
        """Return options for reading a whole table in parallel, range-partitioned on a numeric column.

        The bounds only determine the partition boundaries; out-of-range rows and nulls are still read.
        """
        range_opts = {
            "partitionColumn": partition_col,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
        return {**self.options, "dbtable": table, **range_opts}

    def _insert(self, table: str, df: DataFrame) -> None:
        if self.options["url"] == EMBEDDED_URL:
            # Use a single writer, since concurrent writers slow down the embedded database.
            df = df.coalesce(1)
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(
            "append"
        ).save()

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a JDBC statement via Spark's connection factory, so the reader's options and JARs apply."""
        jvm, url = self.spark._jvm, self.options["url"]
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            url, "none", jvm.PythonUtils.toScalaMap(self.options)
        )
        connection = (
            sql.jdbc.JdbcDialects.get(url).createConnectionFactory(options).apply(-1)
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()
