"""JDBC access to the relational serving database."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.session import run_concurrently
from reelwise.sources.scratch import is_local

JDBC_CONFIG_PREFIX = "spark.reelwise.jdbc."
# VARCHAR can be compared and indexed in every database. Titles keep the default unbounded type.
COLUMN_TYPES = {
    "userId": "VARCHAR(20)",
    "movieId": "VARCHAR(20)",
    "rating": "VARCHAR(350)",
}
INSERT_BATCH_ROWS = 10_000
MAX_LOAD_ATTEMPTS = 3
# Length of the key prefix used to balance range partitions for parallel reads.
RANGE_PREFIX = 3
IDS_PER_STATEMENT = 500


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and the maximum number of connections per table.

    A table's first column is its key, which is indexed and used for all reads.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database in `spark.reelwise.jdbc.url`; sibling settings are its properties."""
        properties = {
            name.removeprefix(JDBC_CONFIG_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONFIG_PREFIX)
        }
        return cls(properties.pop("url"), properties) if "url" in properties else None

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> "Database":
        """Create an in-memory Derby database for local runs. It is visible only to this JVM."""
        if not is_local(spark):
            raise ValueError(
                f"on a cluster, name a shared database in {JDBC_CONFIG_PREFIX}url"
            )
        # Derby would otherwise leave a log file in the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        # Derby's default buffers are so small that building an index would take many passes.
        spark._jvm.System.setProperty("derby.storage.sortBufferMax", "200000")
        spark._jvm.System.setProperty("derby.storage.pageSize", "32768")
        # Concurrent connections to a Derby table block each other, so a single one is fastest.
        return cls(f"jdbc:derby:memory:{name};create=true", connections=1)

    def replace_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Atomically replace the named tables.

        Each is loaded, validated by row count and indexed as a staging table while readers keep
        using the old one. Once all are ready, they are swapped in within a single transaction.
        """
        run_id = uuid.uuid4().hex[:8]
        staging_names, backup_names = (
            {n: f"{n}_{suffix}_{run_id}" for n in tables} for suffix in ("new", "old")
        )
        try:
            run_concurrently(
                spark,
                *(partial(self._load, staging_names[n], tables[n]) for n in tables),
            )
            with self._connect(spark) as connection:
                existing_tables = [
                    name for name in tables if _table_exists(connection, name)
                ]
                renames = [(n, backup_names[n]) for n in existing_tables] + [
                    (staging_names[n], n) for n in tables
                ]
                _execute_statements(connection, self._rename_statements(renames))
        finally:
            with self._connect(spark) as connection:
                temp_tables = [*staging_names.values(), *backup_names.values()]
                _execute_statements(
                    connection,
                    [
                        f"DROP TABLE {n}"
                        for n in temp_tables
                        if _table_exists(connection, n)
                    ],
                )

    def row_count(self, spark: SparkSession, table_name: str) -> int:
        """Return a table's row count, pushing the aggregation down to the database."""
        return self._read(
            spark, f"(SELECT COUNT(*) AS n FROM {table_name}) counted"
        ).first()[0]

    def read_table(
        self, spark: SparkSession, table_name: str, user_id: int | None = None
    ) -> DataFrame:
        """Read one user's rows, or the whole table in parallel by ranges of the indexed key."""
        df = self._read(spark, table_name)
        if user_id is not None:
            return df.filter(F.col("userId") == str(user_id))
        key = self._quoted(spark, df.columns[0])
        bounds = (
            self._range_borders(spark, table_name, key) if self.connections > 1 else []
        )
        if not bounds:
            return df
        range_predicates = [
            f"{key} >= '{low}' AND {key} < '{high}'" for low, high in pairwise(bounds)
        ]
        edge_predicates = [
            f"{key} < '{bounds[0]}' OR {key} IS NULL",
            f"{key} >= '{bounds[-1]}'",
        ]
        return self._read(spark, table_name, range_predicates + edge_predicates)

    def read_titles(self, spark: SparkSession, movie_ids: Iterable[int]) -> DataFrame:
        """Read the rows of the `mapping` table for the given movie ids."""
        ids = [f"'{movie_id:d}'" for movie_id in set(movie_ids)]
        key = self._quoted(spark, "movieId")
        offsets = range(0, len(ids), IDS_PER_STATEMENT)
        predicates = [
            f"{key} IN ({', '.join(ids[i : i + IDS_PER_STATEMENT])})" for i in offsets
        ]
        return self._read(spark, "mapping", predicates or ["1 = 0"]).coalesce(
            self.connections
        )

    def _load(self, table_name: str, df: DataFrame) -> None:
        """Load and index a new table.

        If an executor is lost just after a task commits, the retried task inserts duplicate rows.
        The row count is therefore validated afterwards, and the load is retried on a mismatch.
        """
        spark = df.sparkSession
        expected_count = df.count()
        column_types = [
            f"{column} {COLUMN_TYPES[column]}"
            for column in df.columns
            if column != "title"
        ]
        writer = df.write.options(
            createTableColumnTypes=", ".join(column_types),
            numPartitions=self.connections,
            batchsize=INSERT_BATCH_ROWS,
        )
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table_name, "overwrite", dict(self.properties))
            if self.row_count(spark, table_name) == expected_count:
                break
        else:
            raise RuntimeError(
                f"table {table_name} does not hold the {expected_count} rows that were loaded"
            )
        with self._connect(spark) as connection:
            key = self._quoted(spark, df.columns[0])
            _execute_statements(
                connection, [f"CREATE INDEX {table_name}_key ON {table_name} ({key})"]
            )

    def _range_borders(
        self, spark: SparkSession, table_name: str, key: str
    ) -> list[str]:
        """Return key prefixes, in database collation order, that split a table into even ranges."""
        prefix_select = (
            f"SELECT SUBSTR({key} || '{'0' * RANGE_PREFIX}', 1, {RANGE_PREFIX}) AS head"
        )
        if self._is_mysql():
            prefix_select = f"SELECT RPAD({key}, {RANGE_PREFIX}, '0') AS head"
        count_query = f"SELECT head, COUNT(*) FROM ({prefix_select} FROM {table_name}) t GROUP BY head"
        prefixes, counts = [], []
        with self._connect(spark) as connection:
            result_set = connection.createStatement().executeQuery(
                f"{count_query} ORDER BY head"
            )
            while result_set.next():
                if (prefix := result_set.getString(1) or "").isdecimal():
                    prefixes.append(prefix)
                    counts.append(result_set.getLong(2))
        partition_ids = (
            (np.cumsum(counts) - counts) * self.connections // max(sum(counts), 1)
        )
        return [prefixes[i + 1] for i in np.flatnonzero(np.diff(partition_ids))]

    def _rename_statements(self, renames: list[tuple[str, str]]) -> list[str]:
        clauses = [f"{old} TO {new}" for old, new in renames]
        if self._is_mysql():
            # MySQL commits implicitly after each DDL statement, but a multi-table rename is atomic.
            return [f"RENAME TABLE {', '.join(clauses)}"]
        if self.url.startswith("jdbc:derby"):
            return [f"RENAME TABLE {clause}" for clause in clauses]
        return [f"ALTER TABLE {old} RENAME TO {new}" for old, new in renames]

    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a transaction for operations Spark's JDBC source lacks. Commits on a clean exit."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        reader = spark.read.option("fetchsize", INSERT_BATCH_ROWS)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )


def _execute_statements(connection: JavaObject, statements: list[str]) -> None:
    for statement in statements:
        connection.createStatement().executeUpdate(statement)


def _table_exists(connection: JavaObject, table_name: str) -> bool:
    metadata = connection.getMetaData()
    identifier = (
        table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
    )
    result_set = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), identifier, None
    )
    try:
        return result_set.next()
    finally:
        result_set.close()
