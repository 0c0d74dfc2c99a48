"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SETTING_PREFIX = "spark.ticketlens.jdbc"

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)?")
_BATCH_SIZE = "5000"
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client that uses at most ``connections`` concurrent connections."""

    spark: SparkSession
    url: str
    credentials: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from ``spark.ticketlens.jdbc.url``, ``.user``, ``.password`` and ``.connections``."""
        settings = {
            name: spark.conf.get(f"{SETTING_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        }
        url = settings.pop("url")
        if not url:
            raise RuntimeError(
                f"set {SETTING_PREFIX}.url to a database that every executor can reach"
            )
        credentials = {
            name: value for name, value in settings.items() if value is not None
        }
        connections = int(
            spark.conf.get(f"{SETTING_PREFIX}.connections", str(cls.connections))
        )
        return cls(spark, url, credentials, connections)

    def publish(self, df: DataFrame, table: str) -> None:
        """Overwrite a table in one transaction, creating it from the schema of ``df`` if it does not exist.

        A table without keys or indexes is replaced by the staging table; any other is emptied and reloaded from it.
        """
        with self.staged(df, table) as staging_table, self.transaction() as statement:
            catalog = Catalog(statement)
            if catalog.has_table(table) and catalog.has_indexes(table):
                columns = catalog.quoted(*df.columns)
                statement.executeUpdate(f"DELETE FROM {table}")
                statement.executeUpdate(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
                return
            if catalog.has_table(table):
                statement.executeUpdate(f"DROP TABLE {table}")
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith("jdbc:derby")
                else "ALTER TABLE {} RENAME TO {}"
            )
            statement.executeUpdate(
                rename_sql.format(staging_table, table.rpartition(".")[2])
            )

    @contextmanager
    def staged(self, df: DataFrame, table: str) -> Iterator[str]:
        """Write ``df`` to a staging table in the same schema as ``table``, yield its name and drop it on exit.

        If an executor is lost just after committing, the retried task writes duplicate rows. The row count
        is therefore validated, and on a mismatch the write is retried with a new staging table.
        """
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} is not a plain table name")
        expected_count = df.count()
        for _ in range(_MAX_ATTEMPTS):
            staging_table = f"{table}_{uuid4().hex[:12]}"
            try:
                self._write(df, staging_table)
                if self.query(f"SELECT COUNT(*) FROM {staging_table}") == [
                    (expected_count,)
                ]:
                    yield staging_table
                    return
            finally:
                with self.transaction() as statement:
                    if Catalog(statement).has_table(staging_table):
                        statement.executeUpdate(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{table} was left unchanged: {_MAX_ATTEMPTS} attempts failed to stage exactly {expected_count} rows"
        )

    def read(self, table: str, partition_keys: Sequence[str] = ()) -> DataFrame:
        """Read a full table, in parallel over all connections if numeric or string ``partition_keys`` are given.

        Each connection reads one key range, which allows an index scan. Range boundaries are quantiles, so
        partitions stay evenly sized even when the keys are unevenly distributed.
        """
        properties = {**self.credentials, "fetchsize": _BATCH_SIZE}
        unpartitioned_df = self.spark.read.jdbc(self.url, table, properties=properties)
        if not partition_keys:
            return unpartitioned_df
        with self.transaction() as statement:
            columns = [
                Catalog(statement).sortable(table, key) for key in partition_keys
            ]
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        order_by = ", ".join(columns)
        ((count,),), split_points = (
            self.query(f"SELECT COUNT(*) FROM {table} WHERE {not_null}"),
            [],
        )
        for partition in range(1, self.connections):
            offset_clause = f"OFFSET {count * partition // self.connections} ROWS FETCH NEXT 1 ROWS ONLY"
            split_points += self.query(
                f"SELECT {order_by} FROM {table} WHERE {not_null} ORDER BY {order_by} {offset_clause}"
            )
        bounds = [
            "1 = 1",
            *(
                _lower_bound_predicate(columns, point)
                for point in dict.fromkeys(split_points)
            ),
            "1 = 0",
        ]
        range_predicates = [
            f"{not_null} AND {low} AND NOT ({high})" for low, high in pairwise(bounds)
        ]
        return self.spark.read.jdbc(
            self.url,
            table,
            predicates=[*range_predicates, f"NOT ({not_null})"],
            properties=properties,
        )

    def query(self, statement: str) -> list[tuple]:
        """Run a query from the driver and return all rows. Intended for small result sets."""
        with self.transaction() as jdbc_statement:
            result_set = jdbc_statement.executeQuery(statement)
            return _rows(
                result_set, *range(1, result_set.getMetaData().getColumnCount() + 1)
            )

    def _write(self, df: DataFrame, table: str) -> None:
        options = {
            **self.credentials,
            "batchsize": _BATCH_SIZE,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, "append", options)

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


class Catalog:
    """JDBC table metadata, looked up by unquoted table name. Column names are reported in uppercase."""

    def __init__(self, statement: JavaObject) -> None:
        self._connection = statement.getConnection()
        self._about = self._connection.getMetaData()

    def quoted(self, *columns: str) -> str:
        """Return a column list with the database's identifier quoting, as Spark uses when creating columns."""
        quote = self._about.getIdentifierQuoteString()
        return ", ".join(
            quote + column.replace(quote, 2 * quote) + quote for column in columns
        )

    def sortable(self, table: str, column: str) -> str:
        """Resolve a column case-insensitively to a sortable expression, casting CLOBs as they are not comparable."""
        column_metadata = _rows(
            self._about.getColumns(*self._place(table), None),
            "COLUMN_NAME",
            "TYPE_NAME",
        )
        name, type_name = {
            name.lower(): (name, type_name) for name, type_name in column_metadata
        }[column.lower()]
        return (
            f"CAST({self.quoted(name)} AS VARCHAR(255))"
            if type_name.upper() == "CLOB"
            else self.quoted(name)
        )

    def has_table(self, table: str) -> bool:
        identifier = self._place(table)
        return identifier[-1:] in _rows(
            self._about.getTables(*identifier, None), "TABLE_NAME"
        )

    def has_indexes(self, table: str) -> bool:
        return any(
            name
            for (name,) in _rows(
                self._about.getIndexInfo(*self._place(table), False, True), "INDEX_NAME"
            )
        )

    def columns(
        self, table: str
    ) -> list[tuple[str, bool, bool, str | None, int | None]]:
        """Return ``(name, is_required, is_primary_key, referenced_table, max_text_length)`` for each column."""
        identifier = self._place(table)
        primary_keys = _rows(self._about.getPrimaryKeys(*identifier), "COLUMN_NAME")
        referenced_tables = dict(
            _rows(
                self._about.getImportedKeys(*identifier),
                "FKCOLUMN_NAME",
                "PKTABLE_NAME",
            )
        )
        column_metadata = _rows(
            self._about.getColumns(*identifier, None),
            "COLUMN_NAME",
            "IS_NULLABLE",
            "TYPE_NAME",
            "COLUMN_SIZE",
        )
        return [
            (
                name.upper(),
                nullable == "NO",
                (name,) in primary_keys,
                referenced_tables[name].upper() if name in referenced_tables else None,
                size if "CHAR" in type_name.upper() else None,
            )
            for name, nullable, type_name, size in column_metadata
        ]

    def _place(self, table: str) -> tuple[None, str, str]:
        stored_name = (
            table.upper() if self._about.storesUpperCaseIdentifiers() else table
        )
        schema, _, name = (
            stored_name.lower()
            if self._about.storesLowerCaseIdentifiers()
            else stored_name
        ).rpartition(".")
        return None, schema or self._connection.getSchema(), name


def _rows(result_set: JavaObject, *columns: str | int) -> list[tuple]:
    rows = []
    while result_set.next():
        rows.append(tuple(map(result_set.getObject, columns)))
    result_set.close()
    return rows


def _lower_bound_predicate(columns: Sequence[str], values: Sequence[str | int]) -> str:
    """Build a SQL predicate for the lexicographic comparison ``columns >= values``."""
    literal = (
        "'" + values[0].replace("'", "''") + "'"
        if isinstance(values[0], str)
        else values[0]
    )
    tiebreaker = (
        f" AND ({columns[0]} > {literal} OR {_lower_bound_predicate(columns[1:], values[1:])})"
        if columns[1:]
        else ""
    )
    return f"{columns[0]} >= {literal}{tiebreaker}"


@contextmanager
def configured_or_private_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database or, for a local session without one, a temporary database dropped on exit.

    The fallback is the embedded Derby bundled with Spark, which runs in driver memory and opens no port.
    """
    sc = spark.sparkContext
    if spark.conf.get(f"{SETTING_PREFIX}.url", None) or not sc._jsc.isLocal():
        yield Database.from_settings(spark)
        return
    # Derby would otherwise leave a log file in the working directory.
    sc._jvm.System.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    url = f"jdbc:derby:memory:{uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            sc._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
