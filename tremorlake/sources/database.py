"""JDBC access to the raw table and model tables in a SQL database."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.types import StructField, StructType

from tremorlake import schemas
from tremorlake.operators.keyed import skip_existing
from tremorlake.operators.quality import enforce_contract
from tremorlake.sources.scratch import materialize_with_metric

PRIMARY_KEY = "event_id"

_SQL_TYPES = {"int": "INTEGER", "double": "DOUBLE PRECISION", "string": "TEXT"}
_NUM_SPLITS = 24
_NOT_NULL_COLUMNS = (*schemas.REQUIRED_FIELDS, "year", "month", "day", "hour")
# SQLSTATE codes for "schema already exists" and "table already exists" in PostgreSQL and Derby.
_ALREADY_EXISTS_SQL_STATES = ("42P06", "42P07", "X0Y68", "X0Y32")
# Derby ignores trailing spaces when comparing keys, so this marker is appended to Derby keys that end in a space.
_END_MARKER = "\x1f"


@dataclass(frozen=True)
class DatabaseTable:
    """The table ``namespace.name`` in PostgreSQL, or in Derby for local testing. Defaults to the raw event schema.

    ``properties`` are JDBC connection properties such as ``user``. ``connections`` limits how many
    tasks access the database concurrently. The table is created on first use.
    """

    spark: SparkSession
    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    schema: StructType = field(default_factory=lambda: schemas.RAW_EVENT)

    def sibling(self, name: str, schema: StructType) -> "DatabaseTable":
        """Return another table in the same namespace."""
        return replace(
            self, name=".".join([*self.name.split(".")[:-1], name]), schema=schema
        )

    def exists(self) -> bool:
        """Return whether the table contains any rows."""
        return not self.read().isEmpty()

    def create_if_absent(self) -> None:
        """Create the namespace and table if missing. ``event_id``, when present, is the primary key."""
        self._execute(self.definition())

    def definition(self) -> list[str]:
        """Return the DDL statements that create the namespace and the table."""
        clauses = [
            f'"{column.name}" {self._sql_type(column)}{" NOT NULL" if column.name in _NOT_NULL_COLUMNS else ""}'
            for column in schemas.struct(self.schema, **{self._split_by(): schemas.INT})
        ]
        if PRIMARY_KEY in self.schema.names:
            clauses.append(f'PRIMARY KEY ("{PRIMARY_KEY}")')
        table_ddl = f"CREATE TABLE {self.name} ({', '.join(clauses)})"
        namespace = self.name.rpartition(".")[0]
        return [f"CREATE SCHEMA {namespace}", table_ddl] if namespace else [table_ddl]

    def read(self) -> DataFrame:
        """Read the table in parallel, with column pruning."""
        self.create_if_absent()
        # Derby cannot compare CLOB values, so predicate pushdown is disabled for it.
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": str(not self._is_derby()),
            **self.properties,
        }
        num_splits = min(self.connections, _NUM_SPLITS)
        df = self.spark.read.jdbc(
            self.url,
            self.name,
            self._split_by(),
            0,
            _NUM_SPLITS,
            num_splits,
            properties=options,
        )
        unescaped_key_sql = f"if(endswith({PRIMARY_KEY}, '{_END_MARKER}'), left({PRIMARY_KEY}, length({PRIMARY_KEY}) - 1), {PRIMARY_KEY})"
        return self._with_derby_key(df, unescaped_key_sql).select(self.schema.names)

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the number written."""
        return self._write(rows, [])

    def append_new(
        self, rows: DataFrame, keys: Sequence[str] = (PRIMARY_KEY,), attempts: int = 3
    ) -> int:
        """Append the rows whose key is not already in the table.

        Each task commits independently. If an executor is lost just after a commit, the retried task
        violates the primary key, so a failed append rereads the existing keys and inserts the remaining rows.
        """
        for _ in range(attempts - 1):
            with suppress(Py4JJavaError):
                return self.append(skip_existing(rows, self.read(), keys))
        return self.append(skip_existing(rows, self.read(), keys))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table. Not atomic: readers may see partial data, and an interrupted call must be rerun."""
        return self._write(rows, [f"DELETE FROM {self.name}"])

    def _write(self, rows: DataFrame, pre_statements: list[str]) -> int:
        """Run ``pre_statements`` and append ``rows``, materializing them first as they may derive from this table."""
        rows = enforce_contract(rows, self.schema)
        if self._split_by() not in rows.columns:
            rows = rows.withColumn(
                self._split_by(), pmod(F.hash(rows.columns[0]), lit(_NUM_SPLITS))
            )
        escaped_key_sql = f"{PRIMARY_KEY} || if(right({PRIMARY_KEY}, 1) IN (' ', '{_END_MARKER}'), '{_END_MARKER}', '')"
        rows, row_count = materialize_with_metric(
            self._with_derby_key(rows, escaped_key_sql)
        )
        self._execute([*self.definition(), *pre_statements])
        options = {"batchsize": "10000", **self.properties}
        rows.repartition(self.connections, rows.columns[0]).write.jdbc(
            self.url, self.name, "append", options
        )
        return row_count

    def _execute(self, statements: list[str]) -> None:
        jdbc_properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, jdbc_properties
        )
        try:
            for statement in statements:
                _create_if_not_exists(connection, statement)
        finally:
            connection.close()

    def _split_by(self) -> str:
        """Return the JDBC partition column: the event hour if present, otherwise a synthetic column."""
        return "hour" if "hour" in self.schema.names else "read_split"

    def _with_derby_key(self, rows: DataFrame, key_sql: str) -> DataFrame:
        return (
            rows.withColumn(PRIMARY_KEY, expr(key_sql))
            if self._is_derby() and PRIMARY_KEY in self.schema.names
            else rows
        )

    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _sql_type(self, column: StructField) -> str:
        type_name = column.dataType.simpleString()
        max_length = schemas.TEXT_LIMITS.get(column.name)
        if type_name == "string" and self._is_derby():
            # Derby measures length in UTF-16 code units, and Spark can write null strings only to its CLOB columns.
            return (
                f"VARCHAR({2 * max_length + 1})"
                if column.name == PRIMARY_KEY
                else "CLOB"
            )
        return (
            f"VARCHAR({max_length})"
            if max_length
            else _SQL_TYPES.get(type_name, type_name.upper())
        )


def _create_if_not_exists(connection, statement: str) -> None:
    try:
        connection.createStatement().executeUpdate(statement)
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() not in _ALREADY_EXISTS_SQL_STATES:
            raise
