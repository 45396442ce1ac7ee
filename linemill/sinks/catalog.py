"""Databases and typed tables registered in the Spark catalog for use from SQL."""

from __future__ import annotations

from dataclasses import dataclass
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linemill.operators.records import Layout, parse_only_fields, skip_first_lines
from linemill.sources.files import read_lines
from linemill.storage import absolute_path

# The current database is session state, shared by all threads.
_CURRENT_DATABASE_LOCK = RLock()


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """A catalog database. Works with or without a Hive metastore."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> Database:
        """Return the database at ``location``, creating it if it is not in the catalog.

        Raises ``ValueError`` if a database with this name exists at a different location.
        """
        location = absolute_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(location)}"
        )
        catalog_location = absolute_path(
            spark,
            unquote(spark.catalog.getDatabase(_quote_identifier(name)).locationUri),
        )
        if catalog_location != location:
            raise ValueError(
                f"The database {name} lies at {catalog_location}, not at {location}."
            )
        return cls(spark, name, location)

    def use(self) -> None:
        """Set this as the session's current database, used to resolve unqualified table names."""
        with _CURRENT_DATABASE_LOCK:
            self.spark.catalog.setCurrentDatabase(_quote_identifier(self.name))

    def sql(self, statement: str) -> DataFrame:
        """Set this as the current database and run a SQL statement."""
        with _CURRENT_DATABASE_LOCK:
            self.use()
            return self.spark.sql(statement)

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def create_table(self, table: str, schema: StructType) -> None:
        """Create an external Parquet table under the database location if it does not exist.

        The explicit location lets a session without a metastore read data from earlier sessions.
        """
        table_location = f"{self.location}/{table}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema.toNullable().toDDL()}) "
            f"USING parquet LOCATION {_quote_literal(table_location)}"
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        df.select(*self.read(table).columns).write.insertInto(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read a table from this database."""
        return self.spark.table(self.qualified(table))


def register_delimited_view(
    spark: SparkSession, view: str, path: str, layout: Layout
) -> DataFrame:
    """Register the delimited files currently in a directory as a typed view, without copying them.

    As in a table load, each file's header line is skipped and the rest are parsed leniently.
    """
    parsed_df = parse_only_fields(skip_first_lines(read_lines(spark, path)), layout)
    parsed_df.createOrReplaceTempView(view)
    return spark.table(view)


def run_sql_on_view(
    df: DataFrame, view: str, statement: str, **parameters: object
) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run a statement with named parameters."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement, args=parameters)
