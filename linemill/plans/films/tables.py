r"""Load film files into typed tables.

Parsing is permissive. Only each file's first line is skipped; ``\N``, missing fields and
unparseable numbers become null, and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.concurrency import run_concurrently
from linemill.functions.numbers import parse_integer, parse_number
from linemill.operators.profiling import count_nulls
from linemill.operators.records import Field, Layout, parse_fields, skip_first_lines
from linemill.sinks.catalog import Database
from linemill.sources.files import read_lines
from linemill.sources.tables import read_table
from linemill.storage import absolute_path, glob
from linemill.workspace import new_temp_path


@dataclass(frozen=True)
class FilmSource:
    """A film data source: its target table, raw line table and record layout."""

    table: str
    line_table: str
    layout: Layout

    def lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.line_table)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into typed rows, keeping the lineage columns."""
        return parse_fields(skip_first_lines(lines), self.layout)


def _tsv_layout(**parsers: Callable[[Column], Column] | None) -> Layout:
    fields = (
        Field(name, position, parsers[name]) for position, name in enumerate(parsers)
    )
    return Layout(tuple(fields), separator="\t", null_marker=r"\N")


# Each source's fields, in file order. A field without a parser remains a string.
TITLES = FilmSource(
    "titles",
    "title_lines",
    _tsv_layout(
        tconst=None,
        titletype=None,
        primarytitle=None,
        originaltitle=None,
        isadult=parse_integer,
        startyear=parse_integer,
        endyear=None,
        runtimeminutes=parse_integer,
        genres=None,
    ),
)
CREW = FilmSource(
    "crew", "crew_lines", _tsv_layout(tconst=None, directors=None, writers=None)
)
RATINGS = FilmSource(
    "ratings",
    "rating_lines",
    _tsv_layout(
        tconst=None,
        averagerating=partial(parse_number, data_type="float"),
        numvotes=parse_integer,
    ),
)
SOURCES = (TITLES, CREW, RATINGS)


def create_temp_database(spark: SparkSession) -> Database:
    """Create an empty, uniquely named film database in the shared temp directory."""
    return Database.create(
        spark, f"movies_{uuid4().hex[:12]}", new_temp_path(spark, "movies")
    )


def open_database(
    spark: SparkSession, folder: str, name: str | None = None
) -> Database:
    """Open the film database in ``folder``. The default name is derived from a hash of the path."""
    digest = sha256(absolute_path(spark, folder).encode()).hexdigest()
    return Database.create(spark, name or f"movies_{digest[:12]}", folder)


def append_rows(database: Database, table: str, df: DataFrame) -> DataFrame:
    """Append rows to a table, creating it if needed, and return the full table."""
    database.create_table(table, df.schema)
    database.append(table, df)
    return database.read(table)


def append_lines(database: Database, source: FilmSource, lines: DataFrame) -> DataFrame:
    """Parse a source's lines, append them to its table and return the full table."""
    return append_rows(
        database, source.table, source.parse(lines).select(*source.layout.names)
    )


def _load_source(
    spark: SparkSession, data_dir: str, source: FilmSource, database: Database | None
) -> DataFrame:
    rows = source.parse(source.lines(spark, data_dir)).select(
        "line_id", *source.layout.names
    )
    return append_rows(database or create_temp_database(spark), source.table, rows)


def title_table_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the title lines to the ``titles`` table, in a new database by default."""
    return _load_source(spark, data_dir, TITLES, database)


def crew_table_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the crew lines to the ``crew`` table, in a new database by default."""
    return _load_source(spark, data_dir, CREW, database)


def rating_table_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the rating lines to the ``ratings`` table, in a new database by default."""
    return _load_source(spark, data_dir, RATINGS, database)


def load_database(
    database: Database, lines_by_source: Mapping[FilmSource, DataFrame]
) -> DataFrame:
    """Append each source's lines to its table and return a null-count profile of the columns.

    Also sets the session's current database, so SQL can use unqualified table names.
    """

    def load_and_profile(source: FilmSource) -> DataFrame:
        table_df = append_lines(database, source, lines_by_source[source])
        return count_nulls(table_df).select(
            F.lit(source.table).alias("table_name"), "*"
        )

    profiles = run_concurrently(
        database.spark,
        {source: partial(load_and_profile, source) for source in lines_by_source},
    )
    database.use()
    return reduce(DataFrame.unionByName, profiles.values())


def movie_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three sources into a new database and return one profile row per table column."""
    lines_by_source = {source: source.lines(spark, data_dir) for source in SOURCES}
    return load_database(create_temp_database(spark), lines_by_source)


def load_database_from_files(
    spark: SparkSession,
    titles_dir: str,
    crew_dir: str,
    ratings_dir: str,
    output_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Create a film database in a new or empty directory from three directories of TSV files."""
    if glob(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty. A load starts from nothing.")
    db = open_database(spark, output_dir, database)
    input_dirs = {TITLES: titles_dir, CREW: crew_dir, RATINGS: ratings_dir}
    lines_by_source = {
        source: read_lines(spark, path) for source, path in input_dirs.items()
    }
    return load_database(db, lines_by_source)
