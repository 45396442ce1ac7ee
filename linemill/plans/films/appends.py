"""Incremental loads that append individual files to the tables of an existing film database."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linemill.concurrency import Result, run_concurrently
from linemill.plans.films.tables import (
    SOURCES,
    FilmSource,
    open_database,
    append_lines,
    create_temp_database,
)
from linemill.sinks.catalog import Database
from linemill.sources.files import read_lines
from linemill.sources.inline import create_local_dataframe
from linemill.sources.tables import LINE_SCHEMA, scan_table
from linemill.storage import glob

_REPORT_SCHEMA = (
    "load_no int, table_name string, file_name string, "
    "n_added bigint, n_rows bigint, n_keys bigint, n_null bigint"
)


def append_film_file(
    spark: SparkSession,
    file: str,
    table: str,
    database_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Append one TSV file to the titles, crew or ratings table of an existing film database.

    Sets the current database and returns the table's row, distinct key and null value counts.
    """
    existing_sources = {
        s.table: s for s in SOURCES if glob(spark, f"{database_dir}/{s.table}")
    }
    if table not in existing_sources:
        raise FileNotFoundError(f"{database_dir} holds no film table {table!r}.")
    db = open_database(spark, database_dir, database)
    empty_lines = create_local_dataframe(spark, [], LINE_SCHEMA)
    for name, source in existing_sources.items():
        db.create_table(
            name, source.parse(empty_lines).select(*source.layout.names).schema
        )
    append_lines(db, existing_sources[table], read_lines(spark, file))
    return _summarize_table(db, existing_sources[table])


def movie_file_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all but each source's most delayed file, then append those files one at a time.

    Reports table counts after each append. Counts are cached and only recomputed when a load
    changes the table's data files.
    """
    database = create_temp_database(spark)
    counts_cache: dict[tuple, Row] = {}

    def get_counts(source: FilmSource) -> Row:
        summary = _summarize_table(database, source)
        cache_key = (source.table, frozenset(summary.inputFiles()))
        if cache_key not in counts_cache:
            counts_cache[cache_key] = summary.first()
        return counts_cache[cache_key]

    def run_initial_load(source: FilmSource) -> tuple[str | None, DataFrame]:
        delay = F.struct(F.col("landed_at") - F.col("exported_at"), "file_name")
        raw_lines = scan_table(spark, data_dir, source.line_table)
        file_name = raw_lines.agg(F.max_by("file_name", delay)).first()[0]
        lines = source.lines(spark, data_dir)
        is_late = F.col("file_name").eqNullSafe(file_name)
        append_lines(database, source, lines.filter(~is_late))
        return file_name, lines.filter(is_late)

    def for_each_source(
        action: Callable[[FilmSource], Result],
    ) -> dict[FilmSource, Result]:
        return run_concurrently(
            spark, {source: partial(action, source) for source in SOURCES}
        )

    late_files = for_each_source(run_initial_load)
    report, after = [], for_each_source(get_counts)
    for load_no, (late_source, (file_name, lines)) in enumerate(
        late_files.items(), start=1
    ):
        append_lines(database, late_source, lines)
        before, after = after, for_each_source(get_counts)
        report += [
            (
                load_no,
                source.table,
                file_name,
                counts.n_rows - before[source].n_rows,
                *counts,
            )
            for source, counts in after.items()
        ]
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)


def _summarize_table(database: Database, source: FilmSource) -> DataFrame:
    null_count_sql = " + ".join(
        f"count_if({name} IS NULL)" for name in source.layout.names
    )
    return database.sql(
        f"SELECT count(*) AS n_rows, count(DISTINCT tconst) AS n_keys, {null_count_sql} AS n_null "
        f"FROM {source.table}"
    )
