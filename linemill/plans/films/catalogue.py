"""The current catalogue snapshot. Resent rows are deduplicated by keeping the latest export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.ordering import latest_per_key
from linemill.plans.films.tables import CREW, RATINGS, TITLES
from linemill.sinks.versioned import VersionedTable
from linemill.workspace import new_temp_path

VERSION_COLUMNS = ("exported_at", "line_id")
RATING_COLUMNS = ("averagerating", "numvotes")


def latest_per_title(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and version columns of each title's latest row.

    Rows with a null or empty key are dropped.
    """
    keyed_rows = rows.filter(F.col("tconst") != "").select(
        "tconst", *columns, *VERSION_COLUMNS
    )
    return latest_per_key(keyed_rows, "tconst", VERSION_COLUMNS)


def latest_ratings(rows: DataFrame) -> DataFrame:
    """Return each title's latest rating, ignoring rows with a null rating or vote count."""
    return latest_per_title(rows.dropna(subset=RATING_COLUMNS), *RATING_COLUMNS)


def current_crew(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the given columns of each title's latest crew row."""
    return latest_per_title(CREW.parse(CREW.lines(spark, data_dir)), *columns).drop(
        *VERSION_COLUMNS
    )


def rated_titles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the given columns of each title's latest row, left-joined to its latest rating.

    Deduplication leaves both sides partitioned by ``tconst``, so the join adds no shuffle.
    """
    titles = latest_per_title(TITLES.parse(TITLES.lines(spark, data_dir)), *columns)
    ratings = latest_ratings(RATINGS.parse(RATINGS.lines(spark, data_dir)))
    return titles.drop(*VERSION_COLUMNS).join(
        ratings.drop(*VERSION_COLUMNS), "tconst", "left"
    )


def movie_catalog_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``catalogue`` table: one current row per title, with its crew and rating.

    Any existing catalogue in ``output_dir`` stays readable until the new version replaces it.
    """
    title_columns = (
        "titletype",
        "primarytitle",
        "startyear",
        "runtimeminutes",
        "genres",
    )
    crew_columns = ("directors", "writers")
    catalogue = (
        rated_titles(spark, data_dir, *title_columns)
        .join(current_crew(spark, data_dir, *crew_columns), "tconst", "left")
        .select("tconst", *title_columns, *crew_columns, *RATING_COLUMNS)
    )
    table = VersionedTable(
        spark, f"{output_dir or new_temp_path(spark, 'films')}/catalogue"
    )
    table.replace(catalogue)
    return table.read()
