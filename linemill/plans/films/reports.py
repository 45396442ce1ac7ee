"""Genre, director and crew collaboration reports on the current catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import floor_to_multiple
from linemill.functions.text import list_items
from linemill.operators.components import connected_components
from linemill.operators.ordering import top_per_group
from linemill.operators.projection import explode_once
from linemill.plans.films.catalogue import RATING_COLUMNS, current_crew, rated_titles


def _title_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("n_titles"),
        F.count("averagerating").alias("n_rated"),
        F.zeroifnull(F.sum("numvotes")).alias("total_votes"),
    ]


def _weighted_rating() -> Column:
    weighted_sum = F.sum(F.col("averagerating").cast("double") * F.col("numvotes"))
    return F.try_divide(weighted_sum, F.sum("numvotes")).alias("weighted_rating")


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title counts, votes and ratings by genre and decade.

    A title is counted once in each of its genres.
    """
    return (
        rated_titles(spark, data_dir, "startyear", "genres")
        .withColumn("genre", F.explode(list_items("genres")))
        .groupBy("genre", floor_to_multiple(F.col("startyear"), 10).alias("decade"))
        .agg(
            *_title_count_aggs(),
            F.avg("averagerating").alias("avg_rating"),
            _weighted_rating(),
        )
    )


def top_titles_per_genre(
    spark: SparkSession, data_dir: str, n: int = 10, min_votes: int = 100
) -> DataFrame:
    """Return the ``n`` top-rated titles per genre, breaking ties by most votes, then lowest key."""
    candidates = (
        rated_titles(spark, data_dir, "primarytitle", "genres")
        .filter(F.col("numvotes") >= min_votes)
        .withColumn("genre", F.explode(list_items("genres")))
    )
    order_by = [F.desc("averagerating"), F.desc("numvotes"), F.asc("tconst")]
    top_titles = top_per_group(candidates, n, ["genre"], order_by)
    return top_titles.select(
        "genre", "position", "tconst", "primarytitle", *RATING_COLUMNS
    )


def director_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's title counts, votes, vote-weighted rating and top-rated title."""
    rating = F.col("averagerating")
    sort_key = F.struct(-rating, -F.col("numvotes").cast("bigint"), "tconst")
    best_tconst = F.min(F.when(rating.isNotNull(), sort_key))["tconst"]
    return (
        rated_titles(spark, data_dir)
        .join(current_crew(spark, data_dir, "directors"), "tconst")
        .withColumn("director", F.explode(list_items("directors")))
        .groupBy("director")
        .agg(*_title_count_aggs(), _weighted_rating(), best_tconst.alias("best_tconst"))
    )


def crew_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of directors and writers linked by shared titles.

    Edges from a title's first person to everyone on it give the same components as all pairs.
    """
    crews = current_crew(spark, data_dir, "directors", "writers").select(
        list_items(F.concat_ws(",", "directors", "writers")).alias("people")
    )
    edges = explode_once(crews.withColumn("a", F.get("people", 0)), "people", "b")
    return connected_components(edges).toDF("person", "group_id", "group_size")
