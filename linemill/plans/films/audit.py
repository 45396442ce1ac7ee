"""Pre-load data quality checks for film files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.fields import split_fields
from linemill.plans.films.tables import SOURCES, TITLES, FilmSource


def _extract_audit_columns(lines: DataFrame, source: FilmSource) -> DataFrame:
    layout = source.layout
    is_data_row = F.col("line_no") != 1
    key = F.substring_index("line", layout.separator, 1)
    is_ragged = F.size(split_fields("line", layout.separator)) != len(layout.fields)
    return lines.select(
        F.lit(source.line_table).alias("source"),
        "file_name",
        F.when(is_data_row & ~key.isin("", layout.null_marker), key).alias("key"),
        (~is_data_row & (F.lower("line") == layout.separator.join(layout.names))).alias(
            "is_header"
        ),
        is_data_row.alias("is_row"),
        (is_data_row & is_ragged).alias("is_ragged"),
    )


def movie_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each input file for a mismatched header, ragged rows and orphan keys.

    Returns one row per file; a mismatched header can indicate a file sent to the wrong source.
    Lines are pre-aggregated by file and key, then a window over the key finds those with no
    matching title, so each source is scanned once and duplicate keys cause no fan-out.
    """
    audit_rows = reduce(
        DataFrame.unionByName,
        (
            _extract_audit_columns(source.lines(spark, data_dir), source)
            for source in SOURCES
        ),
    )
    key_stats = audit_rows.groupBy("source", "file_name", "key").agg(
        F.bool_or("is_header").alias("header_ok"),
        F.count_if("is_row").alias("rows"),
        F.count_if("is_ragged").alias("ragged"),
    )
    is_null_key = F.isnull("key")
    # Every file has null-key lines, so salt them with the file name to avoid partition skew.
    key_window = Window.partitionBy("key", F.when(is_null_key, F.col("file_name")))
    has_title = F.bool_or(F.col("source") == TITLES.line_table).over(key_window)
    row_count = F.col("rows")
    return (
        key_stats.withColumn("is_orphan", ~is_null_key & ~has_title)
        .groupBy("source", "file_name")
        .agg(
            F.bool_or("header_ok").alias("header_ok"),
            F.sum(row_count).alias("n_rows"),
            F.sum("ragged").alias("n_ragged"),
            F.sum(F.when(is_null_key, row_count).otherwise(0)).alias("n_no_key"),
            F.count("key").alias("n_keys"),
            F.sum(F.when(F.col("is_orphan"), row_count).otherwise(0)).alias(
                "n_orphans"
            ),
        )
    )
