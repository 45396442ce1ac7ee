"""Input tables, each stored as one Parquet file or directory under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, "
    "exported_at timestamp_ntz, landed_at timestamp_ntz, line string"
)

# Explicit schemas avoid a schema inference job per read and allow streaming reads.
SCHEMAS = {
    "ad_lines": LINE_SCHEMA,
    "car_lines": LINE_SCHEMA,
    "comment_lines": f"{LINE_SCHEMA}, page_id bigint",
    "crew_lines": LINE_SCHEMA,
    "employee_lines": LINE_SCHEMA,
    "fuel_lines": LINE_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "title_lines": LINE_SCHEMA,
    "comment_feed": (
        "comment_id bigint, page_id bigint, "
        "posted_at timestamp_ntz, received_at timestamp_ntz, text string"
    ),
    "depts": "id string, name string",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "noun_forms": "word string, base string",
    "stop_words": "word string",
}

READ_TASKS_SETTING = "spark.linemill.readTasks"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under a data directory."""
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for parsing, repartitioning it if ``spark.linemill.readTasks`` is set.

    Parquet files can only be split at row group boundaries. For tables stored as a single small
    file, the setting distributes the rows across that many tasks, at the cost of a shuffle.
    """
    df = scan_table(spark, data_dir, name)
    n_tasks = spark.conf.get(READ_TASKS_SETTING, None)
    return df.repartition(int(n_tasks), "_metadata.row_index") if n_tasks else df
