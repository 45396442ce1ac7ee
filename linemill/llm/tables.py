"""Schemas and reader for the training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns listed in ``SCHEMAS`` for a table, without casting their stored types."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)
