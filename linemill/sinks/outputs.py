"""Writers for batch job outputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from linemill.concurrency import run_concurrently


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    output_df = df.coalesce(1) if df.isLocal() else df
    output_df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_outputs(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to ``<folder>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = {
        name: partial(write_table, df, f"{folder}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, writes)
