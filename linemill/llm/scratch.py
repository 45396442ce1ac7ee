"""Checkpoint intermediate results to shared storage to limit recomputation after executor loss."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from linemill.session import default_settings
from linemill.storage import get_fs_and_path
from linemill.workspace import new_temp_path

# A row can hold an entire document, so keep row groups small and check their size frequently.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "1000",
}
# Shuffle files are no longer needed once the result has been materialised.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store_at(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as a new compressed Parquet table at ``path`` and read it back."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDirectory:
    """Context manager for a job run's temporary directory, which is deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._purpose = purpose
        self._folder = new_temp_path(spark, f"{purpose}-steps")

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        fs, path = get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise an intermediate result that is only valid inside the ``with`` block."""
        return store_at(df, f"{self._folder}/{uuid4().hex}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise a result outside the scratch directory so it outlives the ``with`` block."""
        return store_at(df, new_temp_path(self._spark, self._purpose))
