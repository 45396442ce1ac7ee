"""Map-side deduplication of rows before a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null ``key`` within each Arrow batch (10,000 rows by default).

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a row delivered
    millions of times would overload one task. This provides that map-side step and is stateless.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(indices)

    return df.mapInArrow(deduplicate, df.schema)
