"""Replace the words in an array column using a lookup table, preserving their order."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.literals import nested_literal
from linemill.operators.joins import join_lookup
from linemill.operators.projection import explode_once
from linemill.workspace import checkpoint

INLINE_ROWS = 300_000
INLINE_BYTES = 16 * 1024 * 1024


class WordMap:
    """A ``(word, replacement)`` lookup table with one row per word.

    A table within ``INLINE_ROWS`` and ``INLINE_BYTES`` is inlined in the query plan as a
    hash-bucketed literal, so words are replaced without a shuffle. A larger table is first filtered
    to the words present in the input, at the cost of one extra pass. If it is still too large to
    inline, it is joined to the exploded words, which are then reassembled in their original order.

    ``local`` holds the collected rows if the table is within those limits, and is None otherwise.
    """

    def __init__(self, table: DataFrame) -> None:
        table = table.select("word", "replacement").dropna()
        self.local = _collect_if_small(table)
        self._inline = None if self.local is None else _build_hash_buckets(self.local)
        self._table = checkpoint(table) if self._inline is None else None

    def replace(self, df: DataFrame, column: str, key: str) -> DataFrame:
        """Replace the mapped words in the array ``column``. ``key`` must be unique per row."""
        inline_lookup = self._inline
        if inline_lookup is None:
            words = explode_once(
                df.select(F.col(column).alias("words")), "words", "word"
            )
            filtered_table = checkpoint(self._table.join(words.distinct(), "word"))
            local_rows = _collect_if_small(filtered_table)
            if local_rows is None:
                return _replace_by_join(df, column, key, filtered_table)
            inline_lookup = _build_hash_buckets(local_rows)
        buckets, n_buckets = inline_lookup

        def replace_word(word: Column) -> Column:
            return F.coalesce(
                buckets[F.pmod(F.hash(word), F.lit(n_buckets))][word], word
            )

        return df.withColumn(column, F.transform(column, replace_word))


def _replace_by_join(
    df: DataFrame, column: str, key: str, table: DataFrame
) -> DataFrame:
    df = checkpoint(df)
    words = df.select(key, F.posexplode(column).alias("position", "word"))
    indexed_word = F.struct("position", F.coalesce("replacement", "word").alias("word"))
    replaced = (
        join_lookup(words, table, ["word"], "left")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(indexed_word))["word"].alias("_replaced"))
    )
    joined = df.join(replaced, key, "left")
    return joined.withColumn(column, F.coalesce("_replaced", column)).select(
        *df.columns
    )


def _collect_if_small(table: DataFrame) -> pa.Table | None:
    """Collect the table with each word's ``hash``, or return None if it is too large to inline."""
    head = table.withColumn("hash", F.hash("word")).limit(INLINE_ROWS + 1).toArrow()
    return None if head.num_rows > INLINE_ROWS or head.nbytes > INLINE_BYTES else head


def _build_hash_buckets(rows: pa.Table) -> tuple[Column, int]:
    """Return the rows as a literal array of hash buckets, along with the bucket count.

    Spark map lookups are linear scans, so words are hashed into maps of about four entries each.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(rows.num_rows // 4 + 1)]
    for word, replacement, word_hash in zip(*rows.to_pydict().values()):
        buckets[word_hash % len(buckets)][word] = replacement
    return nested_literal(buckets, "array<map<string,string>>"), len(buckets)
