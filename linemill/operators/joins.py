"""Joins between a large DataFrame and a lookup table that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from linemill.workspace import checkpoint

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 20_000
MAX_SALTS = 50_000
MAX_SALTED_KEYS = 10_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` and return its approximate in-memory size in bytes."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(df[field.name].cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, avoiding skewed tasks.

    The lookup is scanned first to estimate its size, so checkpoint it if it is expensive. Up to
    ``BROADCAST_BYTES`` it is broadcast and ``rows`` is not shuffled; a larger lookup uses
    :func:`salted_join`. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined with how={how!r}.")
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``rows`` to spread it over several tasks.

    A key gets one salt per ``ROWS_PER_SALT`` rows, up to ``MAX_SALTS``, and its lookup rows are
    replicated once per salt. Only the ``MAX_SALTED_KEYS`` most frequent keys are salted, which
    bounds the broadcast size; all others join as usual. The salt is a hash of the whole row, so
    partitioning is deterministic across task retries. Rows should have a unique ID so that
    duplicates can get different salts.
    """
    keys = list(on)
    hot_keys = (
        rows.groupBy(*keys)
        .agg(
            F.least(F.ceil(F.count("*") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            )
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(
        checkpoint(hot_keys.select(F.struct(*keys).alias("_key"), "_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        # Struct equality treats null fields as equal, so a hot null key is salted too.
        return df.withColumn("_key", F.struct(*keys)).join(hot_keys, "_key", "left")

    left = with_salt_count(rows).select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), n_salts).alias("_salt")
    )
    right = with_salt_count(lookup).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")
