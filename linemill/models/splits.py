"""Deterministic, hash-based train/test splits and fold assignment.

``randomSplit`` depends on the partitioning of its input, even with a seed. Here a row's split is
derived from a hash of its key, so it is stable across runs, retries and jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"

_N_SPLIT_BUCKETS = 1_000_000


def assign_fold(key: Column | str, n_folds: int, seed: int = 1) -> Column:
    """Assign a uniformly distributed fold from 0 to ``n_folds - 1``."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_folds)).cast("int")


def train_test_split(key: Column | str, test_fraction: float, seed: int = 0) -> Column:
    """Assign ``test`` with probability ``test_fraction``, otherwise ``train``."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    return F.when(
        assign_fold(key, _N_SPLIT_BUCKETS, seed) < test_fraction * _N_SPLIT_BUCKETS,
        TEST,
    ).otherwise(TRAIN)


def is_train() -> Column:
    """Return whether the ``split`` column assigns a row to the training set."""
    return F.col("split") == TRAIN


def is_test() -> Column:
    """Return whether the ``split`` column assigns a row to the test set."""
    return F.col("split") == TEST
