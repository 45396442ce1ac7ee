"""Evaluation metrics as grouped aggregations, so one pass can evaluate any number of models.

Scored rows have a 0/1 ``actual`` and a 0/1 ``prediction`` or a ``probability``. A metric whose
denominator is zero is null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.ordering import with_running_totals
from linemill.sources.inline import create_local_dataframe
from linemill.workspace import checkpoint

# Probabilities are binned into bands for ranking, with this many bands per unit of log odds.
_BANDS_PER_UNIT = 32
_ROWS_PER_BAND = 1_000_000
_BATCHES_PER_CHUNK = 50


class ConfusionCounts(NamedTuple):
    """The four cells of a binary confusion matrix, as column expressions."""

    tn: Column
    fp: Column
    fn: Column
    tp: Column

    @classmethod
    def counted(cls, where: Column | bool = True) -> ConfusionCounts:
        """Build aggregates that count each cell over the scored rows matching ``where``."""
        cell = F.when(F.lit(where), 2 * F.col("actual") + F.col("prediction"))
        return cls(*(F.count_if(cell == index) for index in range(4)))

    def columns(self) -> list[Column]:
        """Return the cells aliased as ``tn``, ``fp``, ``fn`` and ``tp``."""
        return [cell.alias(name) for name, cell in zip(self._fields, self)]

    @property
    def n(self) -> Column:
        return self.tn + self.fp + self.fn + self.tp

    @property
    def n_positive(self) -> Column:
        return self.fn + self.tp

    @property
    def accuracy(self) -> Column:
        return F.try_divide(self.tp + self.tn, self.n)

    @property
    def precision(self) -> Column:
        return F.try_divide(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> Column:
        return F.try_divide(self.tp, self.n_positive)

    @property
    def hard_auc(self) -> Column:
        """The ROC AUC of 0/1 predictions, which equals the mean recall of the two classes."""
        return (self.recall + F.try_divide(self.tn, self.tn + self.fp)) / 2


def with_empty_groups(scored_df: DataFrame, **groups: Sequence[str]) -> DataFrame:
    """Add a placeholder row with a null ``actual`` for each combination of the given values.

    Metrics ignore the placeholders, but groups with no scored rows still appear in reports.
    """
    schema = ", ".join(f"{name} string" for name in groups)
    placeholders = create_local_dataframe(
        scored_df.sparkSession, product(*groups.values()), schema
    )
    return scored_df.unionByName(placeholders.coalesce(1), allowMissingColumns=True)


def confusion_matrix(scored_df: DataFrame, *group_by: str) -> DataFrame:
    """Count rows as ``n`` per group, ``actual`` and ``prediction``. Empty cells are omitted."""
    return scored_df.groupBy(*group_by, "actual", "prediction").agg(
        F.count("*").alias("n")
    )


def r_squared(actual: str, prediction: str, where: Column | bool = True) -> Column:
    """Return the aggregate ``1 - SSE / SST`` over the rows matching ``where``."""
    value = F.when(F.lit(where), F.col(actual))
    error = value - F.col(prediction)
    unexplained_ratio = F.try_divide(F.avg(error * error), F.var_pop(value))
    return F.when(F.min(value) < F.max(value), 1 - unexplained_ratio)


def log_loss(target: str, margin: str, repeats: str | None = None) -> Column:
    """Return the aggregate mean log loss, computed from the log odds to avoid overflow."""
    weight = F.col(repeats) if repeats else F.lit(1)
    error_margin = F.when(F.col(target) == 1, -F.col(margin)).otherwise(F.col(margin))
    loss = F.greatest(error_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(error_margin)))
    return F.sum(weight * loss) / F.sum(weight)


def evaluate_probabilities(scored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_positive``, ``accuracy``, ``hard_auc`` and ``roc_auc`` per group.

    ``roc_auc`` is exact: it is the fraction of positive-negative pairs in which the positive row
    has the higher probability, with ties counting as half.
    """
    positive = F.col("positive")
    negative = F.col("negative")
    ranges = _aggregate_probability_ranges(scored_df, group_by)
    ranked = with_running_totals(
        ranges, group_by, ["probability"], {"negative": negative}
    )
    confusion = _confusion_counts(F.col("probability") > 0.5)
    u_stat = F.sum(positive * F.col("negative_before").cast("double") + F.col("wins"))
    return ranked.groupBy(*group_by).agg(
        confusion.n.alias("n"),
        confusion.n_positive.alias("n_positive"),
        confusion.accuracy.alias("accuracy"),
        confusion.hard_auc.alias("hard_auc"),
        F.try_divide(u_stat, F.sum(positive).cast("double") * F.sum(negative)).alias(
            "roc_auc"
        ),
    )


def _aggregate_probability_ranges(
    scored_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate rows into disjoint probability ranges with class counts and ``wins``.

    ``wins`` is the Mann-Whitney U statistic of the positives within a range. ``probability`` is the
    range's minimum, and no range spans 0.5. Nearly all probabilities are distinct, so rows are
    shuffled as arrays per narrow band and ranked within it. To limit skew, a band with more than
    ``_ROWS_PER_BAND`` rows is exploded again, into one range per distinct probability.
    """
    probability = F.col("probability")
    keys = [*group_by, "_band"]
    log_odds = F.ln(F.try_divide(probability, 1 - probability))
    band = F.coalesce(
        F.ceil(log_odds * _BANDS_PER_UNIT), F.signum(probability - 0.5) * 1e9
    )
    banded = scored_df.select(
        *group_by,
        band.alias("_band"),
        probability.cast("double").alias("probability"),
        F.coalesce(F.col("actual").cast("int"), F.lit(-1)).alias("actual"),
    )

    def pack_by_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            columns = pa.Table.from_batches(chunk).columns
            *key_arrays, probs, labels = (column.combine_chunks() for column in columns)
            codes = np.stack(
                [key.dictionary_encode("encode").indices for key in key_arrays]
            )
            order = np.lexsort(codes)
            starts = np.flatnonzero(np.diff(codes[:, order], prepend=-1).any(axis=0))
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            group_keys = [key.take(order[starts]) for key in key_arrays]
            arrays = [
                pa.ListArray.from_arrays(offsets, v.take(order))
                for v in (probs, labels)
            ]
            yield pa.record_batch(
                group_keys + arrays, [*keys, "probability_list", "actual_list"]
            )

    @F.arrow_udf("positive long, negative long, wins double")
    def rank_band(prob_lists: pa.Array, label_lists: pa.Array) -> pa.Array:
        counts = []
        for probs, labels in zip(prob_lists, label_lists):
            values = probs.values.to_numpy(zero_copy_only=False)
            actuals = labels.values.to_numpy()
            positives, negatives = np.sort(values[actuals == 1]), np.sort(
                values[actuals == 0]
            )
            n_lt, n_le = (
                negatives.searchsorted(positives, s).sum() for s in ("left", "right")
            )
            counts.append((len(positives), len(negatives), (n_lt + n_le) / 2))
        fields = {"positive": pa.int64(), "negative": pa.int64(), "wins": pa.float64()}
        return pa.array(counts, pa.struct(fields))

    lists = {f"{name}_list": F.array(name) for name in ("probability", "actual")}
    schema = banded.withColumns(lists).select(*keys, *lists).schema.toNullable()
    packed = checkpoint(banded.mapInArrow(pack_by_band, schema)).withColumn(
        "_key", F.struct(*keys)
    )
    band_sizes = packed.groupBy("_key").agg(F.sum(F.size("actual_list")).alias("n"))
    skewed_bands = F.broadcast(
        checkpoint(band_sizes.filter(F.col("n") > _ROWS_PER_BAND))
    )
    per_band = (
        packed.join(skewed_bands, "_key", "left_anti")
        .groupBy(*keys)
        .agg(*(F.flatten(F.collect_list(name)).alias(name) for name in lists))
        .withColumns(
            {
                "probability": F.array_min("probability_list"),
                "_counts": rank_band(*lists),
            }
        )
        .select(*group_by, "probability", "_counts.*")
    )
    per_probability = (
        packed.join(skewed_bands, "_key", "left_semi")
        .select(
            *group_by, F.inline(F.arrays_zip(*lists)).alias("probability", "actual")
        )
        .groupBy(*group_by, "probability")
        .agg(*_class_counts())
        .withColumn("wins", F.col("positive") / 2 * F.col("negative"))
    )
    return checkpoint(per_band.unionByName(per_probability))


def threshold_sweep(scored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision and recall per group at ``threshold_pct`` 0 to 100.

    A row is predicted positive if its probability is strictly above the threshold. Rows are first
    counted by how many thresholds they exceed, so only that histogram is replicated per threshold.
    """
    probability = F.col("probability")
    nearest_pct = F.floor(probability * 100 + 0.5)
    n_exceeded = (nearest_pct + (probability > nearest_pct / 100).cast("int")).alias(
        "n_exceeded"
    )
    cells = _confusion_counts(F.col("n_exceeded") > F.col("threshold_pct"))
    return (
        scored_df.groupBy(*group_by, n_exceeded)
        .agg(*_class_counts())
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(*group_by, "threshold_pct")
        .agg(
            *cells.columns(),
            cells.precision.alias("precision"),
            cells.recall.alias("recall"),
        )
        .select(
            *group_by, "threshold_pct", "tp", "fp", "fn", "tn", "precision", "recall"
        )
    )


def _class_counts() -> list[Column]:
    actual = F.col("actual")
    return [
        F.count_if(actual == 1).alias("positive"),
        F.count_if(actual == 0).alias("negative"),
    ]


def _confusion_counts(predicted_positive: Column) -> ConfusionCounts:
    """Build the confusion matrix from rows pre-aggregated with :func:`_class_counts`."""

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return ConfusionCounts(
        tn=sum_if("negative", ~predicted_positive),
        fp=sum_if("negative", predicted_positive),
        fn=sum_if("positive", ~predicted_positive),
        tp=sum_if("positive", predicted_positive),
    )
