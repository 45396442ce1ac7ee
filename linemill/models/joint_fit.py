"""Joint training of logistic models on the same examples, with one shared Spark job per step.

MLlib copies the examples for each model and then scans that copy over a hundred times, because a
few very long texts create regions of high curvature in the loss. Here the examples are cached once,
and every pass aggregates the loss and gradient of all models over all examples. Each step accounts
for the curvature of the largest-norm examples, so the same minimum is reached in far fewer passes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import partial
from heapq import nlargest
from io import BytesIO
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.vectors import active_indices, active_values
from linemill.models.features import FeatureSet
from linemill.workspace import checkpoint

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 8 << 20
_MAX_PARTIALS_PER_TASK = 256
_SUFFICIENT_DECREASE = 1e-4
_MAX_LINE_SEARCH_STEPS = 20
_CONVERGENCE_PATIENCE = 2
# An example is an outlier if its squared norm exceeds this multiple of the median.
_OUTLIER_RATIO = 100
# Caps on the outlier values collected and on the rank of the Woodbury update. Examples beyond
# these caps still contribute to every sum; convergence just takes more passes.
_MAX_OUTLIER_VALUES = 8_000_000
_MAX_SUBPROBLEM_ITERATIONS = 1000


class OptimizationResult(NamedTuple):
    """The final parameters, iteration count and mean loss of one model."""

    intercept: float
    coefficients: tuple[float, ...]
    n_iterations: int
    loss: float


class _SparseBlock(NamedTuple):
    """A sparse matrix of examples, indexed by both row and column to avoid sorting on each pass.

    Entries are dictionary-encoded: each distinct ``(position, value)`` pair is stored once, in
    ascending order. Weighted term counts have few distinct pairs, so an entry usually takes two
    bytes in each index. ``codes`` holds the pair codes grouped by example, with examples sorted by
    ``lengths``. ``owners`` holds the row indices grouped by pair, and ``counts`` holds the number
    of rows per pair.
    """

    positions: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    targets: np.ndarray

    @classmethod
    def of_entries(
        cls,
        rows: np.ndarray,
        positions: np.ndarray,
        values: np.ndarray,
        targets: np.ndarray,
    ) -> _SparseBlock:
        """Build a block from ``(row, position, value)`` entries and one target row per example."""
        lengths = np.bincount(rows, minlength=len(targets))
        length_order = np.argsort(lengths, kind="stable")
        rows = _downcast(np.argsort(length_order)).take(rows)
        unique_values, value_codes = _unique_with_inverse(values)
        pairs, codes = _unique_with_inverse(
            positions * len(unique_values) + value_codes
        )
        return cls(
            _downcast(pairs // len(unique_values)),
            unique_values[pairs % len(unique_values)],
            _downcast(lengths[length_order]),
            codes.take(np.argsort(rows, kind="stable")),
            _downcast(np.bincount(codes)),
            rows.take(np.argsort(codes, kind="stable")),
            targets[length_order],
        )

    def to_bytes(self) -> bytes:
        buffer = BytesIO()
        for array in self:
            np.save(buffer, array)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> _SparseBlock:
        buffer = BytesIO(data)
        return cls(*(np.load(buffer) for _ in cls._fields))

    def example_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, which has one row per distinct pair, over the entries of each example."""
        offsets = _counts_to_offsets(self.lengths)
        sums = np.empty((len(self.lengths), terms.shape[1]))
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(self.lengths)) + 1), len(sums)]
        ):
            length = int(self.lengths[start])
            codes = self.codes[offsets[start] : offsets[end]].reshape(
                end - start, length
            )
            sums[start:end] = np.ones(length) @ terms.take(codes, axis=0)
        return sums


def fit_jointly(
    examples: DataFrame,
    models: Sequence[tuple[str, FeatureSet, float]],
    tolerance: float,
    max_iterations: int,
    n_tasks: int,
) -> list[OptimizationResult]:
    """Minimise the mean log loss of each model, given as ``(target, features, positive rate)``.

    The models remain independent. Their features must share a vector column, and each target must
    contain both classes. Every pass over the examples runs ``n_tasks`` tasks.
    """
    if not models:
        return []
    all_features = FeatureSet.union([features for _, features, _ in models])
    targets = list(dict.fromkeys(target for target, _, _ in models))
    param_indices = [
        [
            *range(all_features.width),
            *map(all_features.position_of, features.columns),
            len(all_features),
        ]
        for _, features, _ in models
    ]
    serialized_blocks = _build_block_rdd(
        examples, all_features, targets, n_tasks
    ).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = serialized_blocks.map(_SparseBlock.from_bytes)
    try:
        outlier_features, outlier_labels = _collect_outliers(
            blocks, len(all_features), len(targets)
        )
        optimizers = [
            _minimise(
                _Outliers(
                    outlier_features,
                    np.array(indices),
                    1 - 2 * outlier_labels[:, targets.index(target)],
                ),
                positive_rate,
                tolerance,
                max_iterations,
            )
            for (target, _, positive_rate), indices in zip(models, param_indices)
        ]
        active_params = dict(enumerate(map(next, optimizers)))
        results = {}
        while active_params:
            weights = np.zeros((len(all_features) + 1, len(active_params)))
            for column, (model_idx, params) in enumerate(active_params.items()):
                weights[param_indices[model_idx], column] = params
            target_indices = [
                targets.index(models[model_idx][0]) for model_idx in active_params
            ]
            block_stats = blocks.map(
                partial(_compute_loss_statistics, weights, target_indices)
            )
            stats = block_stats.treeReduce(np.add, _aggregation_depth(blocks))
            for column, model_idx in enumerate(list(active_params)):
                loss, n_examples, _ = stats[-1, :, column]
                derivatives = stats[param_indices[model_idx], :, column].T
                try:
                    active_params[model_idx] = optimizers[model_idx].send(
                        (n_examples, loss, *derivatives)
                    )
                except StopIteration as stop:
                    results[model_idx] = stop.value
                    del active_params[model_idx]
    finally:
        serialized_blocks.unpersist()
    return [results[model_idx] for model_idx in range(len(models))]


def _build_block_rdd(
    examples: DataFrame, features: FeatureSet, targets: Sequence[str], n_tasks: int
) -> RDD:
    """Return an RDD of serialised blocks, packed per input partition and then repartitioned.

    The blocks are checkpointed before the shuffle, so a retried task redistributes the same blocks.
    """
    vector = features.vector
    input_df = examples.select(
        (active_indices(vector) if vector else F.array())
        .cast("array<int>")
        .alias("positions"),
        (active_values(vector) if vector else F.array())
        .cast("array<double>")
        .alias("values"),
        F.array(*features.columns).cast("array<double>").alias("columns"),
        F.array(*targets).cast("array<tinyint>").alias("targets"),
    )
    blocks_df = checkpoint(
        input_df.mapInArrow(partial(_pack_blocks, features.width), "block binary")
    )
    return blocks_df.repartition(n_tasks).rdd.map(itemgetter(0))


def _pack_blocks(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one serialised :class:`_SparseBlock` row per roughly ``_BLOCK_BYTES`` of examples."""
    batches = iter(batches)
    for batch in batches:
        buffered = [batch]
        while sum(b.nbytes for b in buffered) < _BLOCK_BYTES and (
            next_batch := next(batches, None)
        ):
            buffered.append(next_batch)
        list_arrays = [
            column.combine_chunks()
            for column in pa.Table.from_batches(buffered).columns
        ]
        positions, values, dense, targets = (
            array.flatten().to_numpy() for array in list_arrays
        )
        n_rows = len(list_arrays[0])
        dense = dense.reshape(n_rows, -1)
        row_indices, col_indices = np.nonzero(dense)
        block = _SparseBlock.of_entries(
            np.append(
                np.repeat(np.arange(n_rows), list_arrays[0].value_lengths()),
                row_indices,
            ),
            np.append(positions, width + col_indices),
            np.append(values, dense[row_indices, col_indices]),
            targets.reshape(n_rows, -1),
        )
        if not np.isfinite(block.values).all():
            raise ValueError("The features must be finite numbers.")
        yield pa.record_batch({"block": [block.to_bytes()]})


def _unique_with_inverse(array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices, without sorting the full array."""
    encoded = pa.array(array).dictionary_encode()
    unique_values, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_values, _downcast(inverse).take(encoded.indices.to_numpy())


def _downcast(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def _compute_loss_statistics(
    weights: np.ndarray, wanted: list[int], block: _SparseBlock
) -> np.ndarray:
    """Return the gradient and curvature-weighted first and second moments per feature and model.

    ``wanted`` holds each model's target index. In the result, the intercept follows the features,
    and the last entry holds the loss and the number of examples.
    """
    n_features = len(weights) - 1
    n_models = len(wanted)
    margins = (
        block.example_sums(weights[block.positions] * block.values[:, None])
        + weights[-1]
    )
    losses, errors, curvatures = _log_loss(
        margins, 1 - 2 * block.targets.take(wanted, axis=1)
    )
    derivatives = np.hstack([errors, curvatures])

    powers = np.stack([block.values, block.values * block.values])
    pair_offsets = np.searchsorted(block.positions, np.arange(n_features + 1))
    offsets = _counts_to_offsets(block.counts)[pair_offsets].tolist()
    totals = np.zeros((n_features + 2, 2, 2 * n_models))
    for feature, (start, end) in enumerate(pairwise(pair_offsets.tolist())):
        row_derivatives = derivatives.take(
            block.owners[offsets[feature] : offsets[feature + 1]], axis=0
        )
        totals[feature] = (
            powers[:, start:end].repeat(block.counts[start:end], axis=1)
            @ row_derivatives
        )
    totals[-2] = derivatives.sum(axis=0)
    totals[-1, 0, :n_models] = losses.sum(axis=0)
    totals[-1, 0, n_models:] = len(margins)
    return totals.reshape(-1, 4, n_models)[:, [0, 1, 3]]


def _log_loss(margins: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each example's log loss and its first two derivatives. Class 1 has sign -1."""
    signed_margins = margins * signs
    odds = np.exp(-np.minimum(np.abs(signed_margins), 200))
    max_prob = 1 / (1 + odds)
    errors = np.where(signed_margins > 0, 1, odds) * max_prob * signs
    return (
        np.maximum(signed_margins, 0) + np.log1p(odds),
        errors,
        odds * max_prob * max_prob,
    )


def _collect_outliers(
    blocks: RDD, n_features: int, n_targets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features (plus a 1 for the intercept) and targets of the largest-norm examples."""

    def find_outliers(block: _SparseBlock) -> Iterator[tuple]:
        offsets = _counts_to_offsets(block.lengths)
        squared_norms = 1 + block.example_sums(np.square(block.values)[:, None])[:, 0]
        for row in np.flatnonzero(
            squared_norms > _OUTLIER_RATIO * np.median(squared_norms)
        ):
            codes = block.codes[offsets[row] : offsets[row + 1]]
            yield squared_norms[row], block.positions[codes], block.values[
                codes
            ], block.targets[row].copy()

    top_by_norm = partial(
        nlargest, _MAX_OUTLIER_VALUES // (n_features + 1), key=itemgetter(0)
    )
    outliers = blocks.map(lambda block: top_by_norm(find_outliers(block))).treeReduce(
        lambda left, right: top_by_norm(left + right), _aggregation_depth(blocks)
    )
    features = np.zeros((len(outliers), n_features + 1))
    labels = np.zeros((len(outliers), n_targets))
    for row, (_, positions, values, targets) in enumerate(outliers):
        features[row, positions], features[row, -1], labels[row] = values, 1, targets
    return features, labels


def _aggregation_depth(blocks: RDD) -> int:
    return 1 if blocks.getNumPartitions() <= _MAX_PARTIALS_PER_TASK else 2


class _Outliers(NamedTuple):
    """One model's view of the outlier examples. ``slots`` holds the feature indices it uses."""

    features: np.ndarray
    slots: np.ndarray
    signs: np.ndarray

    def margins(self, params: np.ndarray) -> np.ndarray:
        return self.features @ np.bincount(self.slots, params)

    def total(self, weights: np.ndarray) -> np.ndarray:
        return (weights @ self.features)[self.slots]

    def slopes(self, params: np.ndarray) -> np.ndarray:
        """Return the outliers' contribution to the three sums of :func:`_compute_loss_statistics`."""
        _, errors, curvatures = _log_loss(self.margins(params), self.signs)
        second_moments = np.einsum(
            "i,ij,ij->j", curvatures, self.features, self.features
        )
        return np.stack(
            [self.total(errors), self.total(curvatures), second_moments[self.slots]]
        )


def _minimise(
    outliers: _Outliers, share: float, tolerance: float, max_iterations: int
) -> Generator[np.ndarray, tuple, OptimizationResult]:
    """Run BFGS, starting from the intercept-only model for the positive rate ``share``.

    Yields parameter vectors to evaluate and receives their :func:`_compute_loss_statistics` sums.
    """
    params = np.append(np.zeros(len(outliers.slots) - 1), np.log(share / (1 - share)))
    n_examples, loss, *derivatives = yield params
    # Constant features keep a zero coefficient; all others get a positive curvature floor.
    _, first_moments, second_moments = derivatives
    hessian_diag = (second_moments - first_moments * first_moments / first_moments[-1])[
        :-1
    ]
    min_curvature = np.where(
        hessian_diag > 1e-12 * second_moments[:-1], 1e-9 * hessian_diag, np.inf
    )
    inlier_stats = derivatives - outliers.slopes(params)
    history = []
    losses = [loss]
    abs_tolerance = tolerance * loss
    while len(losses) <= max_iterations:
        inverse_hessian = partial(
            _apply_inverse_hessian, history, *inlier_stats[1:], min_curvature
        )
        step, decrease = _solve_step_subproblem(
            outliers, params, inlier_stats[0], inverse_hessian, abs_tolerance / 100
        )
        if decrease <= abs_tolerance / 100:
            break
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            _, loss, *derivatives = yield params + step
            if loss <= losses[-1] - _SUFFICIENT_DECREASE * decrease:
                break
            shrink_factor = np.clip(
                decrease / (2 * (loss - losses[-1] + decrease)), 0.1, 0.5
            )
            step = shrink_factor * step
            decrease = shrink_factor * decrease
        else:
            break
        params = params + step
        prev_gradient = inlier_stats[0]
        inlier_stats = derivatives - outliers.slopes(params)
        if step @ (inlier_stats[0] - prev_gradient) > 0:
            history.append((step, inlier_stats[0] - prev_gradient))
        losses.append(loss)
        if (
            len(losses) > _CONVERGENCE_PATIENCE
            and losses[-1 - _CONVERGENCE_PATIENCE] - loss <= abs_tolerance
        ):
            break
    *coefficients, intercept = params.tolist()
    return OptimizationResult(
        intercept, tuple(coefficients), len(losses) - 1, float(losses[-1] / n_examples)
    )


def _solve_step_subproblem(
    outliers: _Outliers,
    params: np.ndarray,
    gradient: np.ndarray,
    inverse_hessian: Callable[[np.ndarray], np.ndarray],
    enough: float,
) -> tuple[np.ndarray, float]:
    """Return the step that minimises a surrogate loss, and the predicted decrease in loss.

    The surrogate is the exact loss of the outliers plus a quadratic approximation for the other
    examples, defined by ``gradient`` and ``inverse_hessian``. ``hessian_step`` is the product of
    its Hessian and the step. Newton's method adds the highest-curvature outliers to that Hessian
    using the Woodbury identity. ``enough`` is the absolute convergence tolerance.
    """
    step, hessian_step, margins = (
        np.zeros_like(params),
        np.zeros_like(params),
        outliers.margins(params),
    )

    def surrogate_loss(
        step: np.ndarray, hessian_step: np.ndarray, margins: np.ndarray
    ) -> float:
        return (
            step @ (gradient + hessian_step / 2)
            + _log_loss(margins, outliers.signs)[0].sum()
        )

    initial_loss = best_loss = surrogate_loss(step, hessian_step, margins)
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        _, errors, curvatures = _log_loss(margins, outliers.signs)
        top_rows = np.argsort(-curvatures)[
            : min(np.sum(curvatures > 1e-5), _MAX_SUBPROBLEM_ITERATIONS)
        ]
        low_rank = outliers.features[top_rows][:, outliers.slots] * np.sqrt(
            curvatures[top_rows, None]
        )
        total_gradient = gradient + hessian_step + outliers.total(errors)
        scaled = inverse_hessian(low_rank)
        capacitance = np.eye(len(low_rank)) + scaled @ low_rank.T
        hessian_direction = (
            np.linalg.solve(capacitance, scaled @ total_gradient) @ low_rank
            - total_gradient
        )
        direction = inverse_hessian(hessian_direction)
        margin_delta = outliers.margins(direction)
        step_sizes = 0.7 ** np.arange(2 * _MAX_LINE_SEARCH_STEPS)
        trials = (
            (
                step + s * direction,
                hessian_step + s * hessian_direction,
                margins + s * margin_delta,
            )
            for s in step_sizes
        )
        accepted = next(
            (trial for trial in trials if surrogate_loss(*trial) < best_loss), None
        )
        if accepted is None:
            break
        (step, hessian_step, margins), best_loss = accepted, surrogate_loss(*accepted)
        if -total_gradient @ direction <= max(enough, (initial_loss - best_loss) / 100):
            break
    return step, initial_loss - best_loss


def _apply_inverse_hessian(
    history: list,
    first: np.ndarray,
    second: np.ndarray,
    least: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Multiply ``vectors`` by the BFGS inverse Hessian approximation built from ``history``.

    The initial Hessian treats the centred features as uncorrelated. ``first`` and ``second`` are
    their curvature-weighted moments, and ``least`` is a lower bound on the diagonal.
    """
    means = first[:-1] / first[-1]
    hessian_diag = np.maximum(second[:-1] - means * first[:-1], least)

    def precondition(rows: np.ndarray) -> np.ndarray:
        coef_part = (rows[..., :-1] - means * rows[..., -1:]) / hessian_diag
        return np.concatenate(
            [coef_part, rows[..., -1:] / first[-1] - coef_part @ means[:, None]],
            axis=-1,
        )

    if not history:
        return precondition(vectors)
    # Compact representation of the BFGS updates (Byrd, Nocedal and Schnabel, 1994).
    steps, gradient_diffs = map(np.array, zip(*history))
    products = np.triu(steps @ gradient_diffs.T)
    solved = np.linalg.solve(products, steps)
    alphas = vectors @ solved.T
    result = precondition(vectors - alphas @ gradient_diffs)
    result *= products[-1, -1] / (gradient_diffs[-1] @ precondition(gradient_diffs[-1]))
    return result + (alphas * np.diag(products) - result @ gradient_diffs.T) @ solved
