"""Linear least squares from sufficient statistics.

A single pass aggregates each group to its count, means and centred cross products. Spark computes
partial aggregates per task and merges them, so one huge group is no slower than many small ones,
and the same aggregation works on a stream. Models are solved with column expressions, one per row,
so any number of groups can be fitted at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linemill.operators.joins import join_lookup
from linemill.workspace import checkpoint

# A feature is collinear if the other features explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-10
# A column is treated as constant if its variance is below this fraction of its squared mean.
_ZERO_VARIANCE_TOLERANCE = 1e-24


def _cross_product_name(i: int, j: int) -> str:
    """Return the column name for the centred cross product of variables ``i`` and ``j``."""
    return f"product_{min(i, j)}_{max(i, j)}"


def _rounding_error_bound(i: int) -> str:
    """Return a SQL expression that bounds the rounding error in a variable's sum of squares."""
    return f"{_ZERO_VARIANCE_TOLERANCE} * n_records * mean_{i} * mean_{i}"


def _passthrough_columns(summaries: DataFrame) -> list[str]:
    """Return the quoted names of the columns that are not sufficient statistics."""
    statistic_pattern = re.compile(r"n_records|mean_\d+|product_\d+_\d+")
    return [
        f"`{name}`"
        for name in summaries.columns
        if not statistic_pattern.fullmatch(name)
    ]


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression of ``target`` on ``features``, with an intercept and no regularisation.

    These columns must not contain nulls. Variables are indexed with the features first and the
    target last.
    """

    target: str
    features: tuple[str, ...]

    @property
    def parameters(self) -> list[str]:
        """The column names of the fitted intercept and coefficients."""
        return ["intercept", *(f"coef_{feature}" for feature in self.features)]

    @property
    def _y(self) -> int:
        return len(self.features)

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self._y + 1), 2))

    def summarize(self, df: DataFrame, *group_by: Column | str) -> DataFrame:
        """Compute the sufficient statistics of each group, including ``n_records``."""
        variables = [*self.features, self.target]
        n = F.count("*")
        return df.groupBy(*group_by).agg(
            n.alias("n_records"),
            *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)),
            *(
                (F.covar_pop(variables[i], variables[j]) * n).alias(
                    _cross_product_name(i, j)
                )
                for i, j in self._pairs
            ),
        )

    def accumulate(self, summaries: DataFrame, period: str) -> DataFrame:
        """Compute cumulative statistics up to and including each period.

        The input has one row per year or day, so an unpartitioned window is sufficient. Means are
        shifted by those of the first period to avoid catastrophic cancellation with large offsets.
        """
        window = f"OVER (ORDER BY `{period}` ROWS UNBOUNDED PRECEDING)"
        variables = range(self._y + 1)
        shifted_df = summaries.selectExpr(
            "*",
            *(f"mean_{i} - first(mean_{i}) {window} AS shift_{i}" for i in variables),
        )
        n = f"sum(n_records) {window}"
        moments = [f"sum(n_records * shift_{i}) {window}" for i in variables]
        return shifted_df.selectExpr(
            *_passthrough_columns(summaries),
            f"{n} AS n_records",
            *(
                f"first(mean_{i}) {window} + {moments[i]} / {n} AS mean_{i}"
                for i in variables
            ),
            *(
                f"sum({_cross_product_name(i, j)} + n_records * shift_{i} * shift_{j}) {window}"
                f" - {moments[i]} * {moments[j]} / {n} AS {_cross_product_name(i, j)}"
                for i, j in self._pairs
            ),
        )

    def solve(self, summaries: DataFrame, min_records: int = 0) -> DataFrame:
        """Replace each row's statistics with the fitted :attr:`parameters`, ``r2`` and ``rmse``.

        All are null if the solution is not unique or there are fewer than ``min_records``
        records; ``r2`` is also null for a constant target.
        """
        return self._solve(
            summaries, enough=f"n_records >= {max(min_records, self._y + 1)}"
        )

    def _solve(self, summaries: DataFrame, enough: str) -> DataFrame:
        y, features = self._y, range(self._y)
        sweep_df = summaries.selectExpr(
            "*",
            f"{self._total_squares()} AS sst",
            *(
                f"IF({enough}, {_COLLINEARITY_TOLERANCE} * {_cross_product_name(i, i)} + {_rounding_error_bound(i)}, NULL) AS floor_{i}"
                for i in features
            ),
        )
        for pivot in features:
            sweep_df = sweep_df.withColumns(self._sweep(pivot))

        mean_effect = " + ".join(
            f"{_cross_product_name(i, y)} * mean_{i}" for i in features
        )
        sse = f"abs({_cross_product_name(y, y)})"
        return sweep_df.selectExpr(
            *_passthrough_columns(summaries),
            "n_records",
            f"mean_{y} - ({mean_effect}) AS intercept",
            *(
                f"{_cross_product_name(i, y)} AS `{name}`"
                for i, name in enumerate(self.parameters[1:])
            ),
            f"1 - {sse} / sst AS r2",
            f"sqrt(try_divide({sse}, n_records)) AS rmse",
        )

    def fit(
        self, df: DataFrame, *group_by: Column | str, min_records: int = 0
    ) -> DataFrame:
        """Fit one model per group, or a single model if no grouping columns are given."""
        return self.solve(self.summarize(df, *group_by), min_records)

    def fit_subsets(self, df: DataFrame) -> DataFrame:
        """Fit one model per non-empty feature subset, listed in the ``features`` output column.

        The input is scanned once. A feature is excluded from a model by zeroing its cross products
        with all other variables, which makes its coefficient 0.
        """
        y, features = self._y, range(self._y)

        def mask_cross_product(i: int, j: int) -> Column:
            required_bits = (1 << i | 1 << j) & ~(1 << y)
            return F.expr(
                f"IF(subset & {required_bits} = {required_bits}, {_cross_product_name(i, j)}, {int(i == j)})"
            )

        in_subset = [F.expr(f"subset & {1 << i} > 0") for i in features]
        subsets_df = self.summarize(df).selectExpr(
            "*", f"explode(sequence(1, {2**y - 1})) AS subset"
        )
        feature_names = F.array(
            *(F.when(in_subset[i], self.features[i]) for i in features)
        )
        masked_df = subsets_df.withColumns(
            {
                "features": F.array_compact(feature_names),
                **{
                    f"mean_{i}": F.when(in_subset[i], F.col(f"mean_{i}")).otherwise(0)
                    for i in features
                },
                **{
                    _cross_product_name(i, j): mask_cross_product(i, j)
                    for i, j in self._pairs
                },
            }
        )
        return self._solve(
            masked_df.drop("subset"), enough="n_records > size(features)"
        )

    def predict(self, model: Row) -> Column:
        """Return the prediction column for a model row; null if the model could not be fitted."""
        intercept, *slopes = (
            F.lit(model[name]).cast("double") for name in self.parameters
        )
        return sum(
            (slope * F.col(name) for slope, name in zip(slopes, self.features)),
            intercept,
        )

    def evaluate(self, summaries: DataFrame) -> DataFrame:
        """Add ``mean_prediction``, ``rmse`` and ``r2`` without rescanning the records.

        Each input row holds the statistics of a test set and the parameters of the model to test.
        """
        y = self._y
        slopes = [f"`{name}`" for name in self.parameters[1:]]
        terms = (f"{slope} * mean_{i}" for i, slope in enumerate(slopes))
        mean_prediction = " + ".join(["intercept", *terms])
        weights = [*slopes, "-1"]
        centred_sse = " + ".join(
            f"{1 if i == j else 2} * {weights[i]} * {weights[j]} * {_cross_product_name(i, j)}"
            for i, j in self._pairs
        )
        sse = (
            f"(abs({centred_sse}) + n_records * pow(mean_{y} - ({mean_prediction}), 2))"
        )
        return summaries.selectExpr(
            "*",
            f"{mean_prediction} AS mean_prediction",
            f"sqrt(try_divide({sse}, n_records)) AS rmse",
            f"1 - {sse} / {self._total_squares()} AS r2",
        )

    def with_group_offsets(self, df: DataFrame, group: str) -> DataFrame:
        """Add the ``prediction`` of a fixed-effects model: shared slopes, one intercept per group.

        Centring within groups eliminates the intercepts, so the problem size does not grow with
        the number of groups. If the slopes are not unique, all solutions give the same predictions.
        """
        group_stats_df = checkpoint(self.summarize(df, group))
        slopes = self._pooled_slopes(group_stats_df)
        mean_effect = sum(slope * F.col(f"mean_{i}") for i, slope in enumerate(slopes))
        offsets_df = group_stats_df.select(
            group, (F.col(f"mean_{self._y}") - mean_effect).alias("_offset")
        )
        linear_term = sum(
            slope * F.col(name) for slope, name in zip(slopes, self.features)
        )
        joined_df = join_lookup(df, offsets_df, [group])
        return joined_df.select(
            *df.columns, (F.col("_offset") + linear_term).alias("prediction")
        )

    def _pooled_slopes(self, group_stats_df: DataFrame) -> list[float]:
        y, features = self._y, range(self._y)
        pooled = group_stats_df.selectExpr(
            *(
                f"zeroifnull(sum({_cross_product_name(i, j)})) AS {_cross_product_name(i, j)}"
                for i, j in self._pairs
            ),
            *(
                f"zeroifnull(sum({_rounding_error_bound(i)})) AS noise_{i}"
                for i in features
            ),
        ).first()
        products = np.array(
            [
                [pooled[_cross_product_name(i, j)] for j in range(y + 1)]
                for i in features
            ]
        )
        has_variance = [products[i, i] > pooled[f"noise_{i}"] for i in features]
        scale = np.array(
            [products[i, i] ** -0.5 if has_variance[i] else 0.0 for i in features]
        )
        inverse = np.linalg.pinv(
            products[:, :y] * np.outer(scale, scale), rcond=_COLLINEARITY_TOLERANCE
        )
        return (scale * (inverse @ (scale * products[:, y]))).tolist()

    def _total_squares(self) -> str:
        """Return a SQL expression for the total sum of squares; null if the target is constant."""
        sst = _cross_product_name(self._y, self._y)
        return f"IF({sst} > {_rounding_error_bound(self._y)}, {sst}, NULL)"

    def _sweep(self, p: int) -> dict[str, Column]:
        """Return the column updates for one symmetric sweep (Goodnight, 1979) on feature ``p``.

        Once all features are swept, each feature's cross product with the target is its coefficient
        and the target's diagonal entry is the residual sum of squares. A pivot that is too small
        becomes null, which propagates to all other entries.
        """
        pivot = f"IF({_cross_product_name(p, p)} > floor_{p}, {_cross_product_name(p, p)}, NULL)"

        def sweep_entry(i: int, j: int) -> str:
            if i == j == p:
                return f"-1 / {pivot}"
            if p in (i, j):
                return f"{_cross_product_name(i, j)} / {pivot}"
            return f"{_cross_product_name(i, j)} - {_cross_product_name(i, p)} * {_cross_product_name(j, p)} / {pivot}"

        return {
            _cross_product_name(i, j): F.expr(sweep_entry(i, j)) for i, j in self._pairs
        }
