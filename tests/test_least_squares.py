import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pytest import approx

from linemill.models.features import FeatureSet
from linemill.models.least_squares import LeastSquares
from linemill.sources.inline import create_local_dataframe
from tests import brute_force
from tests.compare import values

MODEL = LeastSquares("y", ("a", "b"))


@pytest.fixture
def points():
    rng = np.random.default_rng(0)
    group = np.arange(90) % 3
    a = rng.normal(size=90) + group
    b = rng.normal(size=90) * 1000
    y = 3 + 2 * a - b / 100 + group + rng.normal(size=90)
    return pd.DataFrame({"id": range(90), "g": group, "a": a, "b": b, "y": y})


def frame(spark, points):
    schema = "id int, g int, a double, b double, y double"
    return create_local_dataframe(spark, points.itertuples(index=False), schema)


def reference_coefficients(points):
    return brute_force.least_squares(points[["a", "b"]].to_numpy(), points.y.to_numpy())


def parameters(row):
    return [row[name] for name in MODEL.parameters]


def test_fit_matches_mllib(spark, points):
    df = frame(spark, points)
    expected = LinearRegression(labelCol="y").fit(
        FeatureSet(columns=MODEL.features).assemble(df)
    )
    actual = MODEL.fit(df).first()
    assert parameters(actual) == approx([expected.intercept, *expected.coefficients])
    assert (actual.r2, actual.rmse) == approx(
        (expected.summary.r2, expected.summary.rootMeanSquaredError)
    )


def test_groups_are_fitted_independently(spark, points):
    models = (
        MODEL.fit(frame(spark, points[1:]), "g", min_records=30).orderBy("g").collect()
    )
    assert parameters(models[0]) == [None] * 3
    for model in models[1:]:
        assert parameters(model) == approx(
            reference_coefficients(points[points.g == model.g])
        )


def test_cumulative_fit_is_numerically_stable_with_large_offset(spark, points):
    summaries = MODEL.summarize(frame(spark, points.assign(a=points.a + 1e8)), "g")
    for model in MODEL.solve(MODEL.accumulate(summaries, "g")).collect():
        assert model.n_records == 30 * (model.g + 1)
        assert parameters(model)[1:] == approx(
            reference_coefficients(points[points.g <= model.g])[1:]
        )


@pytest.mark.parametrize(
    "spoil",
    [
        pytest.param(lambda p: p.assign(b=0.1), id="constant feature"),
        pytest.param(lambda p: p.assign(b=0.3 * p.a + 7), id="collinear features"),
        pytest.param(lambda p: p[:2], id="too few rows"),
        pytest.param(lambda p: pd.concat([p[:2]] * 20), id="too few distinct rows"),
        pytest.param(lambda p: p[:0], id="no rows"),
    ],
)
def test_rank_deficient_input_returns_nulls(spark, points, spoil):
    degenerate_points = spoil(points)
    assert tuple(MODEL.fit(frame(spark, degenerate_points)).first()) == (
        len(degenerate_points),
        *[None] * 5,
    )


def test_constant_target_fits_with_null_r2(spark, points):
    model = MODEL.fit(frame(spark, points.assign(y=0.1))).first()
    assert parameters(model) == approx([0.1, 0, 0])
    assert model.r2 is None


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(lambda p: p, id="unique slopes"),
        pytest.param(lambda p: p.assign(b=2 * p.a), id="collinear features"),
        pytest.param(lambda p: p.assign(b=p.g + 0.1), id="constant within groups"),
    ],
)
def test_group_offset_predictions_match_one_hot_regression(spark, points, change):
    points = change(points)
    design = np.column_stack([np.eye(3)[points.g], points.a, points.b])
    expected = design @ np.linalg.lstsq(design, points.y, rcond=None)[0]
    predictions_df = MODEL.with_group_offsets(frame(spark, points), "g")
    assert values(predictions_df, "prediction", "id") == approx(expected)
