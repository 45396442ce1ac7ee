import math

import numpy as np
import pytest
from pytest import approx

from linemill.expected_sql import load_expected_sql
from linemill.plans.ads.purchases import ad_purchase_logistic
from linemill.plans.fuel import regression
from tests import brute_force
from tests.compare import assert_matches_sql, rows, run_sql
from tests.tables import make_file_rows, write_tables

FEATURES = ["acceleration", "displacement", "weight"]


def sort_by_line_id(pdf):
    return pdf.sort_values("line_id", ignore_index=True)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_fuel_model_is_fitted_on_training_split_only(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    records = sort_by_line_id(
        run_sql(load_expected_sql("fuel_records_load"), data_dir).df()
    )
    points = sort_by_line_id(
        regression.fuel_labeled_points_split(spark, data_dir).toPandas()
    )
    x = records[FEATURES].to_numpy()
    y = records.mpg.to_numpy()
    is_test = points.split == "test"
    assert np.array_equal(points[["label", *FEATURES]], records[["mpg", *FEATURES]])
    assert abs(is_test.sum() - len(y) / 10) <= 1.5 * math.sqrt(len(y))

    coefs = brute_force.least_squares(x[~is_test], y[~is_test])
    expected = brute_force.with_intercept(x) @ coefs
    predicted = sort_by_line_id(
        regression.fuel_mpg_predictions(spark, data_dir).toPandas()
    )
    assert predicted.split.equals(points.split)
    assert predicted.prediction.to_numpy() == approx(expected)
    assert predicted.residual.to_numpy() == approx(y - expected)

    (report,) = rows(regression.fuel_economy_regression(spark, data_dir, str(tmp_path)))
    r2 = brute_force.r_squared(y[is_test], expected[is_test])
    assert report == approx((len(y), np.sum(~is_test), is_test.sum(), *coefs, r2))
    assert r2 >= 0.55

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert_matches_sql(
        read_output("summary"), load_expected_sql("fuel_describe"), data_dir
    )
    assert_matches_sql(
        read_output("correlations"),
        load_expected_sql("fuel_mpg_correlations"),
        data_dir,
    )
    saved_predictions = read_output("test_predictions").orderBy("line_id").collect()
    assert np.array_equal(
        [row.features.toArray() for row in saved_predictions], x[is_test]
    )
    assert [row.prediction for row in saved_predictions] == approx(expected[is_test])


def test_purchase_model_matches_newtons_method_reference(spark, sample_data):
    responses = run_sql(load_expected_sql("ad_records_load"), sample_data)
    pdf = (
        responses.filter("purchased IN (0, 1)")
        .select("age, estimated_salary, purchased")
        .df()
    )
    *features, y = pdf.dropna().to_numpy(float).T
    x = np.column_stack(features)
    coefs = brute_force.logistic(x, y)
    (report,) = rows(ad_purchase_logistic(spark, sample_data))
    assert report == approx(
        (len(y), y.sum(), *coefs, brute_force.log_loss(x, y, coefs)), rel=1e-7
    )


def test_purchase_model_is_null_for_single_class_labels(spark, tmp_path):
    lines = [
        "header",
        "1,Male,30,1000,1",
        ",,40,2000,1",
        "3,Male,,3000,0",
        "4,Male,50,4000,2",
    ]
    data_dir = write_tables(tmp_path, ad_lines=make_file_rows("ads.csv", lines))
    assert rows(ad_purchase_logistic(spark, data_dir)) == [
        (2, 2, None, None, None, None)
    ]
