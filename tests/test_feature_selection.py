from pytest import approx

from linemill.expected_sql import load_expected_sql
from linemill.plans.fuel.selection import fuel_feature_selection
from tests import brute_force
from tests.compare import rows, run_sql
from tests.tables import make_file_rows, write_tables


def test_r2_of_each_feature_subset_matches_least_squares_fit(spark, sample_data):
    records = run_sql(load_expected_sql("fuel_records_load"), sample_data).df()
    ranked = sorted(
        fuel_feature_selection(spark, sample_data).collect(), key=lambda r: r.position
    )
    assert len({row.features for row in ranked}) == 63
    for row in ranked:
        x = records[row.features.split(",")].to_numpy()
        y = records.mpg.to_numpy()
        n = len(records)
        fitted = brute_force.with_intercept(x) @ brute_force.least_squares(x, y)
        assert row.r2 == approx(brute_force.r_squared(y, fitted))
        assert row.adjusted_r2 == approx(
            1 - (1 - row.r2) * (n - 1) / (n - row.n_features - 1)
        )
    sort_keys = [
        (-round(row.adjusted_r2, 6), row.n_features, row.features) for row in ranked
    ]
    assert sort_keys == sorted(sort_keys)


def test_r2_is_null_for_constant_or_collinear_features_or_too_few_rows(spark, tmp_path):
    measurements = [(30, 100, 15), (25, 150, 12), (21, 200, 14), (12, 300, 9)]
    lines = [
        f"{mpg},4,{disp},90,{20 * disp},{accel},70,car"
        for mpg, disp, accel in measurements
    ]
    ranked_df = fuel_feature_selection(
        spark, write_tables(tmp_path, fuel_lines=make_file_rows("a", lines))
    )
    subsets_with_r2 = rows(ranked_df.filter("r2 IS NOT NULL"), "features")
    assert subsets_with_r2 == rows(ranked_df.filter("position <= 5"), "features")
    assert [features for (features,) in subsets_with_r2] == [
        "acceleration",
        "acceleration,displacement",
        "acceleration,weight",
        "displacement",
        "weight",
    ]
