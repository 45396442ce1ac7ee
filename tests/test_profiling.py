import pytest

from linemill.operators import profiling
from linemill.sources.inline import create_local_dataframe
from tests.compare import assert_same_rows, rows


def test_correlations_skip_strings_and_nulls_and_are_null_for_constants(spark):
    data = [(float(n), None if n == 3 else -2.0 * n, 0.1, "text") for n in range(30)]
    schema = "x double, y double, flat double, name string"
    df = create_local_dataframe(spark, data, schema).repartition(7)
    expected = [("x", 1.0), ("y", -1.0), ("flat", None)]
    assert_same_rows(profiling.correlate_with(df, "x").collect(), expected)
    with pytest.raises(ValueError, match="name"):
        profiling.correlate_with(df, "name")


def test_stddev_is_null_for_single_row(spark):
    assert rows(profiling.describe_columns(spark.range(5, 6), ["id"])) == [
        ("id", 1, 5, None, 5, 5)
    ]


@pytest.mark.parametrize("numbers", [[], [-3, -2, 0, 7], [2**31 - 1, 2**40, 2**40]])
def test_power_sums_are_exact(spark, numbers):
    df = create_local_dataframe(spark, [(n,) for n in [*numbers, None]], "x bigint")
    power_sums = [sum(n**power for n in numbers) for power in range(4)]
    even_square_sum = sum(n * n for n in numbers if n % 2 == 0)
    assert rows(profiling.compute_power_sums(df, "x")) == [
        (*power_sums, even_square_sum)
    ]
