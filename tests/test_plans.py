"""Tests for physical plan properties that matter at scale, and for behaviour on empty input."""

import re

import pytest

from linemill.queries import all_queries
from tests.ahead import run_in_background
from tests.compare import get_query_plan

QUERIES = all_queries()

# Reports with a fixed row count. All other queries return no rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "ad_purchase_logistic": 1,
    "approx_page_vocabulary": 1,
    "bucket_term_report": 1000,
    "car_segment_summary": 1,
    "comment_label_agreement": 30,
    "comment_label_correlations": 6,
    "comment_logistic_coefficients": 156,
    "comment_overfit_check": 24,
    "comment_penalty_search": 4,
    "comment_threshold_sweep": 606,
    "comment_tree_models": 6,
    "fuel_describe": 2,
    "fuel_economy_regression": 1,
    "fuel_feature_selection": 63,
    "fuel_least_squares_fit": 1,
    "fuel_mpg_correlations": 7,
    "integer_power_sums": 2,
    "movie_database_load": 15,
    "movie_file_append": 9,
    "source_line_counts": 4,
    "stream_idf_refresh": 1000,
    "toxic_comment_classification": 12,
}


@pytest.fixture(scope="module")
def runs_without_input(request, spark, empty_data):
    def run_query(name):
        result = QUERIES[name](spark, empty_data)
        return get_query_plan(result), result.collect()

    yield from run_in_background(request, run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input_and_avoids_slow_operators(runs_without_input, name):
    plan, result = runs_without_input[name].result()
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_query_plan(QUERIES["ad_purchase_rates"](spark, small_data))
    assert "Not(EqualTo(line_no,1))" in plan
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("fuel_describe", "split"),
        ("ad_purchase_rates", "split"),
        ("dept_salary_age", "from_json"),
    ],
)
def test_lines_are_parsed_once(spark, small_data, name, parser):
    assert get_query_plan(QUERIES[name](spark, small_data)).count(f"{parser}(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "comment_text_cleaning",
        "comment_lemma_table",
        "bucket_term_report",
        "comment_term_counts",
    ],
)
def test_text_is_cleaned_once(spark, odd_data, name):
    assert get_query_plan(QUERIES[name](spark, odd_data)).count("lower(") == 1


@pytest.mark.parametrize(
    "name", ["top_titles_per_genre", "label_top_terms", "page_keywords"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(QUERIES[name](spark, small_data)),
    )


def test_catalogue_joins_add_no_extra_shuffle(spark, configure, small_data):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(QUERIES["director_rating_summary"](spark, small_data))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["tconst"] * 3 + ["director"]
