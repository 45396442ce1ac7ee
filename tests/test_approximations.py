"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from linemill.expected_sql import load_expected_sql
from linemill.plans.comments.vocabulary import (
    approx_frequent_words,
    approx_page_vocabulary,
)
from linemill.plans.staff.departments import approx_dept_salary_quantiles
from tests.compare import run_sql


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_exact_rows(query_name, columns, data_dir):
    return run_sql(load_expected_sql(query_name), data_dir).select(columns).fetchall()


def test_frequent_word_counts_are_within_error_bounds(spark, data_dir):
    texts = fetch_exact_rows("comment_records_load", "text", data_dir)
    exact_counts = Counter(word for (text,) in texts for word in text.split())
    total = exact_counts.total()
    estimates = approx_frequent_words(spark, data_dir).collect()
    frequent_words = {word for word, n in exact_counts.items() if n >= total / 1000}
    assert frequent_words <= {row.word for row in estimates}
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert exact_counts[word] >= 0.0005 * total
        assert abs(estimate - exact_counts[word]) <= 0.0002 * total


def test_salary_quantiles_are_within_rank_error(spark, data_dir):
    salaries_by_dept = defaultdict(list)
    for deptid, salary in fetch_exact_rows("staff_numbers", "deptid, salary", data_dir):
        if salary is not None:
            salaries_by_dept[deptid].append(salary)
    estimates = approx_dept_salary_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(salaries_by_dept)
    for deptid, n, *quantiles in estimates:
        sorted_salaries = sorted(salaries_by_dept[deptid])
        rank_tolerance = 0.01 * n + 1
        assert n == len(sorted_salaries)
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = bisect_left(sorted_salaries, value) + 1
            max_rank = bisect_right(sorted_salaries, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * n
                <= max_rank + rank_tolerance
            )
