import csv
import io
import re
import string
import sys

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from linemill.functions import fields, numbers, text, vectors
from linemill.sources.inline import create_local_dataframe
from tests.compare import values

SPACES = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
ALPHABET = SPACES + string.punctuation + "...!?  \r\n\r\nabcÉß山😠\u200b\u180e\ufeff“"

given_text_batches = given(
    st.lists(st.text(ALPHABET, max_size=30), min_size=40, max_size=60)
)
fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_local_dataframe(spark, enumerate(inputs), f"id int, x {data_type}")
    return values(df.withColumn("y", column_fn(F.col("x"))), "y", "id")


@fast_settings
@given_text_batches
@example([f"a{space}b" for space in SPACES])
def test_tokenize_matches_str_split(spark, texts):
    assert evaluate(spark, text.tokenize, texts) == [t.split() for t in texts]


@fast_settings
@given_text_batches
def test_only_ascii_punctuation_is_stripped(spark, texts):
    expected = [
        t.translate(str.maketrans("", "", string.punctuation)).split() for t in texts
    ]
    assert (
        evaluate(spark, lambda x: text.strip_punctuation(text.tokenize(x)), texts)
        == expected
    )


@fast_settings
@given_text_batches
def test_sentences_split_on_terminal_punctuation_followed_by_whitespace(spark, texts):
    expected = [[s for s in re.split(r"(?<=[.!?])\s+", t.strip()) if s] for t in texts]
    assert evaluate(spark, text.split_sentences, texts) == expected


@fast_settings
@given_text_batches
@example(["\n", "a\r\n", "a\n\r", "a\r\r\n", "a\u2028b\x0bc"])
def test_lines_split_only_on_cr_and_lf(spark, texts):
    expected = [[line.decode() for line in t.encode().splitlines()] for t in texts]
    assert evaluate(spark, text.split_lines, texts) == expected


@fast_settings
@given(
    st.lists(st.lists(st.text('ab ,"\\\uffff', max_size=5), min_size=1), min_size=20)
)
def test_split_quoted_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, fields.split_quoted_fields, buffer.getvalue().splitlines())
        == records
    )


def test_null_text_has_no_words_or_items(spark):
    assert evaluate(spark, text.count_words, [None]) == [0]
    assert evaluate(spark, text.first_word, [None, " ", "\u00a0a b"]) == [
        None,
        None,
        "a",
    ]
    assert evaluate(spark, text.list_items, [None, "b,,a,b, a"]) == [
        [],
        ["b", "a", " a"],
    ]


@pytest.mark.parametrize(
    "parse", [numbers.parse_number, lambda _: F.expr(numbers.parse_number_sql("x"))]
)
def test_parse_number_accepts_only_plain_decimals(spark, parse):
    valid = {"40": 40.0, " -0.50 ": -0.5, "+007": 7.0}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e3",
        "1d",
        "4,200",
        "1.",
        ".5",
        "\t1",
        "1\n",
        "１",
        "- 1",
    ]
    assert evaluate(spark, parse, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_integer_returns_null_for_overflow_and_decimals(spark):
    texts = ["2147483647", "-2147483648", "2147483648", "1.0", " +01 "]
    assert evaluate(spark, numbers.parse_integer, texts) == [
        2**31 - 1,
        -(2**31),
        None,
        None,
        1,
    ]


def test_parse_flag_accepts_any_integer_form_of_zero_or_one(spark):
    texts = ["0", "1", " +1", "-0", "2", "-1", "0.0", ""]
    assert evaluate(spark, numbers.parse_flag, texts) == [
        0,
        1,
        1,
        0,
        None,
        None,
        None,
        None,
    ]


def test_only_exact_sentinel_is_imputed(spark):
    imputed = evaluate(
        spark, lambda x: numbers.impute_sentinel(x, "?", 80), ["?", " ?", "95"]
    )
    assert imputed == [80.0, None, 95.0]


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    inputs = [39, 40, -1, None, -(2**31)]
    floored = evaluate(spark, lambda x: numbers.floor_to_multiple(x, 10), inputs, "int")
    assert floored == [30, 40, -10, None, None]


def test_sparse_and_dense_vectors_give_same_results(spark):
    inputs = [
        Vectors.sparse(3, {0: 2.0, 2: 5.0}),
        Vectors.dense(2, 0, 5),
        Vectors.sparse(3, {}),
    ]
    df = spark.createDataFrame(list(enumerate(inputs)), ["id", "v"])
    result_col = F.array(
        *(vectors.value_at("v", i) for i in range(3)), vectors.dot("v", [1, 10, 100])
    )
    expected = [[2, 0, 5, 502], [2, 0, 5, 502], [0, 0, 0, 0]]
    assert values(df.withColumn("read", result_col), "read", "id") == expected
