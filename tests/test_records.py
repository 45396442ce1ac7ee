"""Tests for record parsing and validation. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from linemill.functions.numbers import parse_integer
from linemill.functions.text import empty_to_null
from linemill.operators.json_lines import validate_json_lines, explode_json_keys
from linemill.operators.records import Field, Layout, validate_lines, parse_fields
from tests.compare import rows, values
from tests.tables import make_lines_df

LAYOUT = Layout(
    (
        Field("second", 3, parse_integer),
        Field("name", 0),
        Field("first", 1, parse_integer),
    ),
    separator="|",
    header_marker="NAME",
)
LINES = [
    "NAME|A|B|C",
    "a|1||2|extra",
    "",
    "b|1|",
    "c|x||y",
    "|1||y",
    "|3||4",
    "myNAME|1||2",
]


@pytest.fixture
def checked(spark):
    return validate_lines(make_lines_df(spark, LINES), LAYOUT)


def test_valid_records_contain_all_fields(checked):
    assert rows(checked.records, "line_no", "name", "first", "second") == [
        (2, "a", 1, 2),
        (7, "", 3, 4),
    ]


def test_rejected_lines_report_first_validation_error(checked):
    expected = [
        (3, "empty", None, None, ""),
        (4, "too_few_fields", None, None, "b|1|"),
        (5, "bad_value", 1, "x", "c|x||y"),
        (6, "bad_value", 3, "y", "|1||y"),
    ]
    for result in (checked, checked.stored()):
        assert (
            rows(result.rejects, "line_no", "reason", "bad_field", "bad_text", "line")
            == expected
        )


def test_line_counts_reconcile_with_input(checked):
    assert checked.counts().first().asDict() == {
        "n_lines": 8,
        "n_dropped": 2,
        "n_data_lines": 6,
        "n_records": 2,
        "n_rejected": 4,
        "first_bad_line_no": 3,
    }


def test_strict_parsing_raises_with_malformed_line_location(spark):
    assert (
        validate_lines(make_lines_df(spark, LINES[:2]), LAYOUT).strict().records.count()
        == 1
    )
    with pytest.raises(PySparkException, match="lines.txt, line 3: empty"):
        validate_lines(make_lines_df(spark, LINES[:3]), LAYOUT).strict().records.count()


def test_lenient_parsing_keeps_every_line(spark):
    layout = Layout(
        (Field("a", 0), Field("b", 1, parse_integer)), "\t", null_marker=r"\N"
    )
    parsed_df = parse_fields(
        make_lines_df(spark, ["\\N\tzz", '"x\t7\tmore', ""]), layout
    )
    assert rows(parsed_df, "line_no", "a", "b") == [
        (1, None, None),
        (2, '"x', 7),
        (3, "", None),
    ]


def test_parses_quoted_csv(spark):
    lines = ['"a,b", c ,""', '"say ""hi"""', '#x,"1,2",z' + ",surplus" * 30_000]
    lines += ['"\uffff",stray","', "next"]
    fields = tuple(
        Field(name, index, empty_to_null) for index, name in enumerate("abc")
    )
    parsed_df = parse_fields(make_lines_df(spark, lines), Layout(fields, quoted=True))
    assert rows(parsed_df, "line_no", "a", "b", "c") == [
        (1, "a,b", " c ", None),
        (2, 'say "hi"', None, None),
        (3, "#x", "1,2", "z"),
        (4, "\uffff", 'stray"', '"'),
        (5, "next", None, None),
    ]


def test_json_values_are_read_as_strings(spark):
    lines = [
        '{"a": "\\u00e9 "}',
        '{"a": 98765432109876543210}',
        '{"a": null}',
        '{"b": {"a": 1}}',
    ]
    records = validate_json_lines(make_lines_df(spark, lines), ["a"]).records
    assert values(records, "a", "line_no") == ["é ", "98765432109876543210", None, None]


def test_json_line_must_be_exactly_one_valid_object(spark):
    lines = [
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    # Synthetic lines that spoof the reader's end-of-line sentinel.
    lines += [
        '{},{"linemill_end_of_line":"x"}',
        '{},{"linemill_end_of_line":"end"}],"b":[{}',
    ]
    df = make_lines_df(spark, lines)
    assert validate_json_lines(df, ["a"]).rejects.count() == len(lines)
    assert explode_json_keys(df).isEmpty()
