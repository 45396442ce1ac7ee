"""Test that each CLI command produces the same result from raw files as from the stored tables."""

import json
import re
from pathlib import Path

import pytest

from linemill import cli
from linemill.expected_sql import load_expected_sql
from linemill.queries import all_queries
from linemill.sources.tables import table_path
from linemill.streaming.ratings import RatingUpsertJob
from tests.compare import assert_same_rows, rows, run_sql
from tests.tables import export_files, write_files, write_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns a reader for its output tables."""

    def run_command(command, *flags, output="output_dir", **options):
        options[output] = tmp_path / command
        args = (f"--{key.replace('_', '-')}={value}" for key, value in options.items())
        cli.main([command, *flags, *args])
        return lambda name: spark.read.parquet(str(tmp_path / command / name))

    return run_command


@pytest.fixture
def files(odd_data, tmp_path):
    return lambda table: export_files(odd_data, table, tmp_path / table)


@pytest.fixture
def check(odd_data):
    """Provide a function that compares a DataFrame with the result of its expected SQL.

    The line_id, file_name and line columns are ignored.
    """

    def assert_matches_expected(df, name, where="true"):
        df = df.drop("line_id", "file_name", "line")
        expected = (
            run_sql(load_expected_sql(name), odd_data).filter(where).select(*df.columns)
        )
        assert_same_rows(df.collect(), expected.fetchall())

    return assert_matches_expected


def test_count_words(run, check, odd_data, tmp_path):
    texts = run_sql(
        "SELECT doc_id, text FROM documents WHERE text <> ''", odd_data
    ).fetchall()
    input_dir = write_files(
        tmp_path / "in", {f"{doc_id}.txt": [text] for doc_id, text in texts}
    )
    check(run("count-words", input_dir=input_dir)("word_counts"), "word_count")


def test_extract_purchases(run, files, check):
    check(
        run("extract-purchases", input_dir=files("ad_lines"))("purchases"),
        "ad_purchase_extract",
    )


def test_load_cars(run, files, check):
    check(run("load-cars", input_dir=files("car_lines"))("cars"), "car_csv_load")


def test_list_powerful_cars(run, files, check):
    read_output = run("list-powerful-cars", input_dir=files("car_lines"))
    check(read_output("powerful_cars"), "high_power_cars")
    check(read_output("quarantine"), "rejected_line_report", "source = 'car_lines'")
    check(read_output("line_count"), "source_line_counts", "source = 'car_lines'")


def test_report_departments(run, files, check, odd_data, tmp_path):
    depts = [
        json.dumps(row)
        for row in run_sql("FROM depts", odd_data).df().to_dict("records")
    ]
    depts_dir = write_files(tmp_path / "depts", {"depts.json": [*depts, '{"id": "cut']})
    read_output = run(
        "report-departments",
        input_dir=files("employee_lines"),
        departments_path=depts_dir,
    )
    check(read_output("report"), "employee_dept_report")
    assert ("salary", "string") in read_output("record_schema").collect()
    expected_fields = (
        run_sql(load_expected_sql("employee_json_schema"), odd_data)
        .select("field")
        .distinct()
    )
    assert_same_rows(
        rows(read_output("record_schema"), "column_name"), expected_fields.fetchall()
    )
    assert rows(read_output("department_quarantine"), "reason", "line") == [
        ("bad_json", '{"id": "cut')
    ]
    check(
        read_output("quarantine"), "rejected_line_report", "source = 'employee_lines'"
    )


def test_infer_schema(run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.json": ['{"desk": {"floor": 3}}', "oops"]}
    )
    read_output = run("infer-schema", input_dir=input_dir)
    assert ("desk.floor", "bigint", 1) in rows(read_output("schema"))
    assert rows(read_output("records"), "record.desk.floor") == [(3,)]
    assert rows(read_output("quarantine"), "line_no", "line") == [(2, "oops")]


def test_load_films_and_append_file(spark, run, files, check, tmp_path):
    input_tables = {
        "titles_dir": "title_lines",
        "crew_dir": "crew_lines",
        "ratings_dir": "rating_lines",
    }
    run(
        "load-films",
        database="movies",
        **{key: files(table) for key, table in input_tables.items()},
    )
    check(spark.sql("SELECT * FROM movies.titles"), "title_table_load")
    check(spark.sql("SELECT * FROM movies.crew"), "crew_table_load")
    check(spark.sql("SELECT * FROM movies.ratings"), "rating_table_load")

    late_dir = write_files(tmp_path / "late", {"crew.tsv": ["header", "new\tpx1\tpx2"]})
    options = [
        f"--file={late_dir}/crew.tsv",
        "--table=crew",
        f"--database-dir={tmp_path}/load-films",
    ]
    cli.main(["append-film-file", *options])
    assert rows(spark.sql("SELECT * FROM crew WHERE tconst = 'new'")) == [
        ("new", "px1", "px2")
    ]
    check(spark.sql("SELECT * FROM titles"), "title_table_load")


def test_model_fuel_economy(run, files, check):
    read_output = run("model-fuel-economy", input_dir=files("fuel_lines"))
    check(read_output("summary"), "fuel_describe")
    check(read_output("quarantine"), "rejected_line_report", "source = 'fuel_lines'")
    report = read_output("report").first()
    assert report.coef_weight < 0
    assert report.n_test == read_output("test_predictions").count()


def test_classify_comments(run, files, check, odd_data):
    read_output = run(
        "classify-comments", input_dir=files("comment_lines"), lexicon_dir=odd_data
    )
    check(read_output("label_correlations"), "comment_label_correlations")
    assert [
        read_output(name).count() for name in ("report", "logistic_models", "trees")
    ] == [12, 6, 6]


def test_classify_comments_with_few_text_only_features(run, files, odd_data):
    options = {
        "input_dir": files("comment_lines"),
        "lexicon_dir": odd_data,
        "n_buckets": 20,
    }
    read_output = run("classify-comments", "--no-with-labels", **options)
    assert (
        len(
            read_output("logistic_models")
            .filter("label = 'toxic'")
            .first()
            .coefficients
        )
        == 20
    )


def test_train_then_score(run, files, check, odd_data, tmp_path):
    run(
        "train-scorer",
        output="model_dir",
        input_dir=files("comment_lines"),
        lexicon_dir=odd_data,
    )
    read_output = run(
        "score-comments",
        feed_path=table_path(odd_data, "comment_feed"),
        lexicon_dir=odd_data,
        model_dir=tmp_path / "train-scorer",
    )
    scores_df = read_output("scores").filter("label = 'threat' AND probability = 0")
    check(scores_df.select("comment_id", "n_tokens"), "stream_comment_cleaning")


def test_query(run, check, odd_data):
    read_output = run("query", name="fuel_records_load", data_dir=odd_data)
    check(read_output("fuel_records_load"), "fuel_records_load")
    check(read_output("quarantine"), "rejected_line_report", "source = 'fuel_lines'")
    with pytest.raises(ValueError, match="dept_salary_age"):
        run("query", name="misspelt", data_dir=odd_data)


def test_catch_up(spark, run, check, odd_data, tmp_path):
    rating_rows = run_sql("FROM rating_lines", odd_data).fetchall()
    write_rows(tmp_path / "inbox" / "first.parquet", "rating_lines", rating_rows)
    run("catch-up", job="merge-ratings", inbox=tmp_path / "inbox")
    check(
        RatingUpsertJob(spark, str(tmp_path / "catch-up")).result(),
        "rating_latest_upsert",
    )
    with pytest.raises(ValueError, match="needs data_dir"):
        run("catch-up", job="cleaning", inbox=tmp_path / "inbox")


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    readme = (root / "README.md").read_text(encoding="utf-8")
    query_docs = (root / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in cli.COMMANDS if name not in readme] == []
    assert set(re.findall(r"(?m)^\| `(\w+)`", query_docs)) == set(all_queries())


def test_missing_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        cli.main(["count-words", "--input-dir", "somewhere"])
    assert "--output-dir" in capsys.readouterr().err
