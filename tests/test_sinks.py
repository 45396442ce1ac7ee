import os

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from linemill.expected_sql import load_expected_sql
from linemill.functions.numbers import parse_integer
from linemill.operators.records import Field, Layout
from linemill.plans.cars.specs import car_power_records, high_power_cars
from linemill.plans.comments.features import comment_label_features
from linemill.plans.comments.records import comment_records_load
from linemill.plans.films.appends import append_film_file
from linemill.plans.films.catalogue import movie_catalog_build
from linemill.plans.films.tables import (
    crew_table_load,
    load_database_from_files,
    movie_database_load,
    create_temp_database,
)
from linemill.plans.fuel.records import fuel_records_load
from linemill.plans.staff.people import high_salary_employees
from linemill.plans.staff.records import employee_json_load, staff_records
from linemill.sinks.catalog import Database, register_delimited_view
from linemill.sinks.outputs import write_table
from linemill.sinks.versioned import VersionedTable, sum_by
from linemill.sources.inline import create_local_dataframe
from tests.compare import assert_matches_sql, rows
from tests.tables import write_files


def counts(spark, **totals):
    return create_local_dataframe(spark, totals.items(), "key string, n bigint")


def scanned_version_ranges(table):
    ranges = {
        path.rsplit("/", 2)[1].rpartition("-")[0] for path in table.read().inputFiles()
    }
    return sorted(tuple(map(int, version_range.split("-"))) for version_range in ranges)


def test_existing_output_is_not_overwritten(spark, tmp_path):
    written_df = write_table(counts(spark, a=1), str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(counts(spark, b=2), str(tmp_path / "out"))
    assert rows(written_df) == [("a", 1)]


@pytest.mark.parametrize("compact_every", [2, 100])
def test_adding_same_version_is_idempotent(spark, tmp_path, compact_every):
    table = VersionedTable(spark, str(tmp_path), sum_by("key"), compact_every)
    for version in [0, 0, 1, 1, 2]:
        table.add(counts(spark, a=1, **{f"v{version}": 5}), version)
    assert rows(table.read()) == [("a", 3), ("v0", 5), ("v1", 5), ("v2", 5)]

    active_dirs = {path.rsplit("/", 2)[1] for path in table.read().inputFiles()}
    superseded_dirs = {path.rsplit("/", 1)[1] for path in table.superseded_folders()}
    assert len(active_dirs) == (2 if compact_every == 2 else 3)
    assert (
        active_dirs
        == {directory.name for directory in tmp_path.iterdir()} - superseded_dirs
    )


def test_compaction_does_not_rewrite_older_directories(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), sum_by("key"), compact_every=2)
    for version in range(7):
        table.add(counts(spark, a=2**version), version)
    assert scanned_version_ranges(table) == [(0, 3), (4, 5), (6, 6)]
    assert rows(table.read()) == [("a", 127)]


def test_small_appends_are_compacted_without_losing_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_every=2)
    for version in [0, 1, 1, 2, 3, 3, 4]:
        table.add(counts(spark, a=1, b=version), version)
    assert scanned_version_ranges(table) == [(0, 3), (4, 4)]
    assert sum("/0000000000-" in path for path in table.read().inputFiles()) == 1
    assert rows(table.read()) == [("a", 1)] * 5 + [
        ("b", version) for version in range(5)
    ]


def test_large_appends_are_not_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_every=2, compact_bytes=100)
    for version in range(2):
        table.add(counts(spark, a=version), version)
    assert (
        scanned_version_ranges(table) == [(0, 0), (1, 1)]
        and not table.superseded_folders()
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(counts(spark, a=1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(
                F.lit("b").alias("key"), F.expr("1 div (8 - id) AS n")
            )
        )
    assert rows(table.read()) == [("a", 1)]
    table.replace(counts(spark, c=3))
    assert rows(table.read()) == [("c", 3)]


def test_catalogue_rebuild_replaces_previous_version(
    spark, small_data, odd_data, tmp_path
):
    movie_catalog_build(spark, small_data, str(tmp_path))
    rebuilt_df = movie_catalog_build(spark, odd_data, str(tmp_path))
    assert rows(rebuilt_df) == rows(movie_catalog_build(spark, odd_data))


def test_labelled_examples_are_written_when_output_path_is_given(
    spark, odd_data, tmp_path
):
    summary_df = comment_label_features(spark, odd_data, str(tmp_path))
    assert_matches_sql(
        summary_df, load_expected_sql("comment_label_features"), odd_data
    )
    toxic_df = spark.read.parquet(f"{tmp_path}/comment_examples/label=toxic")
    assert {row.features.size for row in toxic_df.collect()} == {1005}
    assert spark.table("comment_examples").count() == 6 * toxic_df.count()


@pytest.mark.parametrize(
    ("load", "source"),
    [
        (comment_records_load, "comment_lines"),
        (employee_json_load, "employee_lines"),
        (fuel_records_load, "fuel_lines"),
    ],
)
def test_load_quarantines_rejected_lines(spark, odd_data, tmp_path, load, source):
    load(spark, odd_data, str(tmp_path))
    rejected_sql = f"""
        SELECT report.* EXCLUDE (source), line
        FROM ({load_expected_sql("rejected_line_report")}) AS report JOIN {source} USING (line_id)
        WHERE source = '{source}'
    """
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/quarantine"), rejected_sql, odd_data
    )


def test_loading_twice_appends(spark, odd_data):
    database = create_temp_database(spark)
    initial_rows = rows(crew_table_load(spark, odd_data, database))
    assert rows(crew_table_load(spark, odd_data, database)) == [
        row for row in initial_rows for _ in "12"
    ]


def test_database_at_relative_path_can_be_reopened_under_new_name(
    spark, odd_data, tmp_path
):
    db_path = os.path.relpath(tmp_path / "o'brien films")
    initial_count = crew_table_load(
        spark, odd_data, Database.create(spark, "first_session", db_path)
    ).count()
    assert os.listdir(db_path) == ["crew"]
    reopened_db = Database.create(spark, "second_session", db_path)
    assert crew_table_load(spark, odd_data, reopened_db).count() == 2 * initial_count


def test_loaded_tables_and_views_are_queryable_by_name(spark, odd_data):
    for table, n_rows in set(
        rows(movie_database_load(spark, odd_data), "table_name", "n_rows")
    ):
        assert spark.sql(f"SELECT * FROM {table}").count() == n_rows
    high_power_cars(spark, odd_data)
    assert rows(spark.sql("SELECT * FROM autos")) == rows(
        car_power_records(spark, odd_data)
    )
    high_salary_employees(spark, odd_data)
    assert rows(spark.sql("SELECT * FROM employees")) == rows(
        staff_records(spark, odd_data)
    )


def test_typed_tsv_view_preserves_blank_lines_and_empty_strings(spark, tmp_path):
    lines = [
        "key\tn",
        "a\t1",
        "\\N\tzz",
        "short",
        '"quote\t2\textra',
        "\0\t3",
        "",
        "\t 4 ",
    ]
    input_dir = write_files(tmp_path / "in", {"one.tsv": lines, "two.tsv": lines[:2]})
    layout = Layout(
        (Field("key", 0), Field("n", 1, parse_integer)), "\t", null_marker=r"\N"
    )
    register_delimited_view(spark, "pairs", input_dir, layout)
    assert rows(spark.sql("SELECT * FROM pairs")) == [
        (None, None),
        ("", None),
        ("", 4),
        ("\0", 3),
        ('"quote', 2),
        ("a", 1),
        ("a", 1),
        ("short", None),
    ]


def test_film_databases_are_isolated_and_require_explicit_append(spark, tmp_path):
    input_dirs = [
        write_files(tmp_path / name, {"a.tsv": ["header", "tx1"]}) for name in "tcr"
    ]
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    load_summary = rows(load_database_from_files(spark, *input_dirs, first_path))
    first_name = spark.catalog.currentDatabase()
    assert (
        rows(load_database_from_files(spark, *input_dirs, second_path)) == load_summary
    )
    second_name = spark.catalog.currentDatabase()

    with pytest.raises(FileExistsError):
        load_database_from_files(spark, *input_dirs, first_path)
    with pytest.raises(ValueError, match="lies at"):
        load_database_from_files(
            spark, *input_dirs, str(tmp_path / "third"), first_name
        )
    late_dir = write_files(
        tmp_path / "late", {"b.tsv": ["header", "tx1\t7.5\t9"], "c.tsv": ["", "x"]}
    )
    with pytest.raises(FileNotFoundError):
        append_film_file(spark, f"{late_dir}/b.tsv", "ratings", str(tmp_path / "third"))

    assert rows(
        append_film_file(spark, f"{late_dir}/b.tsv", "ratings", first_path)
    ) == [(2, 1, 2)]
    table_names = ("ratings", "crew", f"{second_name}.ratings")
    assert [spark.table(name).count() for name in table_names] == [2, 1, 1]
