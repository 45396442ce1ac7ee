import gzip
import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from linemill.sources import files, tables
from linemill.sources.lexicon import import_lexicon, read_lexicon
from tests.compare import get_query_plan, rows
from tests.tables import write_files


def test_read_lines_numbers_lines_across_file_splits(
    spark, configure, many_tasks, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    contents = {
        "a.txt": [f"line {n} é" if n % 7 else "" for n in range(500)],
        "b.txt": ["windows", "", "no final break"],
        "c.txt.gz": ["packed"] * 3,
        "d.txt": [],
    }
    input_dir = tmp_path / "in"
    write_files(input_dir, contents)
    (input_dir / "b.txt").write_bytes("\r\n".join(contents["b.txt"]).encode())
    (input_dir / "c.txt.gz").write_bytes(gzip.compress(b"packed\n" * 3))

    lines = rows(
        files.read_lines(spark, str(input_dir)),
        "line_id",
        "file_name",
        "line_no",
        "line",
    )
    expected = [
        (name, no, line)
        for name in contents
        for no, line in enumerate(contents[name], 1)
    ]
    assert [
        (os.path.basename(path), no, line) for _, path, no, line in lines
    ] == expected
    assert [line[0] for line in lines] == list(range(1, len(expected) + 1))


def test_read_lines_matches_line_table_schema(spark, configure, small_data, tmp_path):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    input_dir = write_files(tmp_path / "in", {"a.txt": ["x"]})
    os.utime(f"{input_dir}/a.txt", (86400, 86400))
    lines_df = files.read_lines(spark, input_dir)
    assert lines_df.dtypes == tables.scan_table(spark, small_data, "ad_lines").dtypes
    assert lines_df.first().landed_at == datetime(1970, 1, 2)


def test_read_csv_uses_header_and_keeps_values_as_strings(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["K,V", '"x,y",1'], "b.csv": ["K,V", "z,"]}
    )
    df = files.read_csv(spark, input_dir)
    assert df.columns == ["K", "V"]
    assert rows(df) == [("x,y", "1"), ("z", None)]


def test_read_json_infers_schema_and_keeps_corrupt_records(spark, tmp_path):
    lines = ['{"age": "32"}', "oops", " ", '{"floor": 3}', '{"extra": 1} trailing']
    df = files.read_json(spark, write_files(tmp_path / "in", {"a.json": lines}))
    assert df.dtypes == [
        ("age", "string"),
        ("floor", "bigint"),
        ("_corrupt_record", "string"),
    ]
    assert rows(df) == [
        (None, None, "oops"),
        (None, None, lines[4]),
        (None, 3, None),
        ("32", None, None),
    ]


def test_read_lines_scans_source_files_and_fails_if_splits_change(
    spark, configure, tmp_path
):
    lines_df = files.read_lines(
        spark, write_files(tmp_path / "in", {"a.txt": ["some text"] * 500})
    )
    assert "Scan text" in get_query_plan(lines_df)
    configure("spark.sql.files.maxPartitionBytes", 700)
    with pytest.raises(PySparkException, match="split differently"):
        lines_df.filter("line_no > 1").collect()


def test_import_lexicon_parses_word_lists(spark, tmp_path):
    nouns = ["  a remark", "goose n 1", "", "ax"]
    forms = ["geese goose", "axes ax axis", ""]
    input_dir = write_files(tmp_path / "in", {"nouns": nouns, "forms": forms})
    import_lexicon(spark, f"{input_dir}/nouns", f"{input_dir}/forms", str(tmp_path))
    lexicon = read_lexicon(spark, str(tmp_path))
    assert ("the",) in rows(lexicon.stop_words)
    assert rows(lexicon.noun_forms) == [
        ("ax", None),
        ("axes", "ax"),
        ("axes", "axis"),
        ("geese", "goose"),
        ("goose", None),
    ]


def test_read_table_repartitions_only_when_configured(spark, configure, data_root):
    data_dir = str(data_root / "sf0.1")
    assert "Exchange" not in get_query_plan(
        tables.read_table(spark, data_dir, "comment_feed")
    )
    configure(tables.READ_TASKS_SETTING, 4)
    assert "Exchange" in get_query_plan(
        tables.read_table(spark, data_dir, "comment_feed")
    )
