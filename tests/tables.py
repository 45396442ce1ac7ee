"""Helpers for building small input tables and files for tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linemill.sources.inline import create_local_dataframe
from linemill.sources.tables import LINE_SCHEMA, SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_line_ids = count(10_000_000_000, 3)


def day(day_of_month: int, hours: float = 0) -> datetime:
    """Return midnight on the given day of March 2025, offset by ``hours``."""
    return datetime(2025, 3, day_of_month) + timedelta(hours=hours)


def make_file_rows(
    file_name: str, lines: Iterable[str], exported: int = 1, landed: int | None = None
) -> list[tuple]:
    """Build the line table rows for one source file, exported and landed on the given days."""
    timestamps = (day(exported), day(landed or exported, hours=2))
    return [
        (next(_line_ids), file_name, line_no, *timestamps, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def assign_pages(
    rows: Sequence[tuple], pages: Sequence[int | None] = (1,)
) -> list[tuple]:
    """Convert line table rows to comment line rows by assigning page IDs round-robin."""
    return [(*row, pages[index % len(pages)]) for index, row in enumerate(rows)]


def make_comment_line(text: str, labels: str = "000000") -> str:
    """Build a CSV line for a labelled comment, given its six labels as a string of digits."""
    return ",".join([text, "ticket", *labels[:3], "queue", *labels[3:]])


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a DataFrame with ``LINE_SCHEMA`` from the lines of a single file."""
    return create_local_dataframe(
        spark, make_file_rows("lines.txt", lines), LINE_SCHEMA
    )


def write_rows(path: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Write one Parquet file with the schema of the named input table."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, lines_by_file: Mapping[str, Iterable[str]]) -> str:
    """Create ``folder``, write one text file per mapping entry and return the folder's path."""
    folder.mkdir(parents=True)
    for file_name, lines in lines_by_file.items():
        (folder / file_name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def export_files(data_dir: str, table_name: str, folder: Path) -> str:
    """Reconstruct the source text files of a stored line table in ``folder``."""
    rows = (
        pq.read_table(table_path(data_dir, table_name)).sort_by("line_no").to_pylist()
    )
    lines_by_file: dict[str, list[str]] = {}
    for row in rows:
        lines_by_file.setdefault(row["file_name"], []).append(row["line"])
    return write_files(folder, lines_by_file)
