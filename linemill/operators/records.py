"""Parse delimited lines into typed records, and track headers and rejected lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.fields import split_fields, split_quoted_fields
from linemill.operators.projection import with_columns_once
from linemill.sinks.outputs import write_table
from linemill.workspace import new_temp_path

RECORD = "record"
HEADER = "header"


@dataclass(frozen=True)
class Field:
    """A named field at a 0-based position in a delimited line.

    ``parse`` converts the raw text to a typed value, or to null if the text is invalid. Without a
    parser, the field remains a string.
    """

    name: str
    position: int
    parse: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Layout:
    """The record layout of a delimited source.

    Empty fields are preserved, and quotes are interpreted only if ``quoted`` is set. A line that
    contains ``header_marker`` anywhere is a header. A field equal to ``null_marker`` is null.
    """

    fields: tuple[Field, ...]
    separator: str = ","
    header_marker: str | None = None
    null_marker: str | None = None
    quoted: bool = False

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def is_header(self, line: Column) -> Column:
        return line.contains(self.header_marker) if self.header_marker else F.lit(False)

    def split(self, line: Column) -> Column:
        return (split_quoted_fields if self.quoted else split_fields)(
            line, self.separator
        )

    def value(self, field: Field, raw_fields: Column) -> Column:
        """Extract and parse a field from a split line, returning null if missing or invalid."""
        text = F.get(raw_fields, field.position)
        if self.null_marker is not None:
            text = F.when(text != self.null_marker, text)
        return field.parse(text) if field.parse else text


@dataclass(frozen=True)
class ValidatedLines:
    """Lines with their parsed fields and validation status.

    ``status`` is ``record``, ``header`` or the rejection reason. When it is ``bad_value``,
    ``bad_field`` and ``bad_text`` hold the position and raw text of the first invalid field.
    """

    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records, with parsed fields instead of the raw text."""
        valid_lines = self.lines.filter(F.col("status") == RECORD)
        return valid_lines.drop("line", "status", "bad_field", "bad_text")

    @property
    def rejects(self) -> DataFrame:
        """The malformed lines to quarantine, with their source location and rejection reason."""
        reason = F.col("status").alias("reason")
        return self.lines.filter(_is_rejected()).select(
            "line_id", "file_name", "line_no", reason, "bad_field", "bad_text", "line"
        )

    def strict(self) -> ValidatedLines:
        """Return a fail-fast copy that raises on reading a malformed line, giving its location."""
        message = F.format_string("%s, line %d: %s", "file_name", "line_no", "status")
        status = F.when(_is_rejected(), F.raise_error(message)).otherwise(
            F.col("status")
        )
        return ValidatedLines(self.lines.withColumn("status", status))

    def stored(self) -> ValidatedLines:
        """Materialize the lines so that a job with several outputs parses them only once.

        Only rejects keep their raw text. The table is partitioned by status, so reading the rejects
        does not scan the valid records.
        """
        lines = self.lines.withColumn("line", F.when(_is_rejected(), F.col("line")))
        temp_path = new_temp_path(lines.sparkSession, "checked-lines")
        return ValidatedLines(write_table(lines, temp_path, partition_by="status"))

    def counts(self, *group_by: str) -> DataFrame:
        """Count headers, records and rejects, and report the line number of the first reject."""
        return self.lines.groupBy(*group_by).agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("status") == HEADER).alias("n_dropped"),
            F.count_if(F.col("status") != HEADER).alias("n_data_lines"),
            F.count_if(F.col("status") == RECORD).alias("n_records"),
            F.count_if(_is_rejected()).alias("n_rejected"),
            F.min(F.when(_is_rejected(), F.col("line_no"))).alias("first_bad_line_no"),
        )


def _is_rejected() -> Column:
    return ~F.col("status").isin(RECORD, HEADER)


def skip_first_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    return lines.filter(F.col("line_no") != 1)


def drop_header_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Drop every line that contains the layout's header marker, at any position in the file."""
    return lines.filter(~layout.is_header(F.col("line")))


def parse_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines permissively, keeping every row and setting missing or invalid fields to null."""
    values = {
        field.name: layout.value(field, F.col("_pieces")) for field in layout.fields
    }
    split_lines = with_columns_once(lines, {"_pieces": layout.split(F.col("line"))})
    return split_lines.withColumns(values).drop("_pieces", "line")


def parse_only_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse like :func:`parse_fields`, but drop the input columns so field names cannot collide."""
    values = (
        layout.value(field, F.col("_pieces")).alias(field.name)
        for field in layout.fields
    )
    return with_columns_once(lines, {"_pieces": layout.split(F.col("line"))}).select(
        *values
    )


def validate_lines(lines: DataFrame, layout: Layout) -> ValidatedLines:
    """Parse and validate lines. A record must have a valid value for every field in the layout.

    Other lines are marked as headers or rejected as ``empty``, ``too_few_fields`` or ``bad_value``,
    in that order of precedence.
    """
    line = F.col("line")
    raw_fields = F.col("_pieces")
    bad_field = F.col("bad_field")
    fields = sorted(layout.fields, key=lambda field: field.position)
    parsed = with_columns_once(
        lines.withColumn("_pieces", layout.split(line)),
        {field.name: layout.value(field, raw_fields) for field in layout.fields},
    )
    first_null_pos = F.coalesce(
        *(F.when(F.isnull(field.name), field.position) for field in fields)
    )
    status = (
        F.when(layout.is_header(line), HEADER)
        .when(line == "", "empty")
        .when(F.size(raw_fields) <= fields[-1].position, "too_few_fields")
        .when(first_null_pos.isNotNull(), "bad_value")
        .otherwise(RECORD)
    )
    return ValidatedLines(
        parsed.withColumn("status", status)
        .withColumn("bad_field", F.when(F.col("status") == "bad_value", first_null_pos))
        .withColumn("bad_text", F.get(raw_fields, bad_field))
        .drop("_pieces")
    )
