"""Split delimited lines into fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one or more adjacent quoted segments, which covers escaped quotes ("") inside a field.
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'


def split_fields(line: Column | str, separator: str = ",") -> Column:
    """Split a line on ``separator``, keeping empty fields, including trailing ones."""
    return F.split(line, re.escape(separator), -1)


def split_quoted_fields(line: Column, separator: str = ",") -> Column:
    """Split a CSV line into fields. Quoted fields may contain separators and escaped quotes ("").

    Any other quote is treated as a literal. ``from_csv`` is not safe on raw lines: it fails on
    too many fields, and text after U+FFFF leaks into the next row.
    """
    escaped_sep = re.escape(separator)
    field_pattern = rf"{escaped_sep}({_QUOTED_FIELD_PATTERN}(?={escaped_sep}|\z)|[^{escaped_sep}]*+)"
    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    unquoted = F.transform(fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(split_fields(line, separator))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
        field
    )
