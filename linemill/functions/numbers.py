"""Parse numbers from strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept "NaN", "1e3", "1d" and numbers padded with control characters.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse ASCII digits with an optional sign and fraction, ignoring surrounding spaces."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def parse_number_sql(column: str) -> str:
    """Return a SQL expression equivalent to :func:`parse_number` for the given column."""
    return f"IF(`{column}` RLIKE r'{_NUMBER_PATTERN}', try_cast(`{column}` AS DOUBLE), NULL)"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign, ignoring surrounding spaces; null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_flag(text: Column) -> Column:
    """Parse a 0/1 flag as an integer. The exact strings "0" and "1" skip the regex match."""
    value = parse_integer(text)
    return F.when(text == "0", 0).when(text == "1", 1).when(value.isin(0, 1), value)


def impute_sentinel(text: Column, sentinel: str, fill: float) -> Column:
    """Parse ``text`` as a number, replacing the missing-value ``sentinel`` with ``fill``."""
    return F.when(text == sentinel, float(fill)).otherwise(parse_number(text))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``; null on overflow."""
    return F.try_subtract(value, F.pmod(value, F.lit(step)))
