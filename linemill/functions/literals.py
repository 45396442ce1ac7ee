"""Literal columns of nested types."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal of the given SQL type.

    ``lit`` builds one expression per element, which makes plans with thousands of elements slow
    to construct and analyse. Spark constant-folds ``from_json`` into a single literal instead.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
