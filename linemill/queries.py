"""Query registry: discovers public DataFrame functions that require only ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache, partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from linemill import plans, streaming
from linemill.sinks.outputs import write_table

Query = Callable[[SparkSession, str], DataFrame]


@cache
def all_queries() -> dict[str, Query]:
    """Return the queries in :mod:`linemill.plans` and :mod:`linemill.streaming`, keyed by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the named query on the tables in ``data_dir``.

    If ``output_dir`` is set, the result is written there under the query's name, along with any
    side outputs.
    """
    query = all_queries().get(name)
    if query is None:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(all_queries())}."
        )
    if output_dir is None:
        return query(spark, data_dir)
    if "output_dir" in inspect.signature(query).parameters:
        query = partial(query, output_dir=output_dir)
    return write_table(query(spark, data_dir), f"{output_dir}/{name}")
