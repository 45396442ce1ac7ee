"""Helpers for precomputing the results of parametrised test cases concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_in_background(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``func(name)`` for each selected test using this fixture; yield the futures by name.

    Queries on small tables are dominated by planning and scheduling, so they parallelise well.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)
