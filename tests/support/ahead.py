"""Run a module's checks concurrently. Jobs on small tables mostly wait, so this greatly reduces test time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``check(name)`` for each ``name`` parameter of the requesting module's selected tests and yield the futures."""
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    executor = ThreadPoolExecutor(4)
    yield {name: executor.submit(check, name) for name in names}
    executor.shutdown(cancel_futures=True)
