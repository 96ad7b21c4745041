"""Run parametrized test cases concurrently.

Each case is a sequence of small Spark jobs that leaves most cores idle when run alone.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 4


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future[None]]:
    """Run `check` on the `name` parameter of every selected test that uses the calling fixture.

    Returns futures keyed by name. Each test calls `result()` on its own future, which re-raises
    any exception from the check.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in tests]
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return {name: pool.submit(check, name) for name in names}
