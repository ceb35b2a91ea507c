"""Run the slow part of parametrized tests in a thread pool.

On small tables, Spark jobs are dominated by planning and scheduling, so several can run at once.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected(
    request: pytest.FixtureRequest, task: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `task(name)` for each selected test using the calling fixture; yield the futures."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(task, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)
