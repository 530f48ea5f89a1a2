"""Pytest plugin for running tests concurrently.

On small tables, single-threaded query planning dominates a job's runtime, so several jobs can run in parallel. A test
marked with ``run_concurrently`` starts in a thread, and pytest reports its result when it reaches that test. Such a
test may use its parameters, session-scoped fixtures, ``tmp_path`` and ``warehouse``, and must not change the Spark
configuration.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from curul.sources.warehouse import Warehouse

MAX_CONCURRENT_TESTS = 6

run_concurrently = pytest.mark.usefixtures("started_tests")


@pytest.fixture(scope="session")
def started_tests(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    def resolve_argument(test: pytest.Function, name: str):
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name == "warehouse":
            return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        return request.getfixturevalue(name)

    def submit_test(test: pytest.Function) -> Future:
        param_names = inspect.signature(test.function).parameters
        return pool.submit(
            test.function, *(resolve_argument(test, name) for name in param_names)
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
        yield {
            test.nodeid: submit_test(test)
            for test in request.session.items
            if _is_concurrent_test(test)
        }
        pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=_is_concurrent_test)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not _is_concurrent_test(pyfuncitem):
        return None
    pyfuncitem.funcargs["started_tests"][pyfuncitem.nodeid].result()
    return True


def _is_concurrent_test(test: pytest.Function) -> bool:
    return "started_tests" in test.fixturenames
