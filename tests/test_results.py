"""Compare each exact query with its reference SQL, the uppercase constant of the same name in the sibling ``sql`` module."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from itertools import chain

import pytest

from nightload import audits, marts, models, plans
from tests.support import SKEW_SPLIT_CONF, assert_matches_sql


def _discover_queries() -> Iterator[Callable]:
    modules_per_package = (
        pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
        for pkg in (plans, audits, marts, models)
    )
    for module_info in chain.from_iterable(modules_per_package):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if (
                function.__module__ == module_info.name
                and required == ["spark", "source"]
                and not name.startswith("_")
            ):
                yield function


def _get_reference_sql(function: Callable) -> str | None:
    module_name = f"{function.__module__.rpartition('.')[0]}.sql"
    return (
        getattr(import_module(module_name), function.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [
    pytest.param(function, id=function.__name__)
    for function in _discover_queries()
    if _get_reference_sql(function)
]


def test_only_estimates_and_models_lack_reference_sql():
    queries_without_sql = [
        function for function in _discover_queries() if not _get_reference_sql(function)
    ]
    assert QUERIES_WITH_SQL
    assert all(
        query.__name__.startswith("approx_") or ".models." in query.__module__
        for query in queries_without_sql
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, unruly) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected comparisons by test name. They run concurrently, as each leaves most cores idle.

    The ``unruly`` extracts are read in a session with a low hot key threshold to exercise skew handling.
    """
    skew_session = spark.newSession()
    for name, value in SKEW_SPLIT_CONF.items():
        skew_session.conf.set(name, value)
    inputs = {"sample": (spark, sample), "unruly": (skew_session, unruly)}

    def compare(function: Callable, extracts: str) -> None:
        session, source = inputs[extracts]
        assert_matches_sql(
            function(session, source), _get_reference_sql(function), source
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extracts", ["sample", "unruly"])
@pytest.mark.parametrize("function", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(request, comparisons, function, extracts):
    comparisons[request.node.name].result()
