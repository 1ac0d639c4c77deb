"""A pytest plugin that runs the cases of a parametrized test in parallel.

Spark jobs on small inputs leave most cores idle. Tests marked ``side_by_side`` may use only
session-scoped fixtures. Each case is still reported separately.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


class ParallelTestPlugin:
    def __init__(self) -> None:
        self._pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
        self._cases: dict[pytest.Function, Future] = {}

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        if not pyfuncitem.get_closest_marker("side_by_side"):
            return None
        test_func = pyfuncitem.function
        if pyfuncitem not in self._cases:
            kwargs = {
                name: pyfuncitem.funcargs[name]
                for name in inspect.signature(test_func).parameters
            }
            for case in pyfuncitem.session.items:
                if case.function is test_func:
                    self._cases[case] = self._pool.submit(
                        test_func, **kwargs | case.callspec.params
                    )
        self._cases[pyfuncitem].result()
        return True

    def pytest_sessionfinish(self) -> None:
        self._pool.shutdown(cancel_futures=True)
