"""Run parametrised test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

NUM_THREADS = 6


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `work` with the parameters of every selected test that uses the requesting fixture.

    Yields a dict of futures keyed by the tuple of parameter values, ordered by parameter name.
    """
    cases = {
        tuple(
            value for _, value in sorted(test.callspec.params.items())
        ): test.callspec.params
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(NUM_THREADS) as pool:
        yield {
            key: pool.submit(work, **parameters) for key, parameters in cases.items()
        }
        pool.shutdown(cancel_futures=True)
