"""Example test cases: small inputs covering a job's edge cases, with hand-computed results.

All people, addresses, messages and files, whether valid or corrupted, are synthetic test data.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from shelfwright.jobs import Job
from tests.support.rows import NOW

TICK = timedelta(microseconds=1)
HOME_ADDRESS = ("Ana Test", "1 Elm St", "Testville", "WA", "US", "98000")

# Maps each example name to its job and a function returning the input rows and expected tuples.
EXAMPLES: dict[str, tuple[Job, Callable[[], tuple[list, list[tuple]]]]] = {}


def example(job: Job):
    def register(build_example):
        EXAMPLES[f"{job.__name__}-{build_example.__name__}"] = job, build_example
        return build_example

    return register


def ago(**duration) -> datetime:
    return NOW - timedelta(**duration)
