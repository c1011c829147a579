"""Check each job against its reference SQL on sample, edge-case and empty datasets."""

import inspect

import pytest

from shelfwright.definitions import list_sql_names, load_sql
from shelfwright.jobs import all_jobs
from tests.support.ahead import run_ahead
from tests.support.comparison import assert_same_rows, collect_rows, run_duckdb_query

STANDALONE_JOBS = [
    name
    for name, job in all_jobs().items()
    if len(inspect.signature(job).parameters) - len(job.__defaults__ or ()) == 2
]
JOBS_WITH_REFERENCE_SQL = [name for name in STANDALONE_JOBS if name in list_sql_names()]


@pytest.fixture(scope="module")
def results(request, spark, adaptive_spark, sample_dir, awkward_dir, empty_dir):
    inputs = {
        "sample": (adaptive_spark, sample_dir),
        "awkward": (spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_job(job: str, tables: str) -> list[dict]:
        return collect_rows(all_jobs()[job](*inputs[tables]))

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(request, results, job, tables):
    expected = run_duckdb_query(load_sql(job), request.getfixturevalue(f"{tables}_dir"))
    assert expected or tables == "empty", "the tables don't exercise this job"
    assert_same_rows(results[job, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "job", [name for name in STANDALONE_JOBS if name not in JOBS_WITH_REFERENCE_SQL]
)
def test_job_returns_no_rows_for_empty_input(results, job, tables):
    assert results[job, tables].result() == []
