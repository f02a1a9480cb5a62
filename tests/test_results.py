"""Check job results against their documented schemas and unique keys."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from creatorloom.catalog import JOBS
from creatorloom.plain_sql import SQL_FILES
from tests.support import brute_force
from tests.support.tables import collect_rows

GUIDE = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()

EXACT_JOBS = [name for name in JOBS if name in SQL_FILES or hasattr(brute_force, name)]
INEXACT_JOBS = [name for name in JOBS if name not in EXACT_JOBS]

# These columns are nondeterministic, so job-specific tests check them instead.
NONDETERMINISTIC_COLUMNS = {
    "discover_and_match_handles": ["created_at"],
    "load_rejects": ["row_json"],
}

# Maps each dataset fixture to the SparkSession fixture it runs with.
SESSION_FIXTURES = {
    "sample_dir": "spark",
    "awkward_dir": "spread_spark",
    "empty_dir": "spark",
}


def documented_columns(job: str, label: str) -> list[str]:
    """Return the entries in the job's "Key" or "Columns" list in docs/jobs.md."""
    entries = re.search(rf"### {job}\n.*?- {label}: (.*?)\n(?! )", GUIDE, re.DOTALL)[1]
    return [entry.strip() for entry in entries.split(",")]


def run(spark, job: str, data_dir: str) -> list[dict]:
    """Run the job, validate its schema and key uniqueness, and return its rows."""
    df = JOBS[job](spark, data_dir)
    assert [f"{name} {dtype}" for name, dtype in df.dtypes] == documented_columns(
        job, "Columns"
    )
    rows = collect_rows(df.drop(*NONDETERMINISTIC_COLUMNS.get(job, [])))
    assert len(brute_force.grouped(rows, *documented_columns(job, "Key"))) == len(rows)
    return rows


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected tests' jobs concurrently, since one small job leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    pool, futures = ThreadPoolExecutor(4), {}
    for item in selected:
        job = item.callspec.params["job"]
        data = item.callspec.params["data"]
        spark = request.getfixturevalue(SESSION_FIXTURES[data])
        data_dir = request.getfixturevalue(data)
        futures[job, data] = pool.submit(run, spark, job, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", INEXACT_JOBS)
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_approximate_job_returns_rows_unless_input_is_empty(outcomes, job, data):
    assert bool(outcomes[job, data].result()) == (data != "empty_dir")
