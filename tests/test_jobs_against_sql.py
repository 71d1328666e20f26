"""Tests that every job expressible in SQL matches its reference query run in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from holdfast.catalog import discover_jobs
from tests.comparison import assert_same_rows, run_sql


def get_reference_sql(job: str) -> str | None:
    """Return the ``<JOB>_SQL`` constant from the job's sibling ``_sql`` module, or None if it is not defined."""
    module_name = f"{discover_jobs()[job].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), f"{job.upper()}_SQL", None)


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize(
    "job", [job for job in discover_jobs() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(job, job_result):
    columns, expected = run_sql(job_result.folder, get_reference_sql(job))
    assert job_result.columns == columns
    assert_same_rows(job_result.rows, expected)
