"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from colsift.jobs import (
    features,
    gates,
    profiling,
    raw_files,
    reduction,
    steps,
    streams,
)
from tests.support.compare import assert_same_rows

# Each reference query is defined in the sibling `<module>_sql` under its job's uppercased name.
STATEMENTS = {
    job: statement
    for module in (raw_files, profiling, steps, reduction, features, gates, streams)
    for name, job in getmembers(module, isfunction)
    if (
        statement := getattr(
            import_module(f"{module.__name__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("runs", ["sample", "awkward", "empty"], indirect=True)
def test_job_matches_reference_sql(runs, job):
    assert_same_rows(runs.result(job), runs.sql(STATEMENTS[job]))
