from __future__ import annotations

from contextlib import closing

import pytest

from tests.support.tables import JobRunner, write_edge_case_copy, write_empty_copy


@pytest.fixture(scope="session")
def table_folders(sample_root, tmp_path_factory):
    """Return the directories of the original, edge-case and empty sample datasets."""
    sample_dir = sample_root / "sf0.01"
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_copy(sample_dir, edge_case_dir)
    write_empty_copy(sample_dir, empty_dir)
    return {"sample": sample_dir, "awkward": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, table_folders):
    """Yield a runner covering every ``job`` that the module's selected tests use on one dataset."""
    tests = (test for test in request.session.items if test.module is request.module)
    param_sets = (test.callspec.params for test in tests if "runs" in test.fixturenames)
    jobs = dict.fromkeys(
        params["job"] for params in param_sets if params["runs"] == request.param
    )
    with closing(JobRunner(spark, table_folders[request.param], jobs)) as runner:
        yield runner
