"""Check that every job with a reference SQL statement returns the same rows as that statement."""

import pytest

from claimsieve.catalog import JOBS
from claimsieve.statements import has_statement
from tests.comparison import assert_matches_statement, get_physical_plan

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


@pytest.fixture(scope="module")
def outcomes(start_cases, sample_dir, odd_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def check_job(session, tables, name):
        result_df = JOBS[name](session, data_dirs[tables])
        plan = get_physical_plan(result_df)
        assert_matches_statement(result_df, name, data_dirs[tables])
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
            assert slow_operator not in plan

    return start_cases(test_job_matches_its_statement, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_its_statement(outcomes, request, tables, name):
    outcomes[request.node.name].result()
