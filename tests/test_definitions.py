"""Check that each job with a SQL definition returns exactly the same rows on sample, edge-case and empty inputs."""

import pytest

from curul.definitions import sql_definition
from curul.jobs import find_jobs
from tests.comparison import assert_matches_sql, get_executed_plan
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

JOBS = find_jobs()
SQL_DEFINITIONS = {
    name: sql
    for name, job in JOBS.items()
    if (sql := sql_definition(job) or sql_definition(job, "_without_ids"))
}
SURROGATE_KEY_COLUMNS = ("row_id", "session_id")
CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("tables", ["sample", "odd", "blank"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_output_matches_sql_definition(spark, inputs, name, tables):
    result = JOBS[name](spark, inputs[tables]).drop(*SURROGATE_KEY_COLUMNS)
    assert_matches_sql(result, SQL_DEFINITIONS[name], inputs[tables])
    assert not [
        join for join in CROSS_JOIN_OPERATORS if join in get_executed_plan(result)
    ]
