"""Check that each deterministic job matches its DuckDB SQL in rows, column names and types."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.expected import EXPECTED_SQL_BY_JOB
from tests.support import assert_matches_sql, get_explain_output
from tillhouse.plans import time_travel, views
from tillhouse.streaming import jobs

UNSCALABLE_OPERATOR_PATTERN = "Cartesian|NestedLoop|EvalPython|InPandas|InArrow"
MAX_CONCURRENT_CASES = 4

# Published view names are shared across sessions; PySpark can't start its first streams in parallel.
MODULE_LOCKS = {module.__name__: threading.Lock() for module in (views, jobs)}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, each in its own Spark session, to use all cores."""

    def run_and_validate_job(job, data_dir: str) -> None:
        with MODULE_LOCKS.get(job.__module__, nullcontext()):
            result_df = job(spark.newSession(), data_dir)
        assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_explain_output(result_df))
        assert_matches_sql(result_df, data_dir, EXPECTED_SQL_BY_JOB[job])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    yield {
        (job, tables): pool.submit(
            run_and_validate_job, job, request.getfixturevalue(tables)
        )
        for job, tables in ((case["job"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(outcomes, job, tables):
    needs_statement = job in (
        time_travel.orders_before_statement,
        time_travel.undo_statement,
    )
    if needs_statement and tables == "empty_dir":
        with pytest.raises(LookupError, match="no statement"):
            outcomes[job, tables].result()
    else:
        outcomes[job, tables].result()
