"""Check that every deterministic job returns the same result as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql, physical_plan
from wardlens import jobs
from wardlens.plans import examples
from wardlens.plans.care import sql as care
from wardlens.plans.events import sql as events
from wardlens.plans.ingest import sql as ingest
from wardlens.plans.network import sql as network
from wardlens.plans.presence import sql as presence
from wardlens.plans.quality import sql as quality
from wardlens.plans.reports import sql as reports
from wardlens.plans.scope import sql as scope
from wardlens.plans.visits import sql as visits
from wardlens.streaming import sql as streaming

MODULES = (
    scope,
    visits,
    reports,
    care,
    events,
    presence,
    network,
    quality,
    ingest,
    streaming,
)
REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in jobs.__all__
    if hasattr(module, name.upper())
}


def assert_job_matches_sql(name, session, folder):
    result_df = (getattr(examples, name, None) or getattr(jobs, name))(session, folder)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan(result_df)
    return assert_matches_sql(result_df, folder, REFERENCE_QUERIES[name])


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, small_data, messy_data, empty_data):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    inputs = {
        "usual": (spark, small_data),
        "messy": (strained, messy_data),
        "empty": (spark, empty_data),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_the_job_equals_its_statement
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(assert_job_matches_sql, name, *inputs[tables])
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "messy", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_the_job_equals_its_statement(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "empty"
