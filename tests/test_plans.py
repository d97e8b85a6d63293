"""Plan properties of the monitoring and preparation jobs: no cartesian or nested-loop
joins, no Python evaluation, and filters that reach the Parquet scan."""

import pytest

from flowsentry.plans import monitoring, preparation

JOBS = {
    name: getattr(module, name)
    for module in (monitoring, preparation)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name != "quarantine_bad_messages"
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pairs_or_python(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("name", ["recent_verdicts", "verdicts_since", "recent_class_counts", "zone_recent_class_counts"])
def test_time_filters_reach_the_scan(spark, data_root, name):
    plan = JOBS[name](spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThan" in plan or "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual" in plan
