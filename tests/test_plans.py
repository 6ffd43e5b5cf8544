"""Physical plans as a very large input would get them: no Python UDFs, no cartesian products,
and nested-loop joins only against one-row aggregates or fixed year lists."""

import inspect

import pytest

from koinonia import jobs

# Jobs that attach a one-row aggregate or a fixed list of years with a broadcast nested-loop join.
BOUNDED_NESTED_LOOP = {
    "cg_size_by_year", "cg_scheduled_pct", "cg_size_history", "training_engagement", "mcpp1_completion",
    "mcpp2_completion", "attendance_since_mark", "visitor_to_member_funnel",
}

# Jobs that write as a side effect are planned in their own tests.
WRITING = {"build_star", "land_raw_tables", "refresh_dashboards"}

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and name not in WRITING and name != "star_of")


@pytest.fixture(scope="module")
def large_input_planning(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_unbounded_product(spark, sf0001, large_input_planning, capsys, name):
    getattr(jobs, name)(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        assert name in BOUNDED_NESTED_LOOP
