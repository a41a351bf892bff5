"""Physical plan checks: the jobs stay in the JVM, join the country list by
broadcast, limit ranked groups early and read only the columns they use."""

import os

import pytest

from airq.plans import analytics, metrics, readings, stations, uploads


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


JOBS = [
    (module, name)
    for module in (analytics, readings, stations, metrics, uploads)
    for name in dir(module)
    if name.endswith("_SQL") and hasattr(module, name[:-4].lower())
]


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_evaluation(spark, source, module, name):
    plan = plan_of(getattr(module, name[:-4].lower())(spark, source))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_country_list_is_broadcast(spark, source):
    plan = plan_of(analytics.country_air_index(spark, source))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_limits_groups_before_ranking(spark, source):
    plan = plan_of(analytics.daily_top_cities(spark, source))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, source):
    df = metrics.job_outcome_totals(spark, source)
    plan = plan_of(df)
    assert "ReadSchema: struct<metric:string,value:double>" in plan
    assert "PushedFilters: [In(metric" in plan


@pytest.mark.parametrize("job", [analytics.top_city_gas_stats, analytics.top_city_gas_stats_exact])
def test_gas_statistics_pivot_once(spark, source, job):
    df = job(spark, source)
    df.collect()
    assert "ReusedExchange" in plan_of(df)


def test_air_index_has_no_nested_loop_join(spark, source):
    plan = plan_of(analytics.country_air_index(spark, source))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
