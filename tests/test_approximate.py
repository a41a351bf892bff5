"""Approximate aggregates stay within their error bounds of the exact answer."""

import math
import os

import pytest
from pyspark.sql import functions as F

from airq.plans import analytics, inputs, metrics, stations
from airq.sources import tables


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _ranks_ok(values, q, fraction):
    n = len(values)
    ordered = sorted(values)
    target = math.ceil(fraction * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
    return any(abs(r - target) <= slack for r in ranks)


def test_distinct_stations_within_ten_percent(spark, source):
    approx = {(r.country, r.day): r.stations_approx for r in stations.approx_distinct_stations(spark, source).collect()}
    raw = tables.read_measurements(spark, source)
    from airq import functions as AF

    exact = (
        raw.select("country", "location", AF.utc_date(AF.utc_instant("utc")).alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("country", "day")
        .agg(F.count_distinct("location").alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.country, r.day)] - r.n) <= max(1, 0.1 * r.n)


def test_monthly_quantiles_within_rank_bound(spark, source):
    got = stations.city_monthly_pm25_quantiles(spark, source).collect()
    clean = inputs.clean_rows(spark, source).filter(F.col("parameter") == "pm25")
    groups = {}
    for r in clean.select("city", "year", "month", "value").collect():
        groups.setdefault((r.city, r.year, r.month), []).append(r.value)
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.city, r.year, r.month)]
        assert r.readings == len(values)
        for fraction, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _ranks_ok(values, q, fraction)


def test_duration_quantiles_within_rank_bound(spark, source):
    got = metrics.duration_quantiles_daily(spark, source).collect()
    from airq import functions as AF

    rows = (
        tables.read_metrics(spark, source)
        .filter((F.col("namespace") == "functions") & (F.col("metric") == "duration_ms") & F.col("value").isNotNull())
        .select("entity", AF.utc_date("ts").alias("day"), "value")
        .collect()
    )
    groups = {}
    for r in rows:
        groups.setdefault((r.entity, r.day), []).append(r.value)
    assert len(got) == len(groups)
    for r in got:
        for fraction, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _ranks_ok(groups[(r.entity, r.day)], q, fraction)


def test_gas_stats_agree_with_exact_form(spark, source):
    approx = {(r.city, r.year, r.month, r.day): r for r in analytics.top_city_gas_stats(spark, source).collect()}
    exact = {(r.city, r.year, r.month, r.day): r for r in analytics.top_city_gas_stats_exact(spark, source).collect()}
    assert approx.keys() == exact.keys()
    for key, a in approx.items():
        e = exact[key]
        assert a.mode_co == e.distinct_co and a.mode_so2 == e.distinct_so2
        assert math.isclose(a.mean_co, e.mean_co, rel_tol=1e-9, abs_tol=1e-12)
