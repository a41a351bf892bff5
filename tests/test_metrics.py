"""Metric windows, roll-ups and alarm rules on made-up metric points."""

import datetime as dt

from airq import schemas
from airq.operators import metrics as M

T0 = dt.datetime(2024, 3, 10, 0, 0, tzinfo=dt.timezone.utc)


def points(spark, rows):
    data = [
        (T0 + dt.timedelta(minutes=m), ns, entity, metric, run_id, value, T0 + dt.timedelta(minutes=m, seconds=5))
        for m, ns, entity, metric, run_id, value in rows
    ]
    return spark.createDataFrame(data, schemas.METRICS)


def test_alarm_needs_consecutive_breaching_periods(spark):
    minutes = (1, 6, 11, 21, 26, 36)
    df = points(spark, [(m, "functions", "f", "errors", None, 1.0) for m in minutes])
    alarms = M.threshold_alarms(M.period_sums(df)).collect()
    assert [(a.period_start.astimezone(dt.timezone.utc), a.period_end.astimezone(dt.timezone.utc)) for a in alarms] == [
        (T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=15))
    ]
    incidents = M.alarm_incidents(M.period_sums(df)).collect()
    assert [(i.periods, i.peak_sum) for i in incidents] == [(3, 1.0)]


def test_single_period_rules_and_null_values(spark):
    rows = [
        (1, "etl_jobs", "j", "cpu_system_load", "ALL", 0.5),
        (2, "etl_jobs", "j", "cpu_system_load", "r1", 0.4),
        (7, "etl_jobs", "j", "cpu_system_load", "ALL", None),
        (12, "etl_jobs", "j", "failed_tasks", "r1", 1.0),
        (13, "functions", "f", "concurrent_executions", None, 499.0),
    ]
    alarms = sorted((a.metric, a.period_sum) for a in M.threshold_alarms(M.period_sums(points(spark, rows))).collect())
    assert alarms == [("cpu_system_load", 0.9), ("failed_tasks", 1.0)]


def test_windowed_stats_and_outcomes(spark):
    rows = [
        (0, "functions", "f", "duration_ms", None, 10.0),
        (0, "functions", "f", "duration_ms", None, None),
        (0, "functions", "f", "duration_ms", None, 30.0),
        (1, "custom", "all_jobs", "jobs_failed", None, 2.0),
        (2, "custom", "all_jobs", "jobs_succeeded", None, 5.0),
    ]
    df = points(spark, rows)
    w = M.windowed_stats(M.function_points(df)).first()
    assert (w.points, w.sum_value, w.max_value, w.avg_value) == (3, 40.0, 30.0, 20.0)
    t = M.outcome_totals(df).first()
    assert (t.failed_jobs, t.succeeded_jobs, t.total_jobs) == (2.0, 5.0, 7.0)
    empty = M.outcome_totals(df.limit(0)).first()
    assert (empty.failed_jobs, empty.succeeded_jobs, empty.total_jobs) == (0.0, 0.0, 0.0)


def test_weekly_periods_start_on_thursday(spark):
    df = points(spark, [(0, "etl_jobs", "j", "bytes_read", "ALL", 5.0), (0, "etl_jobs", "j", "bytes_read", "r9", 7.0)])
    row = M.job_rollup(df).first()
    start = row.window_start.astimezone(dt.timezone.utc)
    assert start.weekday() == 3 and row.bytes_read == 5.0 and row.elapsed_ms is None


def test_error_rate(spark):
    rows = [
        (0, "functions", "f", "invocations", None, 10.0),
        (1, "functions", "f", "errors", None, 2.0),
        (2, "functions", "g", "errors", None, 1.0),
    ]
    got = {r.entity: (r.invocations, r.errors, r.error_rate) for r in M.error_rate_daily(points(spark, rows)).collect()}
    assert got == {"f": (10.0, 2.0, 0.2), "g": (0.0, 1.0, None)}


def test_recent_keeps_the_last_seven_days(spark):
    rows = [(0, "functions", "f", "invocations", None, 1.0), (60 * 24 * 8, "functions", "f", "invocations", None, 1.0)]
    assert M.recent(points(spark, rows), 7).count() == 1
