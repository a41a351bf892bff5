"""Jobs over operational metrics: one-minute windows, weekly job roll-ups,
outcome totals, reporting entities, alarms, incidents, error rates, duration
quantiles and de-duplicated points."""

from pyspark.sql import DataFrame, SparkSession

from airq.operators import metrics as M
from airq.sources import tables


def metric_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per function, metric and minute over the last seven days: points, sum, max and mean."""
    points = M.recent(M.function_points(tables.read_metrics(spark, source_dir)), 7)
    return M.windowed_stats(points, "60 seconds")


def job_weekly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per data job and seven-day period: sums of the all-runs series."""
    return M.job_rollup(tables.read_metrics(spark, source_dir))


def job_outcome_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed, successful and total jobs over the whole history."""
    return M.outcome_totals(tables.read_metrics(spark, source_dir))


def list_reporting_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted names of the data jobs that reported a metric point."""
    return M.reporting_entities(tables.read_metrics(spark, source_dir))


def threshold_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a default alarm rule fires."""
    return M.threshold_alarms(M.period_sums(tables.read_metrics(spark, source_dir)))


def alarm_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive breaching periods, with start, end and peak."""
    return M.alarm_incidents(M.period_sums(tables.read_metrics(spark, source_dir)))


def function_error_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily invocations, errors and error rate per function."""
    return M.error_rate_daily(tables.read_metrics(spark, source_dir))


def duration_quantiles_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of function duration per day."""
    return M.duration_quantiles_daily(tables.read_metrics(spark, source_dir))


def metrics_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric points with repeated deliveries removed, keeping the earliest receipt."""
    return M.deduplicate_points(tables.read_metrics(spark, source_dir))


# Reference queries (DuckDB) stating what each job returns.

METRIC_WINDOWS_SQL = """
WITH points AS (SELECT * FROM metrics WHERE namespace = 'functions'),
cut AS (SELECT to_timestamp(epoch(max(ts)) - 604800) AS since FROM points)
SELECT entity, metric, to_timestamp(60 * floor(epoch(ts) / 60)) AS window_start,
       to_timestamp(60 * floor(epoch(ts) / 60) + 60) AS window_end,
       count(*) AS points, sum(value) AS sum_value, max(value) AS max_value, avg(value) AS avg_value
FROM points, cut WHERE ts >= since GROUP BY 1, 2, 3, 4"""

JOB_WEEKLY_ROLLUP_SQL = """
WITH points AS (
  SELECT *, to_timestamp(604800 * floor(epoch(ts) / 604800)) AS window_start
  FROM metrics WHERE namespace = 'etl_jobs' AND run_id = 'ALL'
)
SELECT entity, window_start, to_timestamp(epoch(window_start) + 604800) AS window_end,
       sum(value) FILTER (WHERE metric = 'bytes_read') AS bytes_read,
       sum(value) FILTER (WHERE metric = 'bytes_written') AS bytes_written,
       sum(value) FILTER (WHERE metric = 'elapsed_ms') AS elapsed_ms,
       sum(value) FILTER (WHERE metric = 'completed_tasks') AS completed_tasks,
       sum(value) FILTER (WHERE metric = 'failed_tasks') AS failed_tasks,
       sum(value) FILTER (WHERE metric = 'active_executors') AS active_executors,
       sum(value) FILTER (WHERE metric = 'cpu_system_load') AS cpu_system_load
FROM points GROUP BY 1, 2"""

JOB_OUTCOME_TOTALS_SQL = """
SELECT coalesce(sum(value) FILTER (WHERE metric = 'jobs_failed'), 0)::DOUBLE AS failed_jobs,
       coalesce(sum(value) FILTER (WHERE metric = 'jobs_succeeded'), 0)::DOUBLE AS succeeded_jobs,
       (coalesce(sum(value) FILTER (WHERE metric = 'jobs_failed'), 0)
        + coalesce(sum(value) FILTER (WHERE metric = 'jobs_succeeded'), 0))::DOUBLE AS total_jobs
FROM metrics"""

LIST_REPORTING_ENTITIES_SQL = """
SELECT DISTINCT entity FROM metrics WHERE namespace = 'etl_jobs' ORDER BY entity"""

# Alarm rules and 300-second period sums, as CTEs `rules` and `sums`.
PERIOD_SUMS_SQL = """
rules(metric, threshold, periods) AS (
  VALUES ('concurrent_executions', 500.0::DOUBLE, 3), ('errors', 1.0::DOUBLE, 3),
         ('failed_tasks', 1.0::DOUBLE, 1), ('cpu_system_load', 0.8::DOUBLE, 1)
),
sums AS (
  SELECT m.entity, m.metric, to_timestamp(300 * floor(epoch(m.ts) / 300)) AS period_start,
         to_timestamp(300 * floor(epoch(m.ts) / 300) + 300) AS period_end, sum(m.value) AS period_sum
  FROM metrics m WHERE m.metric IN (SELECT metric FROM rules) GROUP BY 1, 2, 3, 4
),
breaches AS (
  SELECT s.*, r.periods FROM sums s JOIN rules r USING (metric) WHERE s.period_sum >= r.threshold
)"""

THRESHOLD_ALARMS_SQL = "WITH " + PERIOD_SUMS_SQL + """
SELECT b.entity, b.metric, b.period_start, b.period_end, b.period_sum
FROM breaches b
WHERE (SELECT count(*) FROM breaches p
       WHERE p.entity = b.entity AND p.metric = b.metric
         AND epoch(p.period_start) > epoch(b.period_start) - 300 * b.periods
         AND p.period_start <= b.period_start) = b.periods"""

ALARM_INCIDENTS_SQL = "WITH " + PERIOD_SUMS_SQL + """,
islands AS (
  SELECT *, epoch(period_start) / 300 - row_number() OVER (PARTITION BY entity, metric ORDER BY period_start) AS island
  FROM breaches
)
SELECT entity, metric, min(period_start) AS incident_start, max(period_end) AS incident_end,
       count(*) AS periods, max(period_sum) AS peak_sum
FROM islands GROUP BY entity, metric, island HAVING count(*) >= min(periods)"""

FUNCTION_ERROR_RATE_DAILY_SQL = """
WITH daily AS (
  SELECT entity, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         coalesce(sum(value) FILTER (WHERE metric = 'invocations'), 0)::DOUBLE AS invocations,
         coalesce(sum(value) FILTER (WHERE metric = 'errors'), 0)::DOUBLE AS errors
  FROM metrics WHERE namespace = 'functions' AND metric IN ('invocations', 'errors') GROUP BY 1, 2
)
SELECT *, CASE WHEN invocations <> 0 THEN errors / invocations END AS error_rate FROM daily"""

METRICS_DEDUPLICATED_SQL = """
SELECT ts, namespace, entity, metric, run_id, value, min(received_at) AS received_at
FROM metrics GROUP BY 1, 2, 3, 4, 5, 6"""
