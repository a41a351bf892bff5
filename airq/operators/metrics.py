"""Windows, roll-ups and alarms over operational metric points.

Metric points are a long table (ts, namespace, entity, metric, run_id, value).
Periods are tumbling windows aligned to the epoch, so a 7-day period starts on
a Thursday.  Alarm rules work on per-period sums: a period breaches when its
sum is at or above the rule's threshold, and an alarm fires when the period
and the N - 1 periods just before it all breach.  Periods without points do
not breach, so adjacency is tested on time, not on row order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq import functions as AF
from airq.settings import ALARM_PERIOD_SECONDS, ALARM_RULES, JOB_ROLLUP_METRICS


def windowed_stats(points: DataFrame, period: str = "60 seconds") -> DataFrame:
    """Per entity, metric and period: points, sum, max and mean of non-null values."""
    return (
        points.groupBy("entity", "metric", F.window("ts", period).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.sum("value").alias("sum_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("avg_value"),
        )
        .select(
            "entity",
            "metric",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "points",
            "sum_value",
            "max_value",
            "avg_value",
        )
    )


def function_points(metrics: DataFrame) -> DataFrame:
    """Metric points of the helper functions."""
    return metrics.filter(F.col("namespace") == "functions")


def recent(points: DataFrame, days: int = 7) -> DataFrame:
    """Points no older than `days` before the latest point."""
    latest = points.agg(F.unix_micros(F.max("ts"))).first()[0]
    if latest is None:
        return points.limit(0)
    return points.filter(F.col("ts") >= F.timestamp_micros(F.lit(latest - days * 86_400_000_000)))


def job_rollup(metrics: DataFrame, names=JOB_ROLLUP_METRICS, period: str = "7 days") -> DataFrame:
    """Per job and period: sums of each metric of the all-runs series."""
    points = metrics.filter((F.col("namespace") == "etl_jobs") & (F.col("run_id") == "ALL"))
    wide = points.groupBy("entity", F.window("ts", period).alias("w")).pivot("metric", list(names)).agg(
        F.sum("value")
    )
    return wide.select(
        "entity",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[F.col(n).cast("double").alias(n) for n in names],
    )


def outcome_totals(metrics: DataFrame) -> DataFrame:
    """Failed jobs, successful jobs and their total over the whole history."""
    failed = F.coalesce(F.sum(F.when(F.col("metric") == "jobs_failed", F.col("value"))), F.lit(0.0))
    succeeded = F.coalesce(F.sum(F.when(F.col("metric") == "jobs_succeeded", F.col("value"))), F.lit(0.0))
    return (
        metrics.filter(F.col("metric").isin("jobs_failed", "jobs_succeeded"))
        .agg(failed.alias("failed_jobs"), succeeded.alias("succeeded_jobs"))
        .withColumn("total_jobs", F.col("failed_jobs") + F.col("succeeded_jobs"))
    )


def reporting_entities(metrics: DataFrame, namespace: str = "etl_jobs") -> DataFrame:
    """Distinct names of entities that reported a point, sorted."""
    return metrics.filter(F.col("namespace") == namespace).select("entity").distinct().orderBy("entity")


def _rule_columns(rules):
    threshold = F.lit(None).cast("double")
    periods = F.lit(None).cast("int")
    for metric, limit, n in rules:
        threshold = F.when(F.col("metric") == metric, F.lit(float(limit))).otherwise(threshold)
        periods = F.when(F.col("metric") == metric, F.lit(int(n))).otherwise(periods)
    return threshold, periods


def period_sums(metrics: DataFrame, rules=ALARM_RULES, seconds: int = ALARM_PERIOD_SECONDS) -> DataFrame:
    """Per entity, metric and period: the sum of non-null values of the rule metrics."""
    names = [m for m, _, _ in rules]
    return (
        metrics.filter(F.col("metric").isin(*names))
        .groupBy("entity", "metric", F.window("ts", f"{seconds} seconds").alias("w"))
        .agg(F.sum("value").alias("period_sum"))
        .select(
            "entity",
            "metric",
            F.col("w.start").alias("period_start"),
            F.col("w.end").alias("period_end"),
            "period_sum",
        )
    )


def breaching_periods(sums: DataFrame, rules=ALARM_RULES) -> DataFrame:
    """Periods whose sum is at or above the rule's threshold, with the rule's N."""
    threshold, periods = _rule_columns(rules)
    return (
        sums.withColumn("_threshold", threshold)
        .withColumn("_periods", periods)
        .filter(F.col("period_sum") >= F.col("_threshold"))
    )


def threshold_alarms(sums: DataFrame, rules=ALARM_RULES, seconds: int = ALARM_PERIOD_SECONDS) -> DataFrame:
    """Periods that breach together with the N - 1 periods just before them."""
    breaches = breaching_periods(sums, rules).withColumn("_t", F.unix_seconds("period_start"))
    longest = max(n for _, _, n in rules)
    frame = Window.partitionBy("entity", "metric").orderBy("_t").rangeBetween(-(longest - 1) * seconds, 0)
    # Breaching periods in the trailing frame; only those within N - 1 periods count.
    recent_starts = F.collect_list("_t").over(frame)
    in_reach = F.size(
        F.filter(recent_starts, lambda t: t >= F.col("_t") - (F.col("_periods") - 1) * seconds)
    )
    return (
        breaches.withColumn("_run", in_reach)
        .filter(F.col("_run") >= F.col("_periods"))
        .select("entity", "metric", "period_start", "period_end", "period_sum")
    )


def alarm_incidents(sums: DataFrame, rules=ALARM_RULES, seconds: int = ALARM_PERIOD_SECONDS) -> DataFrame:
    """Maximal runs of consecutive breaching periods at least N periods long."""
    breaches = breaching_periods(sums, rules).withColumn("_i", F.unix_seconds("period_start") / seconds)
    order = Window.partitionBy("entity", "metric").orderBy("_i")
    islands = breaches.withColumn("_island", F.col("_i") - F.row_number().over(order))
    return (
        islands.groupBy("entity", "metric", "_island")
        .agg(
            F.min("period_start").alias("incident_start"),
            F.max("period_end").alias("incident_end"),
            F.count(F.lit(1)).alias("periods"),
            F.max("period_sum").alias("peak_sum"),
            F.first("_periods").alias("_n"),
        )
        .filter(F.col("periods") >= F.col("_n"))
        .select("entity", "metric", "incident_start", "incident_end", "periods", "peak_sum")
    )


def error_rate_daily(metrics: DataFrame) -> DataFrame:
    """Per function and UTC day: invocations, errors and their ratio."""
    rows = function_points(metrics).filter(F.col("metric").isin("invocations", "errors"))
    inv = F.coalesce(F.sum(F.when(F.col("metric") == "invocations", F.col("value"))), F.lit(0.0))
    err = F.coalesce(F.sum(F.when(F.col("metric") == "errors", F.col("value"))), F.lit(0.0))
    return (
        rows.groupBy("entity", AF.utc_date("ts").alias("day"))
        .agg(inv.alias("invocations"), err.alias("errors"))
        .withColumn(
            "error_rate",
            F.when(F.col("invocations") != 0, F.col("errors") / F.col("invocations")),
        )
    )


def duration_quantiles_daily(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per function and UTC day: approximate median, 90th and 99th percentile of duration."""
    rows = function_points(metrics).filter((F.col("metric") == "duration_ms") & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("entity", AF.utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("points"), q.alias("q"))
        .select("entity", "day", "points", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def deduplicate_points(metrics: DataFrame) -> DataFrame:
    """One row per distinct point, with its earliest receipt."""
    keys = ["ts", "namespace", "entity", "metric", "run_id", "value"]
    return metrics.groupBy(*keys).agg(F.min("received_at").alias("received_at"))
