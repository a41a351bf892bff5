"""The streaming jobs.

Each `start_*` function starts a query and returns it; each `*_result`
function reads what the query has produced so far.  The `run_*` functions
start a query, wait until it has processed all available input, and return
the result, which is how a scheduled run uses them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq import functions as AF
from airq import schemas
from airq.operators import enrich, metrics, readings, uploads
from airq.sources.files import rebalance
from airq.streaming import partials
from airq.streaming.sources import readings_stream, table_stream


def _file_sink(df: DataFrame, path: str, checkpoint: str, keys=schemas.DATE_PARTITIONS, available_now=True, name=None):
    writer = (
        rebalance(df, keys).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .partitionBy(*keys)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest(readings_stream: DataFrame, countries: DataFrame, path: str, checkpoint: str, **kw):
    """Clean arriving readings, attach their country and append them to the
    date-partitioned curated table.  Late readings go to their own date."""
    curated = enrich.curate(readings.clean(readings_stream), countries)
    return _file_sink(curated, path, checkpoint, **kw)


def start_incoherent(readings_stream: DataFrame, path: str, checkpoint: str, **kw):
    """Append arriving rejected readings to the date-partitioned reject table."""
    return _file_sink(readings.incoherent(readings_stream), path, checkpoint, **kw)


def curated_result(spark: SparkSession, path: str) -> DataFrame:
    """The curated rows the ingest stream has written so far."""
    return spark.read.schema(schemas.CURATED_TABLE).parquet(path).select(*schemas.CURATED_COLUMNS)


def reject_result(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows the reject stream has written so far."""
    return spark.read.schema(schemas.CLEAN_TABLE).parquet(path).select(*schemas.CLEAN_COLUMNS)


# Hourly maxima of the tracked pollutants per city.

HOURLY_KEYS = ("city", "year", "month", "day", "hour")
HOURLY_PARTIAL = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("pm25_max", T.DoubleType()),
        T.StructField("co_max", T.DoubleType()),
        T.StructField("so2_max", T.DoubleType()),
    ]
)


def hourly_max(raw: DataFrame) -> DataFrame:
    """Per city and wall-clock hour: the largest PM2.5, CO and SO2 (ppm) of clean readings."""
    # The wall clock is parsed once for each row, and only the hours that are left are taken apart.
    rows = readings.clean(raw).select("city", "parameter", "value", "unit", AF.wall_clock("local_time").alias("wall"))
    ppm = AF.to_ppm("parameter", "value", "unit")
    largest = rows.groupBy("city", F.to_date("wall").alias("date"), F.hour("wall").alias("hour")).agg(
        F.max(F.when(F.col("parameter") == "pm25", F.col("value"))).alias("pm25_max"),
        F.max(F.when(F.col("parameter") == "co", ppm)).alias("co_max"),
        F.max(F.when(F.col("parameter") == "so2", ppm)).alias("so2_max"),
    )
    return largest.select(
        "city", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        "hour", "pm25_max", "co_max", "so2_max",
    )


def start_city_hourly_max(readings_stream: DataFrame, path: str, checkpoint: str, **kw):
    """Keep hourly maxima per city as reading files arrive."""
    return partials.start(readings_stream, hourly_max, path, checkpoint, **kw)


def merge_hourly(parts: DataFrame) -> DataFrame:
    """Merge hourly-maximum partials into one row per city and hour."""
    return parts.groupBy(*HOURLY_KEYS).agg(
        F.max("pm25_max").alias("pm25_max"), F.max("co_max").alias("co_max"), F.max("so2_max").alias("so2_max")
    )


def city_hourly_max_result(spark: SparkSession, path: str) -> DataFrame:
    """Current hourly maxima per city."""
    return merge_hourly(partials.read(spark, path, HOURLY_PARTIAL))


# One-minute windows of function metrics.

WINDOW_PARTIAL = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("points", T.LongType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("values", T.LongType()),
    ]
)


def minute_partials(points: DataFrame) -> DataFrame:
    """One-minute partial statistics of the function metrics of a batch."""
    rows = metrics.function_points(points)
    return rows.groupBy("entity", "metric", F.window("ts", "60 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("value").alias("sum_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("values"),
    ).select(
        "entity", "metric", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "points", "sum_value", "max_value", "values",
    )


def start_metric_windows(metrics_stream: DataFrame, path: str, checkpoint: str, **kw):
    """Keep one-minute statistics of function metrics as points arrive."""
    return partials.start(metrics_stream, minute_partials, path, checkpoint, **kw)


def merge_minutes(parts: DataFrame) -> DataFrame:
    """Merge one-minute partials into one row per function, metric and minute."""
    return parts.groupBy("entity", "metric", "window_start", "window_end").agg(
        F.sum("points").alias("points"),
        F.sum("sum_value").alias("sum_value"),
        F.max("max_value").alias("max_value"),
        F.sum("values").alias("values"),
    )


def metric_windows_result(spark: SparkSession, path: str) -> DataFrame:
    """Current one-minute statistics with their means."""
    merged = merge_minutes(partials.read(spark, path, WINDOW_PARTIAL))
    return merged.select(
        "entity", "metric", "window_start", "window_end", "points", "sum_value", "max_value",
        F.when(F.col("values") > 0, F.col("sum_value") / F.col("values")).alias("avg_value"),
    )


# Alarm rules over five-minute sums.

PERIOD_PARTIAL = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("period_sum", T.DoubleType()),
    ]
)


def start_threshold_alarms(metrics_stream: DataFrame, path: str, checkpoint: str, **kw):
    """Keep five-minute sums of the alarm metrics as points arrive."""
    return partials.start(metrics_stream, metrics.period_sums, path, checkpoint, **kw)


def merge_periods(parts: DataFrame) -> DataFrame:
    """Merge period-sum partials into one row per entity, metric and period."""
    return parts.groupBy("entity", "metric", "period_start", "period_end").agg(
        F.sum("period_sum").alias("period_sum")
    )


def period_sums_result(spark: SparkSession, path: str) -> DataFrame:
    """Current five-minute sums of the alarm metrics."""
    return merge_periods(partials.read(spark, path, PERIOD_PARTIAL))


def threshold_alarms_result(spark: SparkSession, path: str) -> DataFrame:
    """Periods in which an alarm rule fires, from the current sums."""
    return metrics.threshold_alarms(period_sums_result(spark, path))


# Upload notifications to the list of files to process.

TRIGGER_PARTIAL = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("first_received_at", T.TimestampType()),
        T.StructField("deliveries", T.LongType()),
    ]
)


def start_upload_triggers(events_stream: DataFrame, path: str, checkpoint: str, **kw):
    """Count deliveries of triggering keys per micro-batch."""
    return partials.start(events_stream, uploads.trigger_files, path, checkpoint, **kw)


def start_new_files(events_stream: DataFrame, path: str, checkpoint: str, available_now=True, name=None):
    """Emit each triggering key once, whatever the redeliveries (keyed de-duplication)."""
    new_files = uploads.triggering_records(events_stream).dropDuplicates(["bucket", "object_key"])
    writer = (
        new_files.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_triggers(parts: DataFrame) -> DataFrame:
    """Merge delivery-count partials into one row per triggering key."""
    return parts.groupBy("bucket", "object_key").agg(
        F.min("first_received_at").alias("first_received_at"), F.sum("deliveries").alias("deliveries")
    )


def upload_triggers_result(spark: SparkSession, path: str) -> DataFrame:
    """Current triggering keys with first delivery and delivery count."""
    return merge_triggers(partials.read(spark, path, TRIGGER_PARTIAL))


# Layout and merge of each kind of partial, for compaction.
PARTIALS = {
    "city_hourly_max": (HOURLY_PARTIAL, merge_hourly),
    "metric_windows": (WINDOW_PARTIAL, merge_minutes),
    "threshold_alarms": (PERIOD_PARTIAL, merge_periods),
    "upload_triggers": (TRIGGER_PARTIAL, merge_triggers),
}


def compact_partials(spark: SparkSession, path: str, kind: str) -> int:
    """Merge the stored partials of a job into one generation (see `partials`)."""
    schema, merge = PARTIALS[kind]
    return partials.compact(spark, path, schema, merge)


# Scheduled runs: process everything that has landed, then return the result.


def run_ingest(spark, landing, countries, path, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Ingest everything that has landed into the curated table; returns its rows."""
    stream = readings_stream(spark, landing, max_files_per_trigger)
    start_ingest(stream, countries, path, checkpoint).awaitTermination()
    return curated_result(spark, path)


def run_incoherent(spark, landing, path, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Append everything that has landed to the reject table; returns its rows."""
    stream = readings_stream(spark, landing, max_files_per_trigger)
    start_incoherent(stream, path, checkpoint).awaitTermination()
    return reject_result(spark, path)


def run_city_hourly_max(spark, landing, path, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Process everything that has landed; returns the hourly maxima."""
    stream = readings_stream(spark, landing, max_files_per_trigger)
    start_city_hourly_max(stream, path, checkpoint).awaitTermination()
    return city_hourly_max_result(spark, path)


def run_metric_windows(spark, landing, path, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Process every landed metric file; returns the one-minute statistics."""
    stream = table_stream(spark, landing, "metrics", max_files_per_trigger)
    start_metric_windows(stream, path, checkpoint).awaitTermination()
    return metric_windows_result(spark, path)


def run_threshold_alarms(spark, landing, path, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Process every landed metric file; returns the firing periods."""
    stream = table_stream(spark, landing, "metrics", max_files_per_trigger)
    start_threshold_alarms(stream, path, checkpoint).awaitTermination()
    return threshold_alarms_result(spark, path)


def run_upload_triggers(spark, landing, path, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Count deliveries per triggering key and emit each new key once;
    returns the delivery counts."""
    stream = table_stream(spark, landing, "upload_events", max_files_per_trigger)
    counts = start_upload_triggers(stream, path + "/deliveries", checkpoint + "/deliveries")
    new_files = start_new_files(stream, path + "/new_files", checkpoint + "/new_files")
    counts.awaitTermination()
    new_files.awaitTermination()
    return upload_triggers_result(spark, path + "/deliveries")


def new_files_result(spark: SparkSession, path: str) -> DataFrame:
    """Triggering keys emitted once each by the new-file stream."""
    return spark.read.parquet(path + "/new_files")
