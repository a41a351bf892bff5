"""Streaming jobs resume from their checkpoint and end equal to the batch jobs.

The landing files are written by the test from made-up readings, in two
deliveries; the job is run once after each, which is a stop and a restart.
"""

import csv
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from airq import functions as AF
from airq import schemas
from airq.functions.readings import WALL_CLOCK_PATTERN
from airq.operators import enrich, metrics, readings, uploads
from airq.sources import tables as T
from airq.streaming import jobs
from tests.compare import _close, spark_rows
from tests.rows import DEFAULT, countries


def _rows(day, n, late=False):
    out = []
    for i in range(n):
        hour = i % 24
        local_day = day - dt.timedelta(days=3) if late and i % 5 == 0 else day
        out.append(
            {
                **DEFAULT,
                "location": f'Station {i % 3}, "quoted"',
                "city": ("Alpha", "Beta", None)[i % 3],
                "country": ("AA", "NA", "zz")[i % 3],
                "local": f"{local_day.isoformat()}T{hour:02d}:00:00+03:00",
                "parameter": ("pm25", "co", "so2", "o3")[i % 4],
                "value": ("12.5", "-1", " 3", "NaN", "0", "800")[i % 6],
                "unit": ("µg/m³", "ppm")[i % 2],
            }
        )
    return out


def _write_csv(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
        writer = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        writer.writerow(schemas.READING_FILE_COLUMNS)
        for r in rows:
            writer.writerow(["" if r[c] is None else r[c] for c in schemas.READING_FILE_COLUMNS])


def test_ingest_resumes_and_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(base, "landing")
    day1, day2 = dt.date(2024, 3, 30), dt.date(2024, 4, 2)
    first = _rows(day1, 40)
    second = _rows(day2, 30, late=True)
    _write_csv(os.path.join(landing, "ingest/readings/2024/03/30"), "feed-1.csv", first)
    _write_csv(os.path.join(landing, "ingest/readings/2024/03/30"), "feed-2.csv.tmp", second)
    dims = countries(spark)
    out, checkpoint = os.path.join(base, "curated"), os.path.join(base, "checkpoint")

    jobs.run_ingest(spark, landing, dims, out, checkpoint, max_files_per_trigger=1)
    assert jobs.curated_result(spark, out).count() == readings.clean(T.read_readings_csv(spark, landing)).count()

    _write_csv(os.path.join(landing, "ingest/readings/2024/04/02"), "feed-3.csv", second)
    _write_csv(os.path.join(landing, "ingest/readings/2024/04/02"), "feed-4.csv", first[:7])
    result = jobs.run_ingest(spark, landing, dims, out, checkpoint, max_files_per_trigger=1)
    again = jobs.run_ingest(spark, landing, dims, out, checkpoint, max_files_per_trigger=1)

    batch = enrich.curate(readings.clean(T.read_readings_csv(spark, landing)), dims)
    want = spark_rows(batch, list(schemas.CURATED_COLUMNS))
    assert spark_rows(result, list(schemas.CURATED_COLUMNS)) == want
    assert spark_rows(again, list(schemas.CURATED_COLUMNS)) == want
    late_dates = {(r.month, r.day) for r in result.filter(F.col("local_time").startswith("2024-03-30")).collect()}
    assert late_dates == {(3, 30)}


def test_reject_and_hourly_streams_equal_batch(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(base, "landing")
    _write_csv(os.path.join(landing, "a"), "f1.csv", _rows(dt.date(2024, 3, 30), 48))
    _write_csv(os.path.join(landing, "b"), "f2.csv", _rows(dt.date(2024, 3, 31), 48, late=True))
    raw = T.read_readings_csv(spark, landing)

    rejects = jobs.run_incoherent(spark, landing, os.path.join(base, "r"), os.path.join(base, "rc"), 1)
    assert spark_rows(rejects, list(schemas.CLEAN_COLUMNS)) == spark_rows(readings.incoherent(raw), list(schemas.CLEAN_COLUMNS))

    hourly = jobs.run_city_hourly_max(spark, landing, os.path.join(base, "h"), os.path.join(base, "hc"), 1)
    cols = list(jobs.HOURLY_KEYS) + ["pm25_max", "co_max", "so2_max"]
    assert spark_rows(hourly, cols) == spark_rows(jobs.hourly_max(raw), cols)


def test_metric_and_upload_streams_equal_batch(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    pts = [
        (t0 + dt.timedelta(minutes=m), "functions", "f", metric, None, v, t0 + dt.timedelta(minutes=m + lag))
        for m, metric, v, lag in [
            (1, "errors", 1.0, 0), (6, "errors", 1.0, 0), (11, "errors", 1.0, 300),
            (12, "errors", None, 0), (21, "duration_ms", 5.0, 0), (21, "duration_ms", 7.0, 0),
        ]
    ]
    df = spark.createDataFrame(pts, schemas.METRICS)
    landing = os.path.join(base, "metrics")
    df.filter(F.col("received_at") < t0 + dt.timedelta(hours=1)).write.parquet(landing + "/early")
    df.filter(F.col("received_at") >= t0 + dt.timedelta(hours=1)).write.parquet(landing + "/late")

    windows = jobs.run_metric_windows(spark, landing, base + "/w", base + "/wc", 1)
    cols = ["entity", "metric", "window_start", "points", "sum_value", "max_value", "avg_value"]
    got, want = spark_rows(windows, cols), spark_rows(metrics.windowed_stats(metrics.function_points(df)), cols)
    assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))

    alarms = jobs.run_threshold_alarms(spark, landing, base + "/a", base + "/ac", 1)
    assert spark_rows(alarms) == spark_rows(metrics.threshold_alarms(metrics.period_sums(df)))

    body = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"ingest/readings/2024/03/10/x.csv"}}}]}'
    ev = spark.createDataFrame(
        [("m1", t0, body), ("m1", t0 + dt.timedelta(hours=5), body), ("m2", t0, body[:30])], schemas.UPLOAD_EVENTS
    )
    ev.limit(1).write.parquet(base + "/events/1")
    ev.subtract(ev.limit(1)).write.parquet(base + "/events/2")
    triggers = jobs.run_upload_triggers(spark, base + "/events", base + "/t", base + "/tc", 1)
    assert spark_rows(triggers) == spark_rows(uploads.trigger_files(ev))
    assert jobs.new_files_result(spark, base + "/t").count() == 1


def test_compacted_partials_give_the_same_result(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(base, "landing")
    for i in range(3):
        _write_csv(os.path.join(landing, f"d{i}"), "f.csv", _rows(dt.date(2024, 3, 28 + i), 30, late=True))
    path, checkpoint = os.path.join(base, "h"), os.path.join(base, "hc")
    first = spark_rows(jobs.run_city_hourly_max(spark, landing, path, checkpoint, 1))
    assert jobs.compact_partials(spark, path, "city_hourly_max") >= 0
    assert spark_rows(jobs.city_hourly_max_result(spark, path)) == first
    _write_csv(os.path.join(landing, "d9"), "f.csv", _rows(dt.date(2024, 4, 2), 30, late=True))
    after = spark_rows(jobs.run_city_hourly_max(spark, landing, path, checkpoint, 1))
    raw = T.read_readings_csv(spark, landing)
    cols = list(jobs.HOURLY_KEYS) + ["pm25_max", "co_max", "so2_max"]
    assert after == spark_rows(jobs.hourly_max(raw), cols)


def test_hourly_maxima_parse_the_wall_clock_once_for_each_row(spark):
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count(WALL_CLOCK_PATTERN)
    raw = spark.createDataFrame([DEFAULT], schemas.MEASUREMENTS)
    assert 0 < parses(jobs.hourly_max(raw)) <= parses(raw.select(AF.wall_clock("local").alias("wall")))
