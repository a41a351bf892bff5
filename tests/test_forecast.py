"""Forecasts beat the plain mean and never look at the days they forecast."""

import os

import pytest
from pyspark.sql import functions as F

from airq.operators import forecast
from airq.plans import analytics, inputs
from tests.compare import spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean_and_learns_from_earlier_days_only(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} input")
    found = analytics.city_pm25_forecast(spark, source)
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c)
    row = found.agg(error("forecast"), error("baseline"), F.min("forecast").alias("least"), F.count(F.lit(1)).alias("n"), F.count("forecast").alias("filled")).first()
    assert row.forecast <= row.baseline and row.least > 0 and row.n == row.filled > 0
    hourly = forecast.hourly_series(inputs.city_wide(spark, source))
    start = found.agg(F.min(F.to_date("hour_start"))).first()[0]
    other = forecast.forecast(hourly.withColumn("actual", F.when(F.to_date("hour_start") >= start, F.col("actual") * 7 + 1).otherwise(F.col("actual"))))
    columns = ["city", "hour_start", "baseline", "forecast"]
    same = lambda df: [(c, h, round(b, 6), round(f, 6)) for c, h, b, f in spark_rows(df, columns)]
    assert sorted(same(other)) == sorted(same(found))


def test_plain_means_and_missing_history(spark):
    rows = [("A", "2024-03-01 05:00", 10.0), ("A", "2024-03-01 06:00", 20.0), ("A", "2024-03-09 05:00", 1.0), ("B", "2024-03-09 07:00", 2.0)]
    frame = spark.createDataFrame(rows, "city string, hour_start string, actual double").withColumn("hour_start", F.col("hour_start").cast("timestamp_ntz"))
    found = {r.city: r for r in forecast.forecast(frame).collect()}
    assert found["A"].baseline == found["B"].baseline == 15.0 and 10 < found["B"].forecast < 20
    only = forecast.forecast(frame.where("hour_start > '2024-03-05'")).collect()
    assert len(only) == 2 and all(r.baseline is None and r.forecast is None for r in only)
    assert forecast.forecast(frame.limit(0)).count() == 0
