"""Percentiles from merged daily summaries lie within their bound, and areas are read from few rows."""

import bisect
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from airq import functions as AF
from airq.operators import places
from airq.plans import inputs, stations


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trailing_percentiles_are_within_one_percent(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} input")
    rows = inputs.clean_rows(spark, source).where("city is not null and year is not null")
    days: dict[tuple, list[float]] = {}
    for r in rows.select("city", "parameter", F.make_date("year", "month", "day").alias("date"), AF.to_ppm("parameter", "value", "unit").alias("x")).collect():
        days.setdefault((r.city, r.parameter, r.date), []).append(r.x)
    found = stations.city_trailing_percentiles(spark, source).collect()
    assert {(r.city, r.parameter, r.date) for r in found} == set(days) and len(found) == len(days)
    for r in found:
        values = sorted(x for back in range(28) for x in days.get((r.city, r.parameter, r.date - dt.timedelta(days=back)), ()))
        assert r.readings == len(values)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.98, r.p98)):
            wanted, slack = math.ceil(share * len(values)), max(1, 0.01 * len(values))
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert first <= last and first - slack <= wanted <= last + slack


def test_neighbours_are_close_on_the_curve(spark):
    # Each quarter of the map is one unbroken part of the curve.
    rows = [(float(lat), float(lon)) for lat in range(-90, 91, 15) for lon in range(-180, 181, 15)] + [(None, 1.0)]
    found = spark.createDataFrame(rows, "latitude double, longitude double").withColumn("cell", places.cell_order()).collect()
    quarter = 1 << (2 * places.BITS - 2)
    assert all(r.cell // quarter == 2 * (r.latitude >= 0) + (r.longitude >= 0) for r in found if r.latitude is not None)
    assert found[-1].cell is None
