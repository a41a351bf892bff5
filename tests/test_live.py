"""Streamed readings reach the table of the views, and each country's status follows it."""

import datetime as dt
import os
import tempfile

from airq.plans import tables
from airq.sources.tables import read_readings_csv
from airq.operators import enrich, readings
from airq.streaming import jobs, live
from airq.streaming.sources import readings_stream
from tests.compare import spark_rows
from tests.rows import DEFAULT, countries
from tests.test_streaming import _rows, _write_csv


def test_a_stop_between_both_streams_loses_and_repeats_nothing(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, state, checkpoint = (os.path.join(base, name) for name in ("landing", "curated", "latest", "checkpoint"))
    dims = countries(spark)
    run = lambda: live.run_live_status(spark, readings_stream(spark, landing, 1), dims, table, state, checkpoint)
    _write_csv(f"{landing}/1", "a.csv", _rows(dt.date(2024, 3, 30), 40))
    run()
    _write_csv(f"{landing}/2", "b.csv", _rows(dt.date(2024, 4, 2), 30, late=True))
    # Only the first stream gets to run before the stop.
    jobs.start_ingest(readings_stream(spark, landing, 1), dims, table, f"{checkpoint}/curated").awaitTermination()
    # A file of a batch that was never finished is no part of the table.
    spark.read.parquet(table).limit(1).drop("year", "month", "day").write.parquet(f"{table}/year=2024/month=4/day=9")
    _write_csv(f"{landing}/3", "c.csv", [{**DEFAULT, "local": "2024-04-02T23:30:00+03:00", "parameter": "pm25", "value": "56"}])
    status = run()
    batch = enrich.curate(readings.clean(read_readings_csv(spark, landing)), dims)
    stored = spark.table("airq." + tables.CURATED_TABLE)
    assert spark_rows(stored, batch.columns) == spark_rows(batch)
    assert spark_rows(run()) == spark_rows(status)
    assert spark.newSession().table("airq.query_2").count() > 0
    found = {r.country: (r.month, r.day, r.hour, r.pm25, r.status, r["index"]) for r in status.collect()}
    assert found["Alphaland"] == (4, 2, 23, 56.0, "HIGH", 3)
    latest = live.latest_hours(batch).collect()
    assert {r.country: (r.hour_start.month, r.hour_start.day, r.hour_start.hour, r.pm25) for r in latest} == {c: v[:4] for c, v in found.items()}
