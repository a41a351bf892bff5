"""Stored views and batches of requests, and stored tables that follow their input."""

import datetime as dt
import os
import tempfile

import pytest
from airq.plans import requests, tables
from airq.sources import catalog
from tests.rows import countries, readings


def test_any_text_can_be_requested(spark):
    session = spark.newSession()
    spark.sql("CREATE DATABASE IF NOT EXISTS airq")
    rows = requests.run_requests(session, {"nested one": "select array(1, 2) as a, 'x,\"y' as b", "none": "select 1 as n where false", "bad": "no query"}).collect()
    assert [(r.state, r["columns"], r["rows"]) for r in rows] == [("SUCCEEDED", ["a", "b"], 1), ("SUCCEEDED", ["n"], 0), ("FAILED", None, None)]
    assert [tuple(r) for r in spark.table("airq.result_nested_one").collect()] == [("[1,2]", 'x,"y')]


def test_stored_tables_follow_their_input(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    countries(spark).write.parquet(f"{base}/countries.parquet")
    jobs = {
        "dates": lambda: tables.curated_for_dates(spark, base, "2024-03-11", "2024-03-12"),
        "export": lambda: tables.export_view_csv(spark, base),
        "dataset": lambda: tables.publish_dataset(spark, base),
    }
    readings(spark, {"value": "20"}).write.parquet(f"{base}/measurements.parquet")
    first = {name: job().count() for name, job in jobs.items()}
    stored = tables.stored_curated_table(spark, base)
    assert first == {"dates": 1, "export": 1, "dataset": 1} and tables.stored_curated_table(spark, base) == stored
    later = {"city": "Beta", "country": "BB", "value": "16", "local": "2024-03-12T08:00:00+03:00", "arrived_at": dt.datetime(2024, 3, 13, tzinfo=dt.timezone.utc)}
    readings(spark, later).write.mode("append").parquet(f"{base}/measurements.parquet")
    assert {name: job().count() for name, job in jobs.items()} == {"dates": 2, "export": 2, "dataset": 2}
    tables.refresh_curated_schema(spark, base).collect()
    assert tables.stored_curated_table(spark, base) != stored
    assert spark.table(catalog.qualified(tables._curated_of(base))).count() == 2
