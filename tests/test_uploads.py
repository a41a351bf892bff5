"""Trigger rules of upload notifications (made-up notification bodies)."""

import datetime as dt
import json

from airq import schemas
from airq.operators import uploads
from tests.rows import readings as make

T0 = dt.datetime(2024, 3, 11, 23, 30, tzinfo=dt.timezone.utc)


def body(*keys, bucket="landing"):
    return json.dumps({"Records": [{"s3": {"bucket": {"name": bucket}, "object": {"key": k, "size": 1}}} for k in keys]})


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.UPLOAD_EVENTS)


def test_trigger_rule(spark):
    rows = [
        ("m1", T0, body("ingest/readings/2024/03/11/a.csv")),
        ("m1", T0 + dt.timedelta(hours=1), body("ingest/readings/2024/03/11/a.csv")),
        ("m2", T0, body(" ingest /readings/2024/03/11/b.csv", "manifest.json")),
        ("m3", T0, body("ingest/readings/2024/03/11/c.csv.tmp")),
        ("m4", T0, body("ingest/readings/2024/03/11/_SUCCESS")),
        ("m5", T0, body("other/readings/d.csv")),
        ("m6", T0, body("ingest/readings/2024/03/11/e.csv")[:40]),
        ("m7", T0, body("manifest.json", "ingest/readings/2024/03/11/f.csv")),
    ]
    got = {(r.object_key, r.deliveries) for r in uploads.trigger_files(events(spark, rows)).collect()}
    assert got == {("ingest/readings/2024/03/11/a.csv", 2), (" ingest /readings/2024/03/11/b.csv", 1)}


def test_redelivered_and_unmatched(spark):
    rows = [
        ("m1", T0, body("ingest/readings/2024/03/11/a.csv")),
        ("m1", T0 + dt.timedelta(hours=2), body("ingest/readings/2024/03/11/a.csv")),
        ("m2", T0, body("ingest/readings/2024/03/11/b.csv")),
        ("m2", T0, body("ingest/readings/2024/03/11/b.csv") + " "),
    ]
    red = {r.message_id: (r.deliveries, r.same_body) for r in uploads.redelivered(events(spark, rows)).collect()}
    assert red == {"m1": (2, True), "m2": (2, False)}
    landed = make(spark, {"source_file": "ingest/readings/2024/03/11/a.csv"}, {"source_file": "ingest/readings/2024/03/11/z.csv"})
    assert [r.source_file for r in uploads.files_without_event(landed, events(spark, rows)).collect()] == [
        "ingest/readings/2024/03/11/z.csv"
    ]
    assert [r.object_key for r in uploads.events_without_file(landed, events(spark, rows)).collect()] == [
        "ingest/readings/2024/03/11/b.csv"
    ]
