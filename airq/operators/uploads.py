"""Upload notifications: which landed files start processing, and how the
notifications and the landed files line up.

Only the first record of a notification is used.  A key triggers processing
when its first two path segments, stripped of blanks, are `ingest` and
`readings` and it ends in `csv`, so `.csv.tmp` files, `_SUCCESS` markers and
keys outside the readings prefix are ignored.  Bodies that are not valid JSON
name nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.functions.readings import strict_json
from airq.schemas import UPLOAD_EVENT_BODY

TRIGGER_PREFIX = ("ingest", "readings")
TRIGGER_SUFFIX = "csv"


def first_records(events: DataFrame) -> DataFrame:
    """Bucket and key of the first record of each readable notification."""
    parsed = strict_json("body", UPLOAD_EVENT_BODY)
    first = F.try_element_at(parsed["Records"], F.lit(1))
    return events.select(
        "message_id",
        "received_at",
        first["s3"]["bucket"]["name"].alias("bucket"),
        first["s3"]["object"]["key"].alias("object_key"),
    ).filter(F.col("object_key").isNotNull())


def is_trigger(key) -> F.Column:
    """True for keys under ingest/readings/ that end in csv."""
    k = F.col(key) if isinstance(key, str) else key
    parts = F.split(k, "/")
    return (
        (F.size(parts) >= 2)
        & (F.trim(F.try_element_at(parts, F.lit(1))) == TRIGGER_PREFIX[0])
        & (F.trim(F.try_element_at(parts, F.lit(2))) == TRIGGER_PREFIX[1])
        & k.endswith(TRIGGER_SUFFIX)
    )


def triggering_records(events: DataFrame) -> DataFrame:
    """First records of readable notifications whose key triggers processing."""
    return first_records(events).filter(is_trigger("object_key"))


def trigger_files(events: DataFrame) -> DataFrame:
    """One row per triggering (bucket, key): first delivery and number of deliveries."""
    return triggering_records(events).groupBy("bucket", "object_key").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries")
    )


def redelivered(events: DataFrame) -> DataFrame:
    """Notifications delivered more than once, with span and body agreement."""
    return (
        events.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.min("body") == F.max("body")).alias("same_body"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def landed_files(measurements: DataFrame) -> DataFrame:
    """Distinct landed files with arrival and row count."""
    return measurements.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("rows")
    )


def files_without_event(measurements: DataFrame, events: DataFrame) -> DataFrame:
    """Landed files that no readable notification names in its first record."""
    named = first_records(events).select(F.col("object_key").alias("source_file")).distinct()
    return landed_files(measurements).join(named, on="source_file", how="left_anti")


def events_without_file(measurements: DataFrame, events: DataFrame) -> DataFrame:
    """Triggering notifications whose key matches no landed file."""
    landed = measurements.select(F.col("source_file").alias("object_key")).distinct()
    triggers = triggering_records(events).join(landed, on="object_key", how="left_anti")
    return triggers.groupBy("bucket", "object_key").agg(F.min("received_at").alias("first_received_at"))
