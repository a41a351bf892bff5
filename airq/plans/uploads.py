"""Jobs over upload notifications and landed files: files that start
processing, redelivered messages, and files and notifications without a
counterpart."""

from pyspark.sql import DataFrame, SparkSession

from airq.operators import uploads
from airq.sources import tables


def upload_trigger_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading files that start processing, once per file, with their deliveries."""
    return uploads.trigger_files(tables.read_upload_events(spark, source_dir))


def redelivered_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notifications delivered more than once, with span and body agreement."""
    return uploads.redelivered(tables.read_upload_events(spark, source_dir))


def files_without_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed reading files that no readable notification names."""
    return uploads.files_without_event(
        tables.read_measurements(spark, source_dir), tables.read_upload_events(spark, source_dir)
    )


def events_without_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Triggering notifications whose file contributed no reading rows."""
    return uploads.events_without_file(
        tables.read_measurements(spark, source_dir), tables.read_upload_events(spark, source_dir)
    )


# Reference queries (DuckDB) stating what each job returns.

# First record of each readable notification, as CTE `firsts`; triggering ones as `triggers`.
FIRST_RECORDS_SQL = """
firsts AS (
  SELECT message_id, received_at,
         json_extract_string(body, '$.Records[0].s3.bucket.name') AS bucket,
         json_extract_string(body, '$.Records[0].s3.object.key') AS object_key
  FROM upload_events WHERE json_valid(body)
),
triggers AS (
  SELECT * FROM firsts
  WHERE object_key IS NOT NULL
    AND trim(split_part(object_key, '/', 1)) = 'ingest'
    AND trim(split_part(object_key, '/', 2)) = 'readings'
    AND len(string_split(object_key, '/')) >= 2
    AND object_key LIKE '%csv'
)"""

UPLOAD_TRIGGER_FILES_SQL = "WITH " + FIRST_RECORDS_SQL + """
SELECT bucket, object_key, min(received_at) AS first_received_at, count(*) AS deliveries
FROM triggers GROUP BY 1, 2"""

REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT body) = 1 AS same_body
FROM upload_events GROUP BY 1 HAVING count(*) >= 2"""

FILES_WITHOUT_EVENT_SQL = "WITH " + FIRST_RECORDS_SQL + """
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS rows
FROM measurements m
WHERE NOT EXISTS (SELECT 1 FROM firsts f WHERE f.object_key = m.source_file)
GROUP BY 1"""

EVENTS_WITHOUT_FILE_SQL = "WITH " + FIRST_RECORDS_SQL + """
SELECT bucket, object_key, min(received_at) AS first_received_at
FROM triggers t
WHERE NOT EXISTS (SELECT 1 FROM measurements m WHERE m.source_file = t.object_key)
GROUP BY 1, 2"""
