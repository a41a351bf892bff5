"""Catalog operations: named tables, schema refresh, views, exports, datasets.

Tables are external Parquet tables in the `airq` database.  A refresh finds
new date partitions and adds new columns; it never drops a column.
"""

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airq.schemas import DATE_PARTITIONS
from airq.sources import files
from airq.sources.storage import DATABASE, new_version
from airq.sources.tables import CSV_OPTIONS


# Jobs of one session may replace the same entry at the same time.
_entries = threading.Lock()


def qualified(name: str) -> str:
    """The table name in the `airq` database unless already qualified."""
    return name if "." in name else f"{DATABASE}.{name}"


def register_table(spark: SparkSession, name: str, path: str, schema: StructType | None = None, keys=DATE_PARTITIONS) -> str:
    """Declare the database and an external Parquet table over `path`; returns its name.

    With a `schema`, the table may be empty; those of `keys` that it has are its
    partition columns.  An earlier definition of the name is replaced; the data
    files are kept, so queries that have begun on them go on.
    """
    full = qualified(name)
    with _entries:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        if schema is None:
            spark.catalog.createTable(full, path=path, source="parquet")
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            parts = [k for k in keys if k in schema.names]
            by = f"PARTITIONED BY ({', '.join(parts)})" if parts else ""
            location = path.replace("'", "\\'")
            spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet {by} LOCATION '{location}'")
        if _is_partitioned(spark, full):
            spark.catalog.recoverPartitions(full)
    return full


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder that the catalog has for a table; None without an entry."""
    if not spark.catalog.tableExists(qualified(name)):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def refresh_table(spark: SparkSession, name: str, path: str) -> list:
    """Pick up new partitions and columns of the table; returns the added columns.

    The files are read with schema merging; columns the catalog does not know
    yet are added at the end of the data columns.  Nothing is dropped.
    """
    full = qualified(name)
    table_schema = spark.table(full).schema
    known = {f.name.lower() for f in table_schema.fields}
    file_schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    added = [f for f in file_schema.fields if f.name.lower() not in known]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({cols})")
    if _is_partitioned(spark, full):
        spark.catalog.recoverPartitions(full)
    spark.catalog.refreshTable(full)
    return [f.name for f in added]


def _is_partitioned(spark: SparkSession, full: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(full))


def register_views(spark: SparkSession, table: str | DataFrame, views: dict) -> list:
    """Create or replace each view in `views` (name -> function of a DataFrame) over a table or its rows."""
    source = table if isinstance(table, DataFrame) else spark.table(qualified(table))
    names = []
    for name, build in views.items():
        build(source).createOrReplaceTempView(name)
        names.append(name)
    return names


def store_views(spark: SparkSession, views: dict[str, str]) -> None:
    """Create or replace views from SQL text that every session of the catalog can read."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(name)} AS {text}")


def register_csv(spark: SparkSession, name: str, path: str, schema: StructType) -> str:
    """Let the table `name` read the CSV folder at `path`; an earlier definition is replaced and its files stay."""
    full = qualified(name)
    with _entries:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(full, source="csv", schema=schema, path=path, **CSV_OPTIONS)
    return full


def bytes_read(spark: SparkSession, tag: str) -> int:
    """The bytes that all jobs with a tag have read from storage, from the metrics of their tasks.

    Spark soon forgets stages that it skipped; these have read nothing.
    """
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jobs, tracker = context.statusTracker().getJobIdsForTag(tag), spark.sparkContext.statusTracker()
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds if tracker.getStageInfo(stage)}
    return sum(context.statusStore().lastStageAttempt(stage).inputBytes() for stage in stages)


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Keep a note with a table's entry."""
    spark.sql(f"ALTER TABLE {qualified(name)} SET TBLPROPERTIES ('{key}' = '{value}')")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A note kept with a table's entry; None without the note or the entry."""
    if not spark.catalog.tableExists(qualified(name)):
        return None
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {qualified(name)}").collect()}
    return found.get(key)


def export_query(spark: SparkSession, query, path: str):
    """Run a view name, SQL text or DataFrame and store the result as CSV at `path`.

    Returns the stored rows read back and a report with the elapsed seconds
    and the bytes that the query read.
    """
    if isinstance(query, DataFrame):
        df = query
    elif spark.catalog.tableExists(query):
        df = spark.table(query)
    else:
        df = spark.sql(query)
    started, tag = time.monotonic(), f"export-{uuid.uuid4().hex}"
    spark.sparkContext.addJobTag(tag)
    try:
        files.write_csv(df, path)
    finally:
        spark.sparkContext.removeJobTag(tag)
    report = {"elapsed_seconds": time.monotonic() - started, "bytes_read": bytes_read(spark, tag)}
    stored = spark.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)
    return stored, report


def publish_dataset(spark: SparkSession, df: DataFrame, name: str, materialize: bool = True) -> DataFrame:
    """Expose `df` as a named dataset, replacing any earlier one.

    Materialised datasets are stored as a table; live ones are views that
    recompute on every read.
    """
    if materialize:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        path = new_version(spark, name)
        df.write.parquet(path)
        return spark.table(register_table(spark, name, path, df.schema, keys=()))
    df.createOrReplaceTempView(name)
    return spark.table(name)
