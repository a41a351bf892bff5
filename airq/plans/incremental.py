"""Incremental maintenance, one arrival day after another.

`incremental_partition_rebuild` keeps the clean table current by rebuilding
only the local dates that each day's files touch.  All new rows are first typed
and staged, in one pass, in a table partitioned by arrival day and local date, so
a rebuild copies the staged partitions of its touched dates instead of typing
every file received so far.  Both writes replace whole partitions, so replaying a
day changes nothing.

`merge_new_readings` keeps a table of distinct reading lines.  Each day's
lines are de-duplicated (earliest copy wins), then only the lines not stored
yet are appended.  The stored table is partitioned by the UTC date of the
reading and bucketed by a hash of the line, so the check for stored lines
reads only the partitions of the dates present in the day's lines and joins
them bucket by bucket, shuffling only the day's distinct lines.  Replaying a day
inserts nothing.
"""

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq import functions as AF
from airq import schemas
from airq.operators import readings
from airq.plans.readings import DEDUPLICATED_MEASUREMENTS_SQL
from airq.plans.tables import CLEAN_MEASUREMENTS_SQL
from airq.sources import catalog, files, storage, tables

STAGED_READINGS = "staged_typed_readings"
INCREMENTAL_CLEAN_TABLE = "clean_measurements_by_arrival"
MERGED_READINGS = "merged_readings"
BUCKET_ROWS = 2_000_000
FINISHED_DAYS = "arrival_day date, rows bigint, last_arrival bigint"


def arrival_days(raw: DataFrame) -> list:
    """Distinct UTC arrival dates, in order (one per landing day)."""
    rows = raw.select(AF.utc_date("arrived_at").alias("d")).distinct().orderBy("d").collect()
    return [r.d for r in rows]


def unfinished_days(spark: SparkSession, raw: DataFrame, record: str, table_path: str) -> list:
    """Arrival days whose files the table does not hold yet, in order.

    `record` lists the finished days with their rows and latest arrival, so a day
    to which a file was added later is taken again.  Only the arrival column is
    read.  Without the table, every day is unfinished.
    """
    days = raw.groupBy(AF.utc_date("arrived_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("arrived_at")).alias("last_arrival")
    )
    if storage.path_exists(spark, record) and storage.path_exists(spark, table_path):
        days = days.join(spark.read.schema(FINISHED_DAYS).parquet(record), days.columns, "left_anti")
    return days.orderBy("arrival_day").collect()


def finish_day(spark: SparkSession, day, record: str) -> None:
    """Note that the table holds all files of a day from `unfinished_days`."""
    spark.createDataFrame([day], FINISHED_DAYS).coalesce(1).write.mode("append").parquet(record)


def _day_bounds(day: dt.date):
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def arrived_on(raw: DataFrame, day: dt.date) -> DataFrame:
    """Rows of the files that arrived on the UTC date `day` (pushed to the scan)."""
    start, end = _day_bounds(day)
    return raw.filter((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end)))


def _partition_value(value) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def _read_partitions(spark: SparkSession, base: str, patterns, schema=None) -> DataFrame:
    """Rows of the partitions of `base` matching the path patterns (globs allowed),
    or None when a pattern matches no folder.  Only matching folders are listed."""
    from pyspark.errors import AnalysisException

    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(*[f"{base}/{p}" for p in patterns])
        df.schema
        return df
    except AnalysisException:
        return None


STAGED_SCHEMA = T.StructType(
    schemas.CLEAN_TABLE.fields + [T.StructField("is_clean", T.BooleanType()), T.StructField("arrival_day", T.DateType())]
)


DATE_FOLDERS = re.compile(r"/year=([^/]+)/month=([^/]+)/day=([^/]+)/")


def staged_dates(spark: SparkSession, staged_path: str, day: dt.date) -> list:
    """Local dates staged for arrival day `day`, read from the partition
    folders of its files (a file listing, no scan)."""
    folder = f"{staged_path}/arrival_day={day.isoformat()}"
    if not storage.path_exists(spark, folder):
        return []
    dates = set()
    for name in spark.read.parquet(folder).inputFiles():
        match = DATE_FOLDERS.search(name)
        if match:
            dates.add(tuple(None if v == "__HIVE_DEFAULT_PARTITION__" else int(v) for v in match.groups()))
    return sorted(dates, key=repr)


def stage(raw: DataFrame, staged_path: str) -> None:
    """Type the rows of whole arrival days and store them by arrival day and local date."""
    rows = readings.marked(raw.withColumn("arrival_day", AF.utc_date("arrived_at")), keep=("arrival_day",))
    files.write_partitioned(rows, staged_path, keys=("arrival_day", "year", "month", "day"), mode="replace_partitions")


def rebuild_staged(spark: SparkSession, day: dt.date, staged_path: str, table_path: str, later=()) -> list:
    """Rebuild the local dates that a staged day touches, from all staged days but those in `later`."""
    touched = staged_dates(spark, staged_path, day)
    if not touched:
        return touched
    patterns = [
        f"arrival_day=*/year={_partition_value(y)}/month={_partition_value(m)}/day={_partition_value(d)}"
        for y, m, d in touched
    ]
    received = _read_partitions(spark, staged_path, patterns, STAGED_SCHEMA).where(F.col("is_clean"))
    if later:
        received = received.where(~F.col("arrival_day").isin(*later))
    files.write_partitioned(received.select(*schemas.CLEAN_COLUMNS), table_path, mode="replace_partitions", spread=False)
    return touched


def rebuild_day(spark: SparkSession, raw: DataFrame, day: dt.date, staged_path: str, table_path: str) -> list:
    """One round: stage the day's rows, then rebuild the local dates they touch
    from every staged file, that is every file received so far.  Replaying
    any earlier day therefore rebuilds its dates to the same rows."""
    stage(arrived_on(raw, day), staged_path)
    return rebuild_staged(spark, day, staged_path, table_path)


def incremental_partition_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process new arrival days in order, rebuilding only touched clean partitions;
    returns the table after the last day."""
    raw = tables.read_measurements(spark, source_dir)
    key = storage.input_key(source_dir)
    staged_path = storage.table_path(spark, f"{STAGED_READINGS}_{key}")
    table_path = storage.table_path(spark, f"{INCREMENTAL_CLEAN_TABLE}_{key}")
    record = f"{table_path}_finished"
    new = unfinished_days(spark, raw, record, table_path)
    days = [day.arrival_day for day in new]
    if new:
        stage(raw.where(AF.utc_date("arrived_at").isin(*days)), staged_path)
    for i, day in enumerate(new):
        rebuild_staged(spark, day.arrival_day, staged_path, table_path, later=days[i + 1 :])
        finish_day(spark, day, record)
    if not storage.path_exists(spark, table_path):
        return spark.createDataFrame([], schemas.CLEAN_TABLE)
    return spark.read.schema(schemas.CLEAN_TABLE).parquet(table_path)


MERGED_SCHEMA = T.StructType(
    schemas.MEASUREMENTS.fields + [T.StructField("line_hash", T.LongType()), T.StructField("reading_day", T.DateType())]
)


def _reading_day(df: DataFrame) -> DataFrame:
    return df.withColumn("reading_day", AF.utc_date(AF.utc_instant("utc")))


def line_hash(df: DataFrame) -> DataFrame:
    """Adds `line_hash`, a 64-bit hash of the eleven file columns."""
    return df.withColumn("line_hash", F.xxhash64(*schemas.READING_FILE_COLUMNS))


def same_line(left: DataFrame, right: DataFrame) -> F.Column:
    """Null-safe equality of the eleven file columns, joined on the line hash.

    Only the hash is an equi-join key, so a table bucketed by the hash is read
    bucket by bucket without a shuffle; the columns are compared as a residual
    condition, written so that the planner does not add them to the keys.
    """
    cond = left["line_hash"] == right["line_hash"]
    for c in schemas.READING_FILE_COLUMNS:
        cond = cond & F.coalesce(left[c] == right[c], left[c].isNull() & right[c].isNull())
    return cond


def bucket_count(spark: SparkSession, path: str, rows: int) -> int:
    """The buckets of the merged table at `path`: those it has, or for a new one, enough for so many rows.

    Every round writes a file for each bucket and reading day, so small tables need few.
    """
    layout = f"{path}_layout"
    if not storage.path_exists(spark, layout):
        spark.range(rows // BUCKET_ROWS + 1, rows // BUCKET_ROWS + 2).coalesce(1).write.parquet(layout)
    return spark.read.parquet(layout).first()[0]


def merged_table(spark: SparkSession, name: str, path: str, buckets: int) -> str:
    """Declare the merged table: partitioned by reading day, bucketed by line hash."""
    full = catalog.qualified(name)
    if spark.catalog.tableExists(full):
        return full
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {storage.DATABASE}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MERGED_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE {full} ({cols}) USING parquet PARTITIONED BY (reading_day) "
        f"CLUSTERED BY (line_hash) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    if storage.path_exists(spark, path):
        spark.catalog.recoverPartitions(full)
    return full


def merge_day(spark: SparkSession, raw: DataFrame, day: dt.date, table: str) -> None:
    """One round: append the day's lines that the table does not hold yet.

    Copies of a line are first combined map-side, so even a line repeated
    in a large share of the rows never gathers in one task; only the distinct
    lines are then shuffled by hash to the table's buckets, and the stored
    side is read in its buckets.  The stored side is limited to the
    partitions of the reading days present in the day's rows.
    """
    rows = _reading_day(arrived_on(raw, day))
    days = [r.reading_day for r in rows.select("reading_day").distinct().collect()]
    if not days:
        return
    keys = ("line_hash", "reading_day") + schemas.READING_FILE_COLUMNS
    lines = readings.first_copies(line_hash(rows), keys)
    keep = F.lit(False)
    for d in days:
        keep = keep | (F.col("reading_day").isNull() if d is None else (F.col("reading_day") == F.lit(d)))
    stored = spark.table(table).filter(keep).select("line_hash", *schemas.READING_FILE_COLUMNS)
    new = lines.join(stored, on=same_line(lines, stored), how="left_anti")
    new.select(*MERGED_SCHEMA.fieldNames()).write.insertInto(table)


def merge_new_readings(spark: SparkSession, source_dir: str, buckets=None) -> DataFrame:
    """Merge each new arrival day's lines into the de-duplicated readings table.

    The bucket count follows from the rows when the table is first made; a given one
    is part of the table's name, since its files are laid out by it.
    """
    raw = tables.read_measurements(spark, source_dir)
    name = f"{MERGED_READINGS}_{storage.input_key(source_dir)}" + (f"_{int(buckets)}b" if buckets else "")
    path = storage.table_path(spark, name)
    record = f"{path}_finished"
    new = unfinished_days(spark, raw, record, path)
    table = merged_table(spark, name, path, buckets or bucket_count(spark, path, sum(day.rows for day in new)))
    for day in new:
        merge_day(spark, raw, day.arrival_day, table)
        finish_day(spark, day, record)
    return spark.table(table).select(*schemas.MEASUREMENTS.fieldNames())


# Reference queries (DuckDB): after the last day, the tables equal the full
# de-duplication and the full clean table.
MERGE_NEW_READINGS_SQL = DEDUPLICATED_MEASUREMENTS_SQL
INCREMENTAL_PARTITION_REBUILD_SQL = CLEAN_MEASUREMENTS_SQL
