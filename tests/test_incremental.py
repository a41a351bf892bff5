"""Incremental rounds: replaying a day changes nothing and the last round
equals a full rebuild (made-up readings over three arrival days)."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from airq import functions as AF
from airq import schemas
from airq.operators import readings
from airq.plans import incremental as I
from airq.sources import storage, tables
from tests.compare import spark_rows
from tests.rows import readings as make

T0 = dt.datetime(2024, 3, 30, 23, 0, tzinfo=dt.timezone.utc)


def _raw(spark):
    rows = []
    for d in range(3):
        arrived = T0 + dt.timedelta(days=d)
        for i in range(6):
            local_day = dt.date(2024, 3, 30) + dt.timedelta(days=d - (i % 3))
            rows.append(
                {
                    "location": f"S{i % 2}",
                    "local": f"{local_day.isoformat()}T0{i}:00:00+00:00",
                    "utc": f"{local_day.isoformat()}T0{i}:00:00.000Z",
                    "value": ("5", "-1", "7", "n/a", "9", "11")[i],
                    "source_file": f"ingest/readings/f{d}.csv",
                    "arrived_at": arrived,
                }
            )
        rows.append({**rows[-1], "source_file": f"ingest/readings/f{d}-resent.csv", "arrived_at": arrived + dt.timedelta(hours=3)})
    rows.append({"local": None, "utc": None, "arrived_at": T0, "source_file": "ingest/readings/f0.csv"})
    return make(spark, *rows)


def test_rebuild_rounds_equal_full_rebuild_and_replay_is_a_no_op(spark):
    raw = _raw(spark)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged, table = os.path.join(base, "staged"), os.path.join(base, "clean")
    days = I.arrival_days(raw)
    assert len(days) == 4  # the last re-sent file lands on the next UTC day
    for day in days:
        I.rebuild_day(spark, raw, day, staged, table)
    after = spark_rows(spark.read.schema(schemas.CLEAN_TABLE).parquet(table))
    I.rebuild_day(spark, raw, days[1], staged, table)
    assert spark_rows(spark.read.schema(schemas.CLEAN_TABLE).parquet(table)) == after
    assert after == spark_rows(readings.clean(raw))


def test_later_runs_take_only_new_days(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw, columns = _raw(spark), list(schemas.MEASUREMENTS.fieldNames())
    days = I.arrival_days(raw)
    late = raw.where(AF.utc_date("arrived_at") == F.lit(days[1])).withColumn("location", F.lit("S9")).withColumn(
        "arrived_at", F.col("arrived_at") + F.expr("interval 1 second")
    )
    raw.write.parquet(f"{source}/measurements.parquet")
    table = storage.table_path(spark, f"{I.INCREMENTAL_CLEAN_TABLE}_{storage.input_key(source)}")
    unfinished = lambda: [
        d.arrival_day for d in I.unfinished_days(spark, tables.read_measurements(spark, source), f"{table}_finished", table)
    ]
    assert unfinished() == days
    assert spark_rows(I.incremental_partition_rebuild(spark, source)) == spark_rows(readings.clean(raw))
    merged = I.merge_new_readings(spark, source, buckets=2)
    assert spark_rows(merged, columns) == spark_rows(readings.deduplicate_lines(raw), columns)
    assert unfinished() == []
    late.write.mode("append").parquet(f"{source}/measurements.parquet")
    assert unfinished() == [days[1]]
    both = tables.read_measurements(spark, source)
    assert spark_rows(I.incremental_partition_rebuild(spark, source)) == spark_rows(readings.clean(both))
    assert unfinished() == []


def test_merge_rounds_equal_deduplication_and_replay_inserts_nothing(spark):
    raw = _raw(spark)
    name = "merge_probe_" + storage.input_key(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    table = I.merged_table(spark, name, storage.table_path(spark, name), 4)
    days = I.arrival_days(raw)
    for day in days:
        I.merge_day(spark, raw, day, table)
    cols = list(schemas.MEASUREMENTS.fieldNames())
    merged = spark_rows(spark.table(table), cols)
    I.merge_day(spark, raw, days[2], table)
    assert spark_rows(spark.table(table), cols) == merged
    assert merged == spark_rows(readings.deduplicate_lines(raw), cols)


def test_new_rows_are_typed_once_and_small_tables_have_few_files(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _raw(spark)
    raw.write.parquet(f"{source}/measurements.parquet")
    I.incremental_partition_rebuild(spark, source)
    staged = spark.read.parquet(storage.table_path(spark, f"{I.STAGED_READINGS}_{storage.input_key(source)}"))
    assert "value" in staged.columns and dict(staged.dtypes)["value"] == "double"
    assert staged.count() == raw.count()
    merged = I.merge_new_readings(spark, source)
    days = merged.select(AF.utc_date(AF.utc_instant("utc"))).distinct().count()
    assert len(merged.inputFiles()) <= days * len(I.arrival_days(raw))
