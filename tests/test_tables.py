"""Stored tables: reruns change nothing, the catalog picks up new columns and
partitions, date ranges read only their partitions, compaction keeps rows."""

import os
import tempfile

from pyspark.sql import functions as F

from airq import schemas
from airq.operators import enrich
from airq.operators.readings import clean
from airq.plans import tables as jobs
from airq.sources import catalog, files
from tests.compare import spark_rows
from tests.rows import countries, readings


def test_rerun_changes_no_table(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = spark_rows(jobs.run_batch_ingest(spark, source))
    clean_first = spark.table("airq.clean_measurements").count()
    second = spark_rows(jobs.run_batch_ingest(spark, source))
    assert first == second
    assert spark.table("airq.clean_measurements").count() == clean_first
    assert spark.table("airq.countries").count() == spark.read.parquet(os.path.join(source, "countries.parquet")).count()
    for view in ("monthly_city_pollution", "daily_top_cities", "top_city_gas_stats", "country_air_index"):
        assert spark.table(view).columns


def test_refresh_adds_new_columns_and_partitions(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(base, "t")
    spark.createDataFrame([(1, 2024, 3, 1)], "a int, year int, month int, day int").write.partitionBy(
        "year", "month", "day"
    ).parquet(path)
    name = catalog.register_table(spark, "refresh_probe", path)
    spark.createDataFrame([(2, "x", 2024, 3, 2)], "a int, b string, year int, month int, day int").write.mode(
        "append"
    ).partitionBy("year", "month", "day").parquet(path)
    added = catalog.refresh_table(spark, name, path)
    assert added == ["b"]
    rows = sorted((r.a, r.b) for r in spark.table(name).collect())
    assert rows == [(1, None), (2, "x")]


def test_date_range_reads_only_its_partitions(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    df = jobs.read_dates(spark, jobs.build_curated_table(spark, source), "2024-03-31", "2024-04-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    days = {(r.month, r.day) for r in df.select("month", "day").distinct().collect()}
    assert days <= {(3, 31), (4, 1)} and days


def test_compaction_keeps_rows_and_parallel_write(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    report = jobs.compact_daily_partitions(spark, source)
    clean = jobs.read_stored(spark, jobs.CLEAN_TABLE)
    assert report.agg(F.sum("rows")).first()[0] == clean.count()
    assert report.agg(F.max("files")).first()[0] <= 4


def test_csv_export_round_trip(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up names with commas and quotes.
    df = spark.createDataFrame([('Beta, "Old" Town', "004", 1.5), (None, "010", None)], "city string, code string, v double")
    stored, report = catalog.export_query(spark, df, os.path.join(base, "out"))
    assert spark_rows(stored) == spark_rows(df)
    assert report["elapsed_seconds"] >= 0
    assert files.file_bytes(spark, stored.inputFiles()) > 0


def test_country_csv_keeps_codes_and_quoted_names(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(base, "countries.csv")
    # Made-up country rows in the delivered header layout.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("English short name,Alpha-2 code,Alpha-3 code,Numeric code,ISO 3166-2\n")
        fh.write('"Testland, Free State of",QA,QAA,068,ISO 3166-2:QA\n')
        fh.write("Northern Aland,NA,QNA,901,ISO 3166-2:NA\n")
        fh.write("Éstoria,QE,QES,902,ISO 3166-2:QE\n")
    from airq.sources import tables as T

    rows = {r.alpha_2_code: r for r in T.read_countries_csv(spark, path).collect()}
    assert rows["QA"].english_short_name == "Testland, Free State of"
    assert rows["QA"].numeric_code == "068"
    assert rows["NA"].english_short_name == "Northern Aland"
    assert rows["QE"].english_short_name == "Éstoria"


def test_publish_live_and_stored(spark):
    df = spark.createDataFrame([("A", 1)], "country string, n int")
    live = catalog.publish_dataset(spark, df, "published_probe_live", materialize=False)
    assert live.count() == 1
    assert catalog.publish_dataset(spark, df, "published_probe_stored", materialize=True).count() == 1
    assert catalog.publish_dataset(spark, df, "published_probe_stored", materialize=True).count() == 1


def test_jobs_without_clean_or_rejected_rows(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    for keep in ("value = '-1'", "value <> '-1' and parameter = 'pm25'"):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        raw = spark.read.parquet(f"{source}/measurements.parquet").where(keep)
        raw.write.parquet(f"{base}/measurements.parquet")
        spark.read.parquet(f"{source}/countries.parquet").write.parquet(f"{base}/countries.parquet")
        rows = jobs.run_batch_ingest(spark, base).count()
        assert rows == jobs.read_stored(spark, jobs.CLEAN_TABLE).count() == jobs.curate_measurements(spark, base).count()


def test_a_later_run_does_not_disturb_readers(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    before = jobs.curate_measurements(spark, source)
    again = jobs.run_batch_ingest(spark, source)
    assert before.count() == again.count() > 0


def test_ingest_from_csv_folders(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up readings, the second in a later folder and with a quoted comma.
    raw = readings(spark, {}, {"city": 'Beta, "Old" Town', "country": "NA", "value": "3.5"}, {"value": "-1"})
    lines = raw.select(*schemas.READING_FILE_COLUMNS)
    files.write_csv(lines.where("country = 'AA'"), f"{base}/readings/2024/03/11/feed.csv")
    files.write_csv(lines.where("country = 'NA'"), f"{base}/readings/2024/03/19/feed.csv")
    headers = [F.col(column).alias(header) for header, column in schemas.COUNTRY_CSV_HEADERS]
    files.write_csv(countries(spark).select(*headers), f"{base}/countries.csv")
    found = jobs.ingest_csv_folders(spark, base)
    assert spark_rows(found) == spark_rows(enrich.curate(clean(raw), countries(spark)).select(*found.columns))
    assert {r.numeric_code for r in found.collect()} == {"004", "516"}
