"""Jobs that build and maintain the stored tables.

* clean and reject tables, partitioned by local date;
* the country snapshot, replaced on every run;
* the curated fact table, registered in the catalog with the four views;
* the quarantine of readings that fail their declared types;
* exports of a view to CSV, published datasets, schema refresh, compaction
  and date-range reads of the curated table.

A run writes each table to a new folder and then lets the catalog point to it, so
running a job twice leaves the same rows, and readers of the earlier folder are
not disturbed.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq import schemas
from airq.operators import enrich, places, readings, views
from airq.plans.analytics import COUNTRY_AIR_INDEX_SQL, DAILY_TOP_CITIES_SQL
from airq.plans.sql_fragments import (
    ATTRIBUTION_SQL,
    CURATED_READINGS_SQL,
    INSTANT_SQL,
    NUMBER_SQL,
    TYPED_READINGS_SQL,
    WALL_CLOCK_SQL,
)
from airq.sources import catalog, files, storage, tables

CLEAN_TABLE = "clean_measurements"
REJECT_TABLE = "incoherent_measurements"
COUNTRY_TABLE = "countries"
CURATED_TABLE = "curated_measurements"
QUARANTINE_TABLE = "quarantined_readings"
EXPORT_REPORTS = "export_reports"
AIR_INDEX_DATASET = "country_air_index_dataset"
#: The note that a stored table keeps about the input it was built from.
INPUT_STATE = "airq.input.state"


STORED_SCHEMAS = {
    CLEAN_TABLE: schemas.CLEAN_TABLE,
    REJECT_TABLE: schemas.CLEAN_TABLE,
    COUNTRY_TABLE: schemas.COUNTRIES,
    CURATED_TABLE: schemas.CURATED_TABLE,
}


def register(spark: SparkSession, name: str, path: str) -> str:
    """Let the catalog entry of a stored table point to `path`; returns its name."""
    return catalog.register_table(spark, name, path, STORED_SCHEMAS[name])


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """The current rows of a stored table."""
    return read_version(spark, name, catalog.table_location(spark, name))


def read_version(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The rows of a stored table in the folder that one run has written."""
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(path)


def write_clean_table(spark: SparkSession, raw: DataFrame) -> str:
    """Store the clean rows of `raw` as the clean table; returns its new folder."""
    path = storage.new_version(spark, CLEAN_TABLE)
    files.write_partitioned(readings.clean(raw), path)
    register(spark, CLEAN_TABLE, path)
    return path


def write_reject_table(spark: SparkSession, raw: DataFrame) -> str:
    """Store the rejected rows of `raw` as the reject table; returns its new folder."""
    path = storage.new_version(spark, REJECT_TABLE)
    files.write_partitioned(readings.incoherent(raw), path)
    register(spark, REJECT_TABLE, path)
    return path


def write_clean_and_reject_tables(spark: SparkSession, raw: DataFrame):
    """Write both tables in one pass over the raw readings.

    They are the `outcome=clean` and `outcome=reject` folders of one table
    partitioned by outcome and local date.  Returns the folder of that table.
    """
    path = storage.new_version(spark, "readings")
    files.write_partitioned(readings.classified(raw), path, keys=("outcome",) + schemas.DATE_PARTITIONS)
    return path


def outcome_rows(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """The rows of one outcome in a folder of clean and rejected readings."""
    columns = T.StructType([*schemas.CLEAN_TABLE.fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(columns).parquet(path).where(F.col("outcome") == outcome).drop("outcome")


def write_country_table(spark: SparkSession, countries: DataFrame) -> str:
    """Store the country snapshot; returns its new folder."""
    path = storage.new_version(spark, COUNTRY_TABLE)
    files.write_snapshot(enrich.country_dimension(countries), path)
    register(spark, COUNTRY_TABLE, path)
    return path


def write_curated_table(spark: SparkSession, clean_rows: DataFrame, countries: DataFrame) -> str:
    """Store `clean_rows` joined to their countries as the curated table; returns its new folder."""
    path = storage.new_version(spark, CURATED_TABLE)
    files.write_partitioned(enrich.curate(clean_rows, countries), path)
    return path


def clean_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean table partitioned by local date and return its rows."""
    return read_version(spark, CLEAN_TABLE, write_clean_table(spark, tables.read_measurements(spark, source_dir)))


def incoherent_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the reject table partitioned by local date and return its rows."""
    return read_version(spark, REJECT_TABLE, write_reject_table(spark, tables.read_measurements(spark, source_dir)))


def country_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored country snapshot and return it."""
    return read_version(spark, COUNTRY_TABLE, write_country_table(spark, tables.read_countries(spark, source_dir)))


def build_curated_table(spark: SparkSession, source_dir: str) -> str:
    """Write the curated table, register it in the catalog and return its folder."""
    state = input_state(spark, source_dir)
    clean = readings.clean(tables.read_measurements(spark, source_dir))
    path = write_curated_table(spark, clean, tables.read_countries(spark, source_dir))
    register(spark, CURATED_TABLE, path)
    _remember_curated(spark, source_dir, path, state)
    return path


def input_state(spark: SparkSession, source_dir: str) -> str:
    """What tells whether readings or countries of an input were added or changed: rows, arrivals and list."""
    arrived = F.unix_micros("arrived_at")
    found = tables.read_measurements(spark, source_dir).agg(F.count(F.lit(1)), F.max(arrived), F.sum(F.xxhash64(arrived).cast("decimal(38,0)"))).first()
    countries = tables.read_countries(spark, source_dir)
    listed = countries.agg(F.sum(F.xxhash64(*countries.columns).cast("decimal(38,0)"))).first()
    return "/".join(map(str, (*found, *listed)))


def _remember_curated(spark: SparkSession, source_dir: str, path: str, state: str) -> None:
    register(spark, _curated_of(source_dir), path)
    catalog.set_property(spark, _curated_of(source_dir), INPUT_STATE, state)


def _curated_of(source_dir: str) -> str:
    """The entry that keeps the curated table of one input apart from those of others."""
    name = f"{CURATED_TABLE}_{storage.input_key(source_dir)}"
    STORED_SCHEMAS.setdefault(name, schemas.CURATED_TABLE)
    return name


def stored_curated_table(spark: SparkSession, source_dir: str) -> str:
    """The folder of the curated table of an input, which is built if there is none yet or the input has changed since."""
    if catalog.table_property(spark, _curated_of(source_dir), INPUT_STATE) == input_state(spark, source_dir):
        return catalog.table_location(spark, _curated_of(source_dir))
    return build_curated_table(spark, source_dir)


def curate_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and register the curated fact table and return its rows."""
    return read_version(spark, CURATED_TABLE, build_curated_table(spark, source_dir)).select(*schemas.CURATED_COLUMNS)


def run_batch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch pipeline: clean, reject, country and curated tables,
    catalog registration and the four views.  Returns the curated rows."""
    state = input_state(spark, source_dir)
    curated = ingest(spark, tables.read_measurements(spark, source_dir), tables.read_countries(spark, source_dir))
    _remember_curated(spark, source_dir, catalog.table_location(spark, CURATED_TABLE), state)
    return curated


def ingest_csv_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch pipeline over delivered files: readings as CSV in dated
    folders under `readings`, and the country list `countries.csv`."""
    raw = tables.read_readings_csv(spark, f"{source_dir.rstrip('/')}/readings")
    return ingest(spark, raw, tables.read_countries_csv(spark, f"{source_dir.rstrip('/')}/countries.csv"))


def ingest(spark: SparkSession, raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Store all tables of these readings and countries; returns the curated rows."""
    path = write_clean_and_reject_tables(spark, raw)
    country_path = write_country_table(spark, countries)
    clean = outcome_rows(spark, path, "clean")
    curated_path = write_curated_table(spark, clean, read_version(spark, COUNTRY_TABLE, country_path))
    for name, outcome in ((CLEAN_TABLE, "clean"), (REJECT_TABLE, "reject")):
        if storage.path_exists(spark, f"{path}/outcome={outcome}"):
            register(spark, name, f"{path}/outcome={outcome}")
        else:
            none = storage.new_version(spark, name)
            spark.createDataFrame([], schemas.CLEAN_TABLE).write.parquet(none)
            register(spark, name, none)
    register(spark, CURATED_TABLE, curated_path)
    curated = read_version(spark, CURATED_TABLE, curated_path)
    catalog.register_views(spark, curated, views.VIEWS)
    return curated.select(*schemas.CURATED_COLUMNS)


def validate_raw_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write readings failing a declared-type check to the quarantine table and return them."""
    failed = readings.failed_checks(tables.read_measurements(spark, source_dir))
    path = storage.new_version(spark, QUARANTINE_TABLE)
    failed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_view(spark: SparkSession, view: str, path: str):
    """Run a registered view, store it as CSV at `path`, and record the run.

    Returns the stored rows and the report (elapsed seconds, bytes read), which
    is also appended to the export report table.
    """
    stored, report = catalog.export_query(spark, view, path)
    record = (view, path, dt.datetime.now(dt.timezone.utc), report["elapsed_seconds"], report["bytes_read"])
    spark.createDataFrame(
        [record], "view string, path string, exported_at timestamp, elapsed_seconds double, bytes_read long"
    ).write.mode("append").parquet(storage.table_path(spark, EXPORT_REPORTS))
    return stored, report


def export_view_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the daily top-cities view of the curated table to CSV and return the stored rows."""
    curated = read_version(spark, CURATED_TABLE, stored_curated_table(spark, source_dir))
    catalog.register_views(spark, curated, {"daily_top_cities": lambda df: views.daily_top_cities(df, order=False)})
    stored, _ = export_view(spark, "daily_top_cities", storage.new_version(spark, "exports/daily_top_cities"))
    return stored


def publish_dataset(spark: SparkSession, source_dir: str, materialize: bool = True) -> DataFrame:
    """Publish the country air-index view as a named dataset, replacing any earlier one."""
    curated = read_version(spark, CURATED_TABLE, stored_curated_table(spark, source_dir))
    df = views.country_air_index(curated, order=False)
    return catalog.publish_dataset(spark, df, AIR_INDEX_DATASET, materialize)


def refresh_curated_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the curated table's catalog entry (new partitions and columns)
    and return one row per catalog column after the refresh."""
    path = stored_curated_table(spark, source_dir)
    name = catalog.qualified(_curated_of(source_dir))
    added = set(catalog.refresh_table(spark, name, path))
    rows = [
        (c.name, c.dataType, bool(c.isPartition), c.name in added)
        for c in spark.catalog.listColumns(name)
    ]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean, added boolean")


def compact_daily_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the clean table with few files per date, written in parallel,
    point the catalog at the rewritten copy, and report files and rows per date."""
    source = write_clean_table(spark, tables.read_measurements(spark, source_dir))
    target = storage.new_version(spark, CLEAN_TABLE)
    files.compact(spark, source, target)
    register(spark, CLEAN_TABLE, target)
    stored = spark.read.schema(schemas.CLEAN_TABLE).parquet(target)
    return stored.groupBy("year", "month", "day").agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"), F.count(F.lit(1)).alias("rows")
    )


def curated_for_dates(
    spark: SparkSession, source_dir: str, start: str = "2024-03-31", end: str = "2024-04-01"
) -> DataFrame:
    """Curated rows of the local dates from `start` to `end` inclusive, reading
    only those date partitions."""
    return read_dates(spark, stored_curated_table(spark, source_dir), start, end).select(*schemas.CURATED_COLUMNS)


def curated_for_area(
    spark: SparkSession, source_dir: str, latitudes=(25, 60), longitudes=(-10, 50), start: str = "2024-03-18", end: str = "2024-03-31"
) -> DataFrame:
    """Curated rows of a map area and of the local dates from `start` to `end`, from a copy of the table laid out by place and time."""
    source = stored_curated_table(spark, source_dir)
    name = f"curated_by_place_{storage.input_key(source_dir)}"
    path = catalog.table_location(spark, name)
    if path is None or catalog.table_property(spark, name, INPUT_STATE) != source:
        path = storage.new_version(spark, "curated_by_place")
        rows = places.by_place_and_time(read_version(spark, CURATED_TABLE, source))
        rows.write.partitionBy(*schemas.DATE_PARTITIONS).parquet(path)
        catalog.register_table(spark, name, path, schemas.CURATED_TABLE)
        catalog.set_property(spark, name, INPUT_STATE, source)
    return read_dates(spark, path, start, end).where(places.inside(latitudes, longitudes)).select(*schemas.CURATED_COLUMNS)


def read_dates(spark: SparkSession, path: str, start: str, end: str, schema=schemas.CURATED_TABLE) -> DataFrame:
    """Rows of a date-partitioned table between two dates, pruned to their partitions."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    keep = F.lit(False)
    for d in days:
        keep = keep | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return spark.read.schema(schema).parquet(path).filter(keep)


# Reference queries (DuckDB) stating what each job returns.

CLEAN_MEASUREMENTS_SQL = "WITH " + CURATED_READINGS_SQL + """
SELECT city, alpha_2_code, local_time, parameter, unit, latitude, longitude, attribution, value, year, month, day
FROM clean"""

INCOHERENT_MEASUREMENTS_SQL = "WITH " + TYPED_READINGS_SQL + f"""
SELECT city, country AS alpha_2_code, local AS local_time, parameter, unit, latitude, longitude,
       {ATTRIBUTION_SQL} AS attribution, v AS value,
       CAST(year(wall) AS INTEGER) AS year, CAST(month(wall) AS INTEGER) AS month, CAST(day(wall) AS INTEGER) AS day
FROM typed
WHERE v <= 0 AND parameter IS NOT NULL AND parameter NOT IN ('pm25', 'co', 'so2')"""

COUNTRY_DIMENSION_SQL = """
SELECT english_short_name, alpha_2_code, alpha_3_code, numeric_code, iso_3166_2 FROM countries"""

CURATE_MEASUREMENTS_SQL = "WITH " + CURATED_READINGS_SQL + """
SELECT alpha_2_code, city, local_time, parameter, unit, latitude, longitude, attribution, value,
       english_short_name, alpha_3_code, numeric_code, iso_3166_2, year, month, day
FROM curated"""

RUN_BATCH_INGEST_SQL = CURATE_MEASUREMENTS_SQL

CURATED_FOR_DATES_SQL = CURATE_MEASUREMENTS_SQL + """
WHERE make_date(year, month, day) BETWEEN DATE '2024-03-31' AND DATE '2024-04-01'"""

CURATED_FOR_AREA_SQL = CURATE_MEASUREMENTS_SQL + """
WHERE make_date(year, month, day) BETWEEN DATE '2024-03-18' AND DATE '2024-03-31'
  AND latitude BETWEEN 25 AND 60 AND longitude BETWEEN -10 AND 50"""

VALIDATE_RAW_READINGS_SQL = f"""
SELECT location, utc, local, parameter, value, source_file,
       list_filter([
         CASE WHEN value IS NOT NULL AND {NUMBER_SQL} IS NULL THEN 'value_not_number' END,
         CASE WHEN value IS NULL THEN 'value_missing' END,
         CASE WHEN ({INSTANT_SQL}) IS NULL THEN 'utc_unparseable' END,
         CASE WHEN wall IS NULL THEN 'local_unparseable' END,
         CASE WHEN attribution IS NOT NULL AND ({ATTRIBUTION_SQL}) IS NULL THEN 'attribution_invalid' END
       ], lambda x: x IS NOT NULL) AS failed_checks
FROM (SELECT *, {WALL_CLOCK_SQL} AS wall FROM measurements)
WHERE len(failed_checks) > 0"""

EXPORT_VIEW_CSV_SQL = DAILY_TOP_CITIES_SQL

PUBLISH_DATASET_SQL = COUNTRY_AIR_INDEX_SQL
