"""Jobs over raw readings: typing, validation, reject reasons, value parsing,
duplicates, file-level profiles, lateness, sources, country codes and units."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq import functions as AF
from airq.operators import enrich, gases, readings
from airq.plans import inputs
from airq.plans.sql_fragments import (
    ATTRIBUTION_SQL,
    CLEAN_READINGS_SQL,
    CURATED_READINGS_SQL,
    NUMBER_SQL,
    TRACKED_SQL,
    TYPED_READINGS_SQL,
    WALL_CLOCK_SQL,
)
from airq.sources import tables


def typed_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw reading typed: instant, wall clock, number, attribution, calendar parts."""
    return readings.typed(tables.read_measurements(spark, source_dir))


def measurements_complement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-clean reading with the reason it was not kept."""
    return readings.complement(tables.read_measurements(spark, source_dir))


def value_choice_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    """The value column resolved into a {double, string} structure."""
    return readings.value_choice(tables.read_measurements(spark, source_dir))


def file_reprocessing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival day, the local dates that a rebuild touches and the files to read for each."""
    return readings.reprocessing_plan(tables.read_measurements(spark, source_dir))


def clean_recent_folders(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Clean readings from the landing folders of the last `days` days before the newest folder."""
    raw = tables.read_measurements(spark, source_dir)
    last = raw.agg(F.max(AF.folder_date("source_file"))).first()[0]
    if last is None:
        return readings.clean(raw.limit(0))
    return readings.clean(readings.delivered_between(raw, last - dt.timedelta(days=days), last))


def null_only_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, the clean-table columns that are null in all its clean rows."""
    return readings.null_only_columns(inputs.clean_rows(spark, source_dir, keep=("source_file",)))


def unit_spelling_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per exact (parameter, unit) spelling, with numeric and positive rows."""
    return readings.unit_spelling_profile(tables.read_measurements(spark, source_dir))


def value_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: rows, missing values and values that are not numbers."""
    return readings.value_parse_failures(tables.read_measurements(spark, source_dir))


def file_arrival_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: arrival, rows by outcome and the span of its reading instants."""
    return readings.file_arrival_summary(tables.read_measurements(spark, source_dir))


def late_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings that arrived two or more days after their UTC date."""
    return readings.late_readings(tables.read_measurements(spark, source_dir), 2)


def duplicate_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines occurring more than once, with copies and distinct files."""
    return readings.duplicate_lines(tables.read_measurements(spark, source_dir))


def deduplicated_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw readings with repeated lines removed, keeping the first delivered copy."""
    return readings.deduplicate_lines(tables.read_measurements(spark, source_dir))


def attribution_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sources named in clean readings, with the readings, stations and cities they cover."""
    return enrich.attribution_sources(inputs.clean_rows(spark, source_dir, keep=("location",)))


def unmatched_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country codes of clean readings missing from the country list."""
    clean = inputs.clean_rows(spark, source_dir, keep=("location",))
    return enrich.unmatched_country_codes(clean, tables.read_countries(spark, source_dir))


def country_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and local day: stations, cities, clean readings and PM2.5 figures."""
    return enrich.country_daily_summary(inputs.curated_rows(spark, source_dir, keep=("location",)))


def conversion_factor_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gas conversion table cleaned, with factors checked against molar mass."""
    return gases.check_factors(tables.read_gas_factors(spark, source_dir))


def readings_in_ppm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive readings of every listed gas expressed in ppm."""
    return gases.readings_in_ppm(
        tables.read_measurements(spark, source_dir), tables.read_gas_factors(spark, source_dir)
    )


# Reference queries (DuckDB) stating what each job returns.

LINE_COLUMNS_SQL = "location, city, country, utc, local, parameter, value, unit, latitude, longitude, attribution"

TYPED_MEASUREMENTS_SQL = "WITH " + TYPED_READINGS_SQL + f"""
SELECT location, city, country, utc_ts, local AS local_time, wall AS local_wall, parameter, v AS value, unit,
       latitude, longitude, {ATTRIBUTION_SQL} AS attribution, source_file,
       CAST(year(wall) AS INTEGER) AS year, CAST(month(wall) AS INTEGER) AS month,
       CAST(day(wall) AS INTEGER) AS day, CAST(hour(wall) AS INTEGER) AS hour
FROM typed"""

MEASUREMENTS_COMPLEMENT_SQL = "WITH " + TYPED_READINGS_SQL + f"""
SELECT city, country AS alpha_2_code, local AS local_time, parameter, unit, latitude, longitude,
       {ATTRIBUTION_SQL} AS attribution, v AS value,
       CAST(year(wall) AS INTEGER) AS year, CAST(month(wall) AS INTEGER) AS month,
       CAST(day(wall) AS INTEGER) AS day,
       CASE WHEN parameter IS NULL OR parameter NOT IN {TRACKED_SQL} THEN 'untracked_parameter'
            WHEN v IS NULL THEN 'missing_value' ELSE 'non_positive' END AS reject_reason
FROM typed
WHERE NOT coalesce(parameter IN {TRACKED_SQL} AND v > 0, false)"""

VALUE_CHOICE_STRUCT_SQL = f"""
SELECT location, utc, parameter, value, unit,
       {{'double': {NUMBER_SQL}, 'string': CASE WHEN {NUMBER_SQL} IS NULL THEN value END}} AS value_choice
FROM measurements"""

NULL_ONLY_COLUMNS_SQL = "WITH " + CLEAN_READINGS_SQL + """,
counts AS (
  SELECT source_file, count(city) AS city, count(alpha_2_code) AS alpha_2_code,
         count(local_time) AS local_time, count(parameter) AS parameter, count(unit) AS unit,
         count(latitude) AS latitude, count(longitude) AS longitude, count(attribution) AS attribution,
         count(value) AS value, count(year) AS year, count(month) AS month, count(day) AS day
  FROM clean GROUP BY source_file
)
SELECT source_file, column_name FROM (
  UNPIVOT counts ON city, alpha_2_code, local_time, parameter, unit, latitude, longitude,
                    attribution, value, year, month, day
  INTO NAME column_name VALUE n
) WHERE n = 0"""

UNIT_SPELLING_PROFILE_SQL = f"""
SELECT parameter, unit, count(*) AS rows, count({NUMBER_SQL}) AS numeric_rows,
       count(*) FILTER (WHERE {NUMBER_SQL} > 0) AS positive_rows
FROM measurements GROUP BY 1, 2"""

VALUE_PARSE_FAILURES_SQL = f"""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND {NUMBER_SQL} IS NULL) AS bad_values
FROM measurements GROUP BY 1"""

FILE_ARRIVAL_SUMMARY_SQL = "WITH " + TYPED_READINGS_SQL + f"""
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS rows,
       count(*) FILTER (WHERE parameter IN {TRACKED_SQL} AND v > 0) AS clean_rows,
       count(*) FILTER (WHERE v <= 0 AND parameter IS NOT NULL AND parameter NOT IN {TRACKED_SQL}) AS incoherent_rows,
       min(utc_ts) AS first_reading, max(utc_ts) AS last_reading
FROM typed GROUP BY 1"""

LATE_READINGS_SQL = "WITH " + TYPED_READINGS_SQL + """,
dated AS (
  SELECT location, parameter, utc, source_file,
         TRY_CAST(regexp_extract(source_file, 'ingest/readings/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 1) || '-' ||
                  regexp_extract(source_file, 'ingest/readings/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 2) || '-' ||
                  regexp_extract(source_file, 'ingest/readings/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 3) AS DATE) AS folder_date,
         CAST(utc_ts AT TIME ZONE 'UTC' AS DATE) AS reading_date
  FROM typed
)
SELECT location, parameter, utc, source_file, folder_date,
       CAST(folder_date - reading_date AS INTEGER) AS lateness_days
FROM dated WHERE folder_date - reading_date >= 2"""

FOLDER_DATE_SQL = (
    "TRY_CAST(replace(regexp_extract(source_file, 'ingest/readings/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '/', '-') AS DATE)"
)

CLEAN_RECENT_FOLDERS_SQL = "WITH " + CLEAN_READINGS_SQL.replace(
    "FROM measurements",
    f"FROM (SELECT * FROM measurements WHERE {FOLDER_DATE_SQL} >= (SELECT max({FOLDER_DATE_SQL}) FROM measurements) - INTERVAL 30 DAY)",
) + """
SELECT city, alpha_2_code, local_time, parameter, unit, latitude, longitude, attribution, value, year, month, day FROM clean"""

FILE_REPROCESSING_PLAN_SQL = f"""
WITH received AS (
  SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrived, CAST({WALL_CLOCK_SQL} AS DATE) AS local_date, source_file
  FROM measurements
)
SELECT t.arrived AS arrival_day, r.local_date, r.source_file, count(*) AS rows
FROM (SELECT DISTINCT arrived, local_date FROM received) t
JOIN received r ON r.local_date IS NOT DISTINCT FROM t.local_date AND r.arrived <= t.arrived
GROUP BY 1, 2, 3"""

DUPLICATE_READINGS_SQL = f"""
SELECT {LINE_COLUMNS_SQL}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM measurements GROUP BY ALL HAVING count(*) >= 2"""

DEDUPLICATED_MEASUREMENTS_SQL = f"""
SELECT {LINE_COLUMNS_SQL}, arg_min(source_file, (arrived_at, source_file)) AS source_file,
       min(arrived_at) AS arrived_at
FROM measurements GROUP BY ALL"""

ATTRIBUTION_SOURCES_SQL = "WITH " + CLEAN_READINGS_SQL + """,
entries AS (
  SELECT DISTINCT rid, location, city, e.name AS name, e.url AS url
  FROM (SELECT row_number() OVER () AS rid, location, city, unnest(attribution) AS e FROM clean)
)
SELECT name, url, count(*) AS readings, count(DISTINCT location) AS stations, count(DISTINCT city) AS cities
FROM entries GROUP BY 1, 2"""

UNMATCHED_COUNTRY_CODES_SQL = "WITH " + CLEAN_READINGS_SQL + """
SELECT alpha_2_code AS country, count(*) AS readings, count(DISTINCT location) AS stations,
       count(DISTINCT city) AS cities
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM countries k WHERE k.alpha_2_code = c.alpha_2_code)
GROUP BY 1"""

COUNTRY_DAILY_SUMMARY_SQL = "WITH " + CURATED_READINGS_SQL + """
SELECT english_short_name AS country, year, month, day, count(DISTINCT location) AS stations,
       count(DISTINCT city) AS cities, count(*) AS clean_readings,
       max(value) FILTER (WHERE parameter = 'pm25') AS max_pm25,
       avg(value) FILTER (WHERE parameter = 'pm25') AS mean_pm25
FROM curated GROUP BY 1, 2, 3, 4"""

CONVERSION_FACTOR_CHECK_SQL = """
SELECT trim(gas, E' \\t') AS gas, ppm, molecular_weight, 24.45 / molecular_weight / 1000 AS expected_ppm,
       abs(ppm - 24.45 / molecular_weight / 1000) <= 0.01 * (24.45 / molecular_weight / 1000) AS consistent
FROM gas_factors"""

READINGS_IN_PPM_SQL = f"""
WITH factors AS (SELECT trim(gas, E' \\t') AS gas, ppm FROM gas_factors),
rows AS (SELECT *, {NUMBER_SQL} AS v FROM measurements)
SELECT r.location, r.city, r.country, r.local AS local_time, r.parameter, r.unit, r.v AS value,
       CASE WHEN r.unit = 'µg/m³' THEN r.v * f.ppm WHEN r.unit = 'ppm' THEN r.v END AS value_ppm
FROM rows r JOIN factors f ON f.gas = r.parameter
WHERE r.v > 0"""

