"""Station and city profile jobs: daily summaries, completeness, latest
readings, reporting gaps, the station directory, distinct-station estimates
and monthly PM2.5 statistics."""

from pyspark.sql import DataFrame, SparkSession

from airq import functions as AF
from airq.operators import percentiles, stations
from airq.plans import inputs
from airq.plans.sql_fragments import CLEAN_READINGS_SQL, TYPED_READINGS_SQL
from airq.sources import catalog, files, storage, tables


def station_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, local day, pollutant and unit: count, min, max and mean of positive readings."""
    return stations.station_daily_summary(tables.read_measurements(spark, source_dir))


def station_reporting_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and local day: hours with at least one valid reading, out of 24."""
    return stations.reporting_completeness(tables.read_measurements(spark, source_dir))


def station_latest_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent valid reading of each station and pollutant."""
    return stations.latest_reading(tables.read_measurements(spark, source_dir))


def station_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silences longer than six hours between consecutive reports of a station and pollutant."""
    return stations.reporting_gaps(tables.read_measurements(spark, source_dir), 6.0)


def station_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One entry per station: cities, countries, pollutants, rows, first and last reading."""
    return stations.station_directory(tables.read_measurements(spark, source_dir))


def approx_distinct_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per country code and UTC day."""
    return stations.approx_distinct_stations(tables.read_measurements(spark, source_dir))


def city_monthly_pm25_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean PM2.5 per city and local month."""
    return stations.monthly_pm25_quantiles(inputs.clean_rows(spark, source_dir))


def city_pm25_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean clean PM2.5 per city with the previous month's mean and the change."""
    return stations.month_over_month(inputs.clean_rows(spark, source_dir))


def station_unit_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations reporting one pollutant in several unit spellings, per spelling."""
    return stations.unit_conflicts(tables.read_measurements(spark, source_dir))


def station_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and pollutant: shared reading times, those at which it alone sets its city's figure, and its ratio to the others."""
    rows = inputs.clean_rows(spark, source_dir, keep=("location",)).where("city is not null and local_time is not null")
    return stations.influence(rows.withColumn("value", AF.to_ppm("parameter", "value", "unit")))


def city_trailing_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentiles of each city's pollutants over the 28 days up to each day, from stored daily summaries."""
    path = storage.new_version(spark, "daily_summaries")
    summaries = percentiles.daily_summaries(inputs.clean_rows(spark, source_dir))
    files.write_snapshot(summaries, path)
    catalog.register_table(spark, "daily_summaries", path, summaries.schema, keys=())
    return percentiles.trailing_percentiles(spark.read.schema(summaries.schema).parquet(path))


# Reference queries (DuckDB) stating what each job returns.

STATION_UNIT_CONFLICTS_SQL = """
WITH per_unit AS (
  SELECT location, parameter, unit, count(*) AS rows FROM measurements GROUP BY 1, 2, 3
)
SELECT location, parameter, unit, rows, units FROM (
  SELECT *, count(unit) OVER (PARTITION BY location, parameter) AS units FROM per_unit
) WHERE units >= 2"""

STATION_DAILY_SUMMARY_SQL = "WITH " + TYPED_READINGS_SQL + """
SELECT location, CAST(year(wall) AS INTEGER) AS year, CAST(month(wall) AS INTEGER) AS month,
       CAST(day(wall) AS INTEGER) AS day, parameter, unit, count(*) AS readings,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM typed WHERE v > 0 GROUP BY 1, 2, 3, 4, 5, 6"""

STATION_REPORTING_COMPLETENESS_SQL = "WITH " + TYPED_READINGS_SQL + """
SELECT location, CAST(wall AS DATE) AS day, CAST(count(DISTINCT hour(wall)) AS INTEGER) AS hours_reported,
       count(DISTINCT hour(wall)) / 24.0 AS completeness
FROM typed WHERE v > 0 AND wall IS NOT NULL GROUP BY 1, 2"""

STATION_LATEST_READING_SQL = "WITH " + TYPED_READINGS_SQL + """,
valid AS (SELECT location, parameter, utc_ts, v, unit FROM typed WHERE utc_ts IS NOT NULL AND v > 0),
latest AS (SELECT location, parameter, max(utc_ts) AS utc_ts FROM valid GROUP BY 1, 2),
best AS (
  SELECT l.location, l.parameter, l.utc_ts, max(v.v) AS value
  FROM latest l JOIN valid v ON v.location IS NOT DISTINCT FROM l.location
   AND v.parameter IS NOT DISTINCT FROM l.parameter AND v.utc_ts = l.utc_ts
  GROUP BY 1, 2, 3
)
SELECT b.location, b.parameter, b.utc_ts, b.value, min(v.unit) AS unit
FROM best b JOIN valid v ON v.location IS NOT DISTINCT FROM b.location
 AND v.parameter IS NOT DISTINCT FROM b.parameter AND v.utc_ts = b.utc_ts AND v.v = b.value
GROUP BY 1, 2, 3, 4"""

STATION_REPORTING_GAPS_SQL = "WITH " + TYPED_READINGS_SQL + """,
instants AS (SELECT DISTINCT location, parameter, utc_ts FROM typed WHERE utc_ts IS NOT NULL),
pairs AS (
  SELECT location, parameter, lag(utc_ts) OVER (PARTITION BY location, parameter ORDER BY utc_ts) AS gap_start,
         utc_ts AS gap_end
  FROM instants
)
SELECT location, parameter, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM pairs WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 6 HOUR"""

STATION_DIRECTORY_SQL = "WITH " + TYPED_READINGS_SQL + """
SELECT location,
       list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))) AS cities,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries,
       list_sort(list_distinct(list(parameter) FILTER (WHERE parameter IS NOT NULL))) AS parameters,
       count(*) AS rows, min(utc_ts) AS first_reading, max(utc_ts) AS last_reading
FROM typed GROUP BY 1"""

CITY_PM25_MONTH_OVER_MONTH_SQL = "WITH " + CLEAN_READINGS_SQL + """,
monthly AS (
  SELECT city, year, month, avg(value) AS pm25_avg
  FROM clean WHERE parameter = 'pm25' AND city IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.city, m.year, m.month, m.pm25_avg, p.pm25_avg AS prev_pm25_avg, m.pm25_avg - p.pm25_avg AS change
FROM monthly m LEFT JOIN monthly p
  ON p.city = m.city AND p.year * 12 + p.month + 1 = m.year * 12 + m.month"""


# Compares every station with each other one of its city at the same time.
STATION_INFLUENCE_SQL = "WITH " + CLEAN_READINGS_SQL + """,
station AS (
  SELECT city, location, parameter, local_time,
         max(CASE WHEN unit = 'µg/m³' AND parameter = 'co' THEN value * 0.000873
                  WHEN unit = 'µg/m³' AND parameter = 'so2' THEN value * 0.000382 ELSE value END) AS value
  FROM clean WHERE city IS NOT NULL AND local_time IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT a.city, a.location, a.parameter, a.local_time, a.value, max(b.value) AS highest_other, avg(b.value) AS mean_other
  FROM station a JOIN station b
    ON a.city = b.city AND a.parameter = b.parameter AND a.local_time = b.local_time AND a.location IS DISTINCT FROM b.location
  GROUP BY ALL
)
SELECT city, location, parameter, count(*) AS shared_times, count(*) FILTER (WHERE value > highest_other) AS highest_times,
       avg(value / mean_other) AS mean_ratio
FROM compared GROUP BY ALL"""
