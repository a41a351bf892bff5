"""Analytic jobs over the curated readings: wide readings, the four views and
their variants, daily and rolling means, and the air-index summaries."""

from pyspark.sql import DataFrame, SparkSession

from airq.operators import air_index, forecast, pivot, revisions, views
from airq.plans import inputs
from airq.plans.sql_fragments import (
    CITY_WIDE_SQL,
    CLEAN_READINGS_SQL,
    COUNTRY_WIDE_SQL,
    CURATED_READINGS_SQL,
    WALL_CLOCK_SQL,
    wide_sql,
)


def city_wide_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per city and reading time with the largest CO, SO2 (ppm) and PM2.5."""
    return inputs.city_wide(spark, source_dir)


def country_wide_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per country name and reading time with the largest CO, SO2 (ppm) and PM2.5."""
    return inputs.country_wide(spark, source_dir)


def monthly_city_pollution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean CO and SO2 per city; absent gases count as 0."""
    return views.monthly_city_pollution(inputs.curated_rows(spark, source_dir))


def monthly_city_pollution_p90(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-months at or above the month's 90th percentile for both CO and SO2."""
    return views.monthly_city_pollution(inputs.curated_rows(spark, source_dir), percentile=0.9)


def monthly_city_pollution_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean CO and SO2 per city over the times where the gas was reported."""
    return views.monthly_city_pollution(inputs.curated_rows(spark, source_dir), fill=None)


def daily_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five cities with the highest mean PM2.5 per local day, ties included."""
    return views.daily_top_cities(inputs.curated_rows(spark, source_dir))


def hourly_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities in the hourly PM2.5 top ten, with their rank."""
    return views.hourly_top_cities(inputs.curated_rows(spark, source_dir))


def top_city_gas_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-day gas statistics of hourly top-ten cities (distinct counts, approximate medians)."""
    return views.top_city_gas_stats(inputs.curated_rows(spark, source_dir))


def top_city_gas_stats_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-day gas statistics of hourly top-ten cities with exact medians and modes."""
    return views.top_city_gas_stats(inputs.curated_rows(spark, source_dir), exact=True)


def country_air_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air-index levels exceeded per country and reading time."""
    return views.country_air_index(inputs.curated_rows(spark, source_dir))


def country_air_index_highest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest air-index level per country and local hour."""
    return views.country_air_index(inputs.curated_rows(spark, source_dir), highest_only=True)


def country_status_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours per status (LOW, MEDIUM, HIGH) per country and local day."""
    return air_index.status_days(country_air_index_highest(spark, source_dir))


def daily_city_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean PM2.5, CO and SO2 per city and local day over the wide readings."""
    return pivot.daily_means(inputs.city_wide(spark, source_dir))


def city_exceedance_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and local day: hours with PM2.5 and hours above each air-index level."""
    return air_index.exceedance_hours(inputs.clean_rows(spark, source_dir))


def city_pollution_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken runs of hours in which a city exceeds an air-index level, with their length and peaks."""
    return air_index.episodes(inputs.city_wide(spark, source_dir))


def city_pm25_rolling_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 24-hour mean PM2.5 of each city at each of its reading times."""
    return pivot.rolling_mean(inputs.city_wide(spark, source_dir), "pm25", 86400)


def daily_mean_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's daily mean PM2.5 as known on every arrival day that brought rows for it."""
    return revisions.daily_mean_revisions(inputs.clean_rows(spark, source_dir, keep=("arrived_at",)))


def city_pm25_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly PM2.5 of the last seven local days, forecast for each city from earlier days."""
    return forecast.forecast(forecast.hourly_series(inputs.city_wide(spark, source_dir)))


# Reference queries (DuckDB) stating what each job returns.

# Wall clock of the `local_time` column of wide rows.
LOCAL_TIME_WALL_SQL = WALL_CLOCK_SQL.replace("local,", "local_time,")

CITY_WIDE_READINGS_SQL = "WITH " + CITY_WIDE_SQL + "\nSELECT * FROM wide"

COUNTRY_WIDE_READINGS_SQL = "WITH " + COUNTRY_WIDE_SQL + "\nSELECT * FROM wide"

MONTHLY_CITY_POLLUTION_SQL = "WITH " + CITY_WIDE_SQL + """
SELECT city, year, month, avg(co) AS co_avg, avg(so2) AS so_avg
FROM wide GROUP BY 1, 2, 3
ORDER BY co_avg DESC, so_avg DESC"""

MONTHLY_CITY_POLLUTION_P90_SQL = "WITH " + CITY_WIDE_SQL + """,
monthly AS (
  SELECT city, year, month, round(avg(co::DECIMAL(38,18)), 6)::DOUBLE AS co_avg,
         round(avg(so2::DECIMAL(38,18)), 6)::DOUBLE AS so_avg
  FROM wide GROUP BY 1, 2, 3
),
cuts AS (
  SELECT year, month, quantile_disc(co_avg, 0.9) AS p_co, quantile_disc(so_avg, 0.9) AS p_so
  FROM monthly GROUP BY 1, 2
)
SELECT m.city, m.year, m.month, m.co_avg, m.so_avg
FROM monthly m JOIN cuts c
  ON c.year IS NOT DISTINCT FROM m.year AND c.month IS NOT DISTINCT FROM m.month
WHERE m.co_avg >= c.p_co AND m.so_avg >= c.p_so"""

MONTHLY_CITY_POLLUTION_OBSERVED_SQL = "WITH " + CURATED_READINGS_SQL + wide_sql("city", "city", None) + """
SELECT city, year, month, avg(co) AS co_avg, avg(so2) AS so_avg
FROM wide GROUP BY 1, 2, 3"""

DAILY_TOP_CITIES_SQL = "WITH " + CITY_WIDE_SQL + """,
daily AS (
  SELECT city, year, month, day, round(avg(pm25::DECIMAL(38,18)), 6)::DOUBLE AS pm25_avg FROM wide GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year, month, day ORDER BY pm25_avg DESC) AS rnk FROM daily
)
SELECT city, year, month, day, pm25_avg FROM ranked WHERE rnk <= 5 ORDER BY day"""

# Hourly mean PM2.5 per city, ranked within each day and hour.
HOURLY_RANKED_SQL = f""",
hourly AS (
  SELECT city, year, month, day, CAST(hour({LOCAL_TIME_WALL_SQL}) AS INTEGER) AS hour,
         round(avg(pm25::DECIMAL(38,18)), 6)::DOUBLE AS pm25_avg
  FROM wide GROUP BY 1, 2, 3, 4, 5
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month, day, hour ORDER BY pm25_avg DESC) AS INTEGER) AS rank
  FROM hourly
)"""

HOURLY_TOP_CITIES_SQL = "WITH " + CITY_WIDE_SQL + HOURLY_RANKED_SQL + """
SELECT city, year, month, day, hour, pm25_avg, rank FROM ranked WHERE rank <= 10"""

TOP_CITY_GAS_STATS_EXACT_SQL = "WITH " + CITY_WIDE_SQL + HOURLY_RANKED_SQL + """,
leaders AS (SELECT DISTINCT city, year, month, day FROM ranked WHERE rank <= 10),
days AS (
  SELECT w.* FROM wide w
  JOIN leaders l ON l.city = w.city AND l.year = w.year AND l.month = w.month AND l.day = w.day
),
co_counts AS (
  SELECT city, year, month, day, co, count(*) AS n FROM days GROUP BY ALL
),
so2_counts AS (
  SELECT city, year, month, day, so2, count(*) AS n FROM days GROUP BY ALL
),
co_mode AS (
  SELECT city, year, month, day, arg_min(co, (-n, co)) AS mode_co FROM co_counts GROUP BY 1, 2, 3, 4
),
so2_mode AS (
  SELECT city, year, month, day, arg_min(so2, (-n, so2)) AS mode_so2 FROM so2_counts GROUP BY 1, 2, 3, 4
),
stats AS (
  SELECT city, year, month, day, avg(so2) AS mean_so2, avg(co) AS mean_co,
         quantile_disc(so2, 0.5) AS median_so2, quantile_disc(co, 0.5) AS median_co,
         count(DISTINCT co) AS distinct_co, count(DISTINCT so2) AS distinct_so2
  FROM days GROUP BY 1, 2, 3, 4
)
SELECT s.city, s.year, s.month, s.day, s.mean_so2, s.mean_co, s.median_so2, s.median_co,
       c.mode_co, o.mode_so2, s.distinct_co, s.distinct_so2
FROM stats s
JOIN co_mode c USING (city, year, month, day)
JOIN so2_mode o USING (city, year, month, day)"""

# The air-index grid: level, status and the thresholds of PM2.5, CO and SO2.
AIR_INDEX_LEVELS_SQL = """
levels(level, status, pm25, co, so2) AS (
  VALUES (1, 'LOW', 15.0::DOUBLE, 4.0::DOUBLE, 0.02::DOUBLE),
         (2, 'MEDIUM', 30.0::DOUBLE, 6.0::DOUBLE, 0.06::DOUBLE),
         (3, 'HIGH', 55.0::DOUBLE, 8.0::DOUBLE, 0.12::DOUBLE)
)"""

COUNTRY_AIR_INDEX_SQL = "WITH " + COUNTRY_WIDE_SQL + "," + AIR_INDEX_LEVELS_SQL + f"""
SELECT DISTINCT w.country, CAST(hour({LOCAL_TIME_WALL_SQL}) AS INTEGER) AS hour, w.year, w.month, w.day,
       w.co, w.so2, w.pm25, l.status, l.level AS "index"
FROM wide w JOIN levels l ON w.pm25 > l.pm25 OR w.co > l.co OR w.so2 > l.so2
ORDER BY "index" DESC"""

# Highest level per country and hour, as CTE `highest`.
HIGHEST_LEVEL_SQL = COUNTRY_WIDE_SQL + "," + AIR_INDEX_LEVELS_SQL + f""",
hourly AS (
  SELECT country, year, month, day, CAST(hour({LOCAL_TIME_WALL_SQL}) AS INTEGER) AS hour,
         max(co) AS co, max(so2) AS so2, max(pm25) AS pm25
  FROM wide GROUP BY 1, 2, 3, 4, 5
),
best AS (
  SELECT h.country, h.year, h.month, h.day, h.hour, h.co, h.so2, h.pm25, max(l.level) AS level
  FROM hourly h JOIN levels l ON h.pm25 > l.pm25 OR h.co > l.co OR h.so2 > l.so2
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
),
highest AS (
  SELECT b.country, b.year, b.month, b.day, b.hour, b.co, b.so2, b.pm25, l.status, b.level AS "index"
  FROM best b JOIN levels l ON l.level = b.level
)"""

COUNTRY_AIR_INDEX_HIGHEST_SQL = "WITH " + HIGHEST_LEVEL_SQL + "\nSELECT * FROM highest"

COUNTRY_STATUS_DAYS_SQL = "WITH " + HIGHEST_LEVEL_SQL + """
SELECT country, year, month, day,
       count(*) FILTER (WHERE status = 'LOW') AS low_hours,
       count(*) FILTER (WHERE status = 'MEDIUM') AS medium_hours,
       count(*) FILTER (WHERE status = 'HIGH') AS high_hours
FROM highest GROUP BY 1, 2, 3, 4"""

DAILY_CITY_MEANS_SQL = "WITH " + CITY_WIDE_SQL + """
SELECT city, year, month, day, avg(pm25) AS pm25_avg, avg(co) AS co_avg, avg(so2) AS so2_avg,
       count(*) AS reading_times
FROM wide GROUP BY 1, 2, 3, 4"""

CITY_PM25_ROLLING_24H_SQL = "WITH " + CITY_WIDE_SQL + f""",
timed AS (
  SELECT city, local_time, {LOCAL_TIME_WALL_SQL} AS local_wall, pm25 FROM wide
)
SELECT a.city, a.local_time, a.local_wall, a.pm25, avg(b.pm25) AS pm25_24h
FROM timed a JOIN timed b
  ON b.city = a.city AND b.local_wall > a.local_wall - INTERVAL 24 HOUR AND b.local_wall <= a.local_wall
WHERE a.city IS NOT NULL AND a.local_wall IS NOT NULL
GROUP BY 1, 2, 3, 4"""

CITY_POLLUTION_EPISODES_SQL = "WITH " + CITY_WIDE_SQL + f""",
hourly AS (
  SELECT city, date_trunc('hour', {LOCAL_TIME_WALL_SQL}) AS hour, max(pm25) AS pm25, max(co) AS co, max(so2) AS so2
  FROM wide WHERE city IS NOT NULL AND {LOCAL_TIME_WALL_SQL} IS NOT NULL GROUP BY 1, 2
),
above AS (
  SELECT h.*, g.status FROM hourly h
  JOIN (VALUES ('LOW', 15, 4, 0.02), ('MEDIUM', 30, 6, 0.06), ('HIGH', 55, 8, 0.12)) g(status, p, c, s)
    ON h.pm25 > g.p OR h.co > g.c OR h.so2 > g.s
),
begun AS (
  SELECT *, CASE WHEN lag(hour) OVER w = hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS first
  FROM above WINDOW w AS (PARTITION BY city, status ORDER BY hour)
),
runs AS (SELECT *, sum(first) OVER (PARTITION BY city, status ORDER BY hour) AS run FROM begun)
SELECT city, status, min(hour)::TIMESTAMP AS episode_start, (max(hour) + INTERVAL 1 HOUR)::TIMESTAMP AS episode_end, count(*) AS hours,
       max(pm25) AS peak_pm25, max(co) AS peak_co, max(so2) AS peak_so2
FROM runs GROUP BY city, status, run"""

CITY_EXCEEDANCE_HOURS_SQL = "WITH " + CLEAN_READINGS_SQL + f""",
hourly AS (
  SELECT city, year, month, day, hour({LOCAL_TIME_WALL_SQL}) AS hour, max(value) AS pm25_max
  FROM clean WHERE parameter = 'pm25' GROUP BY 1, 2, 3, 4, 5
)
SELECT city, year, month, day, count(*) AS hours_reported,
       count(*) FILTER (WHERE pm25_max > 15) AS hours_above_low,
       count(*) FILTER (WHERE pm25_max > 30) AS hours_above_medium,
       count(*) FILTER (WHERE pm25_max > 55) AS hours_above_high
FROM hourly GROUP BY 1, 2, 3, 4"""


# Aggregates the rows known by each arrival day anew.
DAILY_MEAN_REVISIONS_SQL = "WITH " + CLEAN_READINGS_SQL.replace("SELECT location, source_file,", "SELECT location, source_file, arrived_at,") + """,
arrivals AS (
  SELECT DISTINCT city, year, month, day, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day FROM clean
),
known AS (
  SELECT a.city, a.year, a.month, a.day, a.arrival_day, c.local_time, max(CASE WHEN parameter = 'pm25' THEN value ELSE 0 END) AS pm25
  FROM arrivals a JOIN clean c
    ON a.city IS NOT DISTINCT FROM c.city AND a.year IS NOT DISTINCT FROM c.year AND a.month IS NOT DISTINCT FROM c.month
   AND a.day IS NOT DISTINCT FROM c.day AND (c.arrived_at AT TIME ZONE 'UTC')::DATE <= a.arrival_day
  GROUP BY ALL
),
means AS (
  SELECT city, year, month, day, arrival_day, avg(pm25) AS pm25_avg, count(*) AS reading_times FROM known GROUP BY ALL
)
SELECT *, lag(pm25_avg) OVER (PARTITION BY city, year, month, day ORDER BY arrival_day) AS previous_pm25_avg FROM means"""
