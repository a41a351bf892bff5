"""The four analytic views as SQL text, for a catalog that keeps them for every session.

Each text reads the curated table by name and returns the rows and columns of the
function in `views` with the same purpose.  Thresholds, factors and the form of local
times come from the settings, so both always follow the same rules.
"""

from airq.functions.readings import WALL_CLOCK_PATTERN
from airq.settings import AIR_INDEX_LEVELS, MICROGRAMS_PER_CUBIC_METRE, PPM_FACTORS


def _wide(table: str, place: str, name: str) -> str:
    """One row for each place and reading time with the largest value of each pollutant."""
    def largest(pollutant: str) -> str:
        factor = PPM_FACTORS.get(pollutant)
        value = f"IF(unit = '{MICROGRAMS_PER_CUBIC_METRE}', value * {factor!r}D, value)" if factor else "value"
        return f"max(CASE WHEN parameter = '{pollutant}' THEN {value} ELSE 0D END) AS {pollutant}"

    return f"""
SELECT {place} AS {name}, local_time, year, month, day, {largest('co')}, {largest('so2')}, {largest('pm25')}
FROM {table} GROUP BY {place}, local_time, year, month, day"""


def _hour() -> str:
    pattern = WALL_CLOCK_PATTERN.replace("\\", "\\\\")
    return f"hour(try_cast(nullif(regexp_extract(local_time, '{pattern}', 0), '') AS TIMESTAMP_NTZ))"


def _rounded_mean(column: str, digits: int = 6) -> str:
    """A mean in exact decimals, which the order of rows can't change; in doubles for values out of their range."""
    exact = f"try_cast({column} AS DECIMAL(38, 18))"
    return f"""coalesce(CASE WHEN count({exact}) = count({column}) THEN CAST(round(try_avg({exact}), {digits}) AS DOUBLE) END,
    round(avg({column}), {digits}))"""


def monthly_city_pollution(table: str) -> str:
    return f"""
WITH wide AS ({_wide(table, 'city', 'city')})
SELECT city, year, month, avg(co) AS co_avg, avg(so2) AS so_avg
FROM wide GROUP BY city, year, month ORDER BY co_avg DESC, so_avg DESC"""


def daily_top_cities(table: str, k: int = 5) -> str:
    return f"""
WITH wide AS ({_wide(table, 'city', 'city')}),
daily AS (SELECT city, year, month, day, {_rounded_mean('pm25')} AS pm25_avg FROM wide GROUP BY city, year, month, day),
ranked AS (SELECT *, rank() OVER (PARTITION BY year, month, day ORDER BY pm25_avg DESC) AS place FROM daily)
SELECT city, year, month, day, pm25_avg FROM ranked WHERE place <= {k} ORDER BY day"""


def top_city_gas_stats(table: str, k: int = 10) -> str:
    return f"""
WITH wide AS ({_wide(table, 'city', 'city')}),
hourly AS (
  SELECT city, year, month, day, {_hour()} AS hour, {_rounded_mean('pm25')} AS pm25_avg
  FROM wide WHERE year IS NOT NULL GROUP BY city, year, month, day, {_hour()}
),
ranked AS (SELECT *, rank() OVER (PARTITION BY year, month, day, hour ORDER BY pm25_avg DESC) AS place FROM hourly)
SELECT city, year, month, day, avg(so2) AS mean_so2, avg(co) AS mean_co,
       count(DISTINCT co) AS mode_co, count(DISTINCT so2) AS mode_so2,
       percentile_approx(so2, 0.5, 10000) AS median_so2, percentile_approx(co, 0.5, 10000) AS median_co
FROM wide LEFT SEMI JOIN (SELECT city, year, month, day FROM ranked WHERE place <= {k}) leaders USING (city, year, month, day)
GROUP BY city, year, month, day"""


def country_air_index(table: str) -> str:
    levels = ", ".join(
        f"named_struct('index', {index}, 'status', '{status}', 'pm25', {pm25}D, 'co', {co}D, 'so2', {so2}D)"
        for index, status, pm25, co, so2 in AIR_INDEX_LEVELS
    )
    return f"""
WITH wide AS ({_wide(table, 'english_short_name', 'country')}),
levels AS (
  SELECT *, explode(filter(array({levels}), x -> pm25 > x.pm25 OR co > x.co OR so2 > x.so2)) AS level FROM wide
)
SELECT DISTINCT country, {_hour()} AS hour, year, month, day, co, so2, pm25, level.status AS status, level.index AS index
FROM levels ORDER BY index DESC, country, hour, year, month, day"""


#: The names under which the catalog keeps the views.
STORED_VIEWS = {
    "query_1": monthly_city_pollution,
    "query_2": daily_top_cities,
    "query_3": top_city_gas_stats,
    "query_4": country_air_index,
}
