"""Shared SQL building blocks of the reference queries that test the jobs.

The reference queries are written for DuckDB over the input tables registered
under their own names.  They restate each job's rules in plain SQL, so a test
can compare the Spark result with an independent computation.  The fragments
below are common table expressions that several queries start from.
"""

# The number written in `value`: a plain decimal between optional blanks.
NUMBER_SQL = (
    "TRY_CAST(NULLIF(regexp_extract(value, "
    "'^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1), '') AS DOUBLE)"
)

_WALL = "'^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\\.[0-9]+)?)'"

# Date and time written in `local`, offset ignored.
WALL_CLOCK_SQL = (
    f"TRY_CAST(NULLIF(regexp_extract(local, {_WALL}, 1), '') || ' ' || regexp_extract(local, {_WALL}, 2) AS TIMESTAMP)"
)

# The instant written in `utc`, only when it carries a zone.
INSTANT_SQL = (
    "CASE WHEN regexp_full_match(utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    "(?::[0-9]{2}(?:\\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})') THEN TRY_CAST(utc AS TIMESTAMPTZ) END"
)

# The attribution text as a list of {name, url}; null when not a valid JSON list.
ATTRIBUTION_SQL = (
    "CASE WHEN ltrim(attribution) LIKE '[%' AND json_valid(attribution) "
    "THEN from_json(attribution, '[{\"name\":\"VARCHAR\",\"url\":\"VARCHAR\"}]') END"
)

TRACKED_SQL = "('pm25', 'co', 'so2')"

# Raw readings with the number and the wall clock.
TYPED_READINGS_SQL = f"""
typed AS (
  SELECT *, {NUMBER_SQL} AS v, {WALL_CLOCK_SQL} AS wall, {INSTANT_SQL} AS utc_ts
  FROM measurements
)"""

# Clean readings in the clean-table layout, keeping location and source_file.
CLEAN_READINGS_SQL = TYPED_READINGS_SQL + f""",
clean AS (
  SELECT location, source_file, city, country AS alpha_2_code, local AS local_time, parameter, unit,
         latitude, longitude, {ATTRIBUTION_SQL} AS attribution, v AS value,
         CAST(year(wall) AS INTEGER) AS year, CAST(month(wall) AS INTEGER) AS month,
         CAST(day(wall) AS INTEGER) AS day
  FROM typed
  WHERE parameter IN {TRACKED_SQL} AND v > 0
)"""

# Clean readings with the attributes of their country.
CURATED_READINGS_SQL = CLEAN_READINGS_SQL + """,
curated AS (
  SELECT c.*, k.english_short_name, k.alpha_3_code, k.numeric_code, k.iso_3166_2
  FROM clean c LEFT JOIN countries k ON k.alpha_2_code = c.alpha_2_code
)"""


def wide_sql(place: str, alias: str, fill: str = "0") -> str:
    """CTE `wide`: the largest CO, SO2 (ppm) and PM2.5 per place and reading time."""
    otherwise = f"ELSE {fill}" if fill is not None else ""
    return f""",
wide AS (
  SELECT {place} AS {alias}, local_time, year, month, day,
    max(CASE WHEN parameter = 'co' THEN CASE WHEN unit = 'µg/m³' THEN value * 0.000873 ELSE value END {otherwise} END) AS co,
    max(CASE WHEN parameter = 'so2' THEN CASE WHEN unit = 'µg/m³' THEN value * 0.000382 ELSE value END {otherwise} END) AS so2,
    max(CASE WHEN parameter = 'pm25' THEN value {otherwise} END) AS pm25
  FROM curated
  GROUP BY 1, 2, 3, 4, 5
)"""


CITY_WIDE_SQL = CURATED_READINGS_SQL + wide_sql("city", "city")
COUNTRY_WIDE_SQL = CURATED_READINGS_SQL + wide_sql("english_short_name", "country")
