"""Parsing and classification of raw reading columns.

Raw readings arrive as text.  These expressions type them without depending
on the session time zone and without raising on bad input:

* a value is a number only when its text, without surrounding blanks, is a
  plain decimal (exponent form allowed); `NaN`, `inf`, `1.5d` and the like are
  not numbers, although Spark's own cast would accept them;
* the local time is a wall clock: the date and time written in the text, with
  its offset ignored;
* the UTC time is an instant, parsed only when the text carries a zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq import schemas
from airq.settings import MICROGRAMS_PER_CUBIC_METRE, PPM_FACTORS, TRACKED_POLLUTANTS

# A plain decimal number with optional sign, fraction and exponent, between
# optional blanks.  The captured group is the number without the blanks.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Date and time at the start of an ISO-8601 text; `T` or a blank between them.
WALL_CLOCK_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"

# An ISO-8601 instant: date, time and an explicit zone (Z or an offset).
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}:?[0-9]{2})$"
)

# Arrival folder written in a landing path: ingest/readings/YYYY/MM/DD/.
FOLDER_DATE_PATTERN = r"ingest/readings/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(text) -> Column:
    """The number written in `text`, or null when it is not a plain decimal."""
    digits = F.regexp_extract(_col(text), DECIMAL_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("double"))


def is_number_text(text) -> Column:
    """True when `text` is a plain decimal, false otherwise (null stays null)."""
    return _col(text).rlike(DECIMAL_PATTERN)


def wall_clock(text) -> Column:
    """Date and time written in `text` as `timestamp_ntz`, ignoring any offset."""
    written = F.regexp_extract(_col(text), WALL_CLOCK_PATTERN, 0)
    return F.when(written != "", written.try_cast("timestamp_ntz"))


def utc_instant(text) -> Column:
    """The instant written in `text`; null without an explicit zone or when invalid."""
    t = _col(text)
    return F.when(t.rlike(INSTANT_PATTERN), t.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def micros_of_wall(wall) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall clock, free of any time zone."""
    w = _col(wall)
    minutes = F.unix_date(F.to_date(w)).cast("long") * 1440 + F.hour(w) * 60 + F.minute(w)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), w) * 1_000_000).cast("long")


def strict_json(text, kind) -> Column:
    """Text parsed as JSON of type `kind`; null unless all of it is valid JSON.

    The text is parsed as a field in front of a marker, which is only found
    when the text ends where its JSON value ends.
    """
    whole = T.StructType().add("value", kind).add("end", T.IntegerType())
    wrapped = F.concat(F.lit('{"value":'), _col(text), F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, whole, {"allowSingleQuotes": "false"})
    return F.when(parsed["end"] == 1, parsed["value"])


def attribution(text) -> Column:
    """Attribution text parsed as a JSON list of {name, url}; null when invalid."""
    t = _col(text)
    return F.when(F.ltrim(t).startswith("["), strict_json(t, schemas.ATTRIBUTION_TYPE))


def folder_date(path) -> Column:
    """Arrival date written in a landing path as .../YYYY/MM/DD/."""
    p = _col(path)
    return F.make_date(
        F.regexp_extract(p, FOLDER_DATE_PATTERN, 1).try_cast("int"),
        F.regexp_extract(p, FOLDER_DATE_PATTERN, 2).try_cast("int"),
        F.regexp_extract(p, FOLDER_DATE_PATTERN, 3).try_cast("int"),
    )


def is_tracked(parameter, tracked=TRACKED_POLLUTANTS) -> Column:
    """Exact, case-sensitive test of the pollutant name."""
    return _col(parameter).isin(*tracked)


def is_clean(parameter, value, tracked=TRACKED_POLLUTANTS) -> Column:
    """A clean reading: tracked pollutant and a positive number."""
    return is_tracked(parameter, tracked) & (_col(value) > 0)


def is_incoherent(parameter, value, tracked=TRACKED_POLLUTANTS) -> Column:
    """A rejected reading: number zero or below and an untracked, non-null pollutant."""
    p = _col(parameter)
    return (_col(value) <= 0) & p.isNotNull() & ~p.isin(*tracked)


def to_ppm(parameter, value, unit, factors=None) -> Column:
    """Gas value in ppm: multiplied by its factor when the unit is exactly µg/m³.

    Pollutants without a factor (PM2.5) and any other unit pass through.
    """
    factors = PPM_FACTORS if factors is None else factors
    p, v, u = _col(parameter), _col(value), _col(unit)
    expr = v
    for gas, factor in factors.items():
        expr = F.when((p == gas) & (u == MICROGRAMS_PER_CUBIC_METRE), v * F.lit(float(factor))).otherwise(expr)
    return expr
