"""Column expressions shared by the jobs: parsing of raw text, unit
conversion and the row rules that decide clean and rejected readings.

All of them are built from `pyspark.sql.functions`, so they run inside the JVM
and whole-stage code generation; none is a Python UDF.
"""

from airq.functions.readings import (
    attribution,
    folder_date,
    is_clean,
    is_incoherent,
    is_number_text,
    is_tracked,
    number,
    micros_of_wall,
    to_ppm,
    utc_date,
    utc_instant,
    wall_clock,
)

__all__ = [
    "attribution",
    "folder_date",
    "is_clean",
    "is_incoherent",
    "is_number_text",
    "is_tracked",
    "number",
    "micros_of_wall",
    "to_ppm",
    "utc_date",
    "utc_instant",
    "wall_clock",
]
