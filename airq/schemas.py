"""Declared schemas of every input and the shared output types.

Inputs are always read with these schemas, never inferred, so a malformed file
cannot change column types.
"""

from pyspark.sql import types as T

ATTRIBUTION_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
)

# The eleven columns of a readings CSV, in file order.
READING_FILE_COLUMNS = (
    "location",
    "city",
    "country",
    "utc",
    "local",
    "parameter",
    "value",
    "unit",
    "latitude",
    "longitude",
    "attribution",
)

READINGS_CSV = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("utc", T.StringType()),
        T.StructField("local", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("attribution", T.StringType()),
    ]
)

# Readings as landed: file columns plus the file they came in and its arrival.
MEASUREMENTS = T.StructType(
    READINGS_CSV.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("english_short_name", T.StringType()),
        T.StructField("alpha_2_code", T.StringType()),
        T.StructField("alpha_3_code", T.StringType()),
        T.StructField("numeric_code", T.StringType()),
        T.StructField("iso_3166_2", T.StringType()),
    ]
)

# Header names of the delivered country CSV, mapped to column names.
COUNTRY_CSV_HEADERS = (
    ("English short name", "english_short_name"),
    ("Alpha-2 code", "alpha_2_code"),
    ("Alpha-3 code", "alpha_3_code"),
    ("Numeric code", "numeric_code"),
    ("ISO 3166-2", "iso_3166_2"),
)

GAS_FACTORS = T.StructType(
    [
        T.StructField("gas", T.StringType()),
        T.StructField("ug_m3", T.IntegerType()),
        T.StructField("ppm", T.DoubleType()),
        T.StructField("molecular_weight", T.DoubleType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

UPLOAD_EVENTS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The parts of an object-storage notification body that the jobs use.
UPLOAD_EVENT_BODY = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("eventTime", T.StringType()),
                        T.StructField("eventName", T.StringType()),
                        T.StructField(
                            "s3",
                            T.StructType(
                                [
                                    T.StructField(
                                        "bucket", T.StructType([T.StructField("name", T.StringType())])
                                    ),
                                    T.StructField(
                                        "object",
                                        T.StructType(
                                            [
                                                T.StructField("key", T.StringType()),
                                                T.StructField("size", T.LongType()),
                                            ]
                                        ),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

TABLE_SCHEMAS = {
    "measurements": MEASUREMENTS,
    "countries": COUNTRIES,
    "gas_factors": GAS_FACTORS,
    "metrics": METRICS,
    "upload_events": UPLOAD_EVENTS,
}

# Column order of the clean and reject tables (partition columns last).
CLEAN_COLUMNS = (
    "city",
    "alpha_2_code",
    "local_time",
    "parameter",
    "unit",
    "latitude",
    "longitude",
    "attribution",
    "value",
    "year",
    "month",
    "day",
)

COUNTRY_ATTRIBUTES = ("english_short_name", "alpha_3_code", "numeric_code", "iso_3166_2")

# Column order of the curated fact table.
CURATED_COLUMNS = (
    "alpha_2_code",
    "city",
    "local_time",
    "parameter",
    "unit",
    "latitude",
    "longitude",
    "attribution",
    "value",
) + COUNTRY_ATTRIBUTES + ("year", "month", "day")

DATE_PARTITIONS = ("year", "month", "day")


def _fields(names, types):
    return T.StructType([T.StructField(n, types[n]) for n in names])


_STORED_TYPES = {
    "city": T.StringType(),
    "alpha_2_code": T.StringType(),
    "local_time": T.StringType(),
    "parameter": T.StringType(),
    "unit": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "attribution": ATTRIBUTION_TYPE,
    "value": T.DoubleType(),
    "english_short_name": T.StringType(),
    "alpha_3_code": T.StringType(),
    "numeric_code": T.StringType(),
    "iso_3166_2": T.StringType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "day": T.IntegerType(),
}

# Stored layouts of the clean (and reject) table and the curated table.
CLEAN_TABLE = _fields(CLEAN_COLUMNS, _STORED_TYPES)
CURATED_TABLE = _fields(CURATED_COLUMNS, _STORED_TYPES)
