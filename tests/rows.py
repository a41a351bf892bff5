"""Small raw readings built by the tests.  Station names, cities and values
are made up for the tests."""

import datetime as dt

from airq import schemas

DEFAULT = {
    "location": "Station A",
    "city": "Alpha",
    "country": "AA",
    "utc": "2024-03-11T05:00:00.000Z",
    "local": "2024-03-11T08:00:00+03:00",
    "parameter": "pm25",
    "value": "10",
    "unit": "µg/m³",
    "latitude": 1.0,
    "longitude": 2.0,
    "attribution": '[{"name":"Agency, \\"North\\"","url":"https://example.org/a"}]',
    "source_file": "ingest/readings/2024/03/11/feed-20240311.csv",
    "arrived_at": dt.datetime(2024, 3, 11, 23, 30, tzinfo=dt.timezone.utc),
}


def readings(spark, *rows):
    """A measurements DataFrame; each row is a dict overriding the defaults."""
    data = [tuple({**DEFAULT, **r}[f.name] for f in schemas.MEASUREMENTS.fields) for r in rows]
    return spark.createDataFrame(data, schemas.MEASUREMENTS)


COUNTRY_ROWS = [
    ("Alphaland", "AA", "AAA", "004", "ISO 3166-2:AA"),
    ("Namibia", "NA", "NAM", "516", "ISO 3166-2:NA"),
    ("Beta, Republic of (the)", "BB", "BBB", "010", "ISO 3166-2:BB"),
]


def countries(spark, rows=COUNTRY_ROWS):
    return spark.createDataFrame(rows, schemas.COUNTRIES)
