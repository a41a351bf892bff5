"""Station profiles on made-up readings."""

import datetime as dt

from airq.operators import stations
from tests.rows import readings as make


def test_latest_reading_picks_instant_then_value_then_unit(spark):
    raw = make(
        spark,
        {"utc": "2024-03-11T05:00:00.000Z", "value": "9"},
        {"utc": "2024-03-11T06:00:00.000Z", "value": "3", "unit": "ppm"},
        {"utc": "2024-03-11T06:00:00.000Z", "value": "3", "unit": None},
        {"utc": "2024-03-11T06:00:00.000Z", "value": "2", "unit": "a"},
        {"utc": "2024-03-11T07:00:00.000Z", "value": "-1"},
    )
    row = stations.latest_reading(raw).first()
    assert row.utc_ts.astimezone(dt.timezone.utc).hour == 6 and row.value == 3.0 and row.unit == "ppm"


def test_gaps_over_six_hours(spark):
    raw = make(
        spark,
        {"utc": "2024-03-11T00:00:00.000Z"},
        {"utc": "2024-03-11T06:00:00.000Z"},
        {"utc": "2024-03-11T06:00:00.000Z"},
        {"utc": "2024-03-11T12:30:00.000Z", "value": "n/a"},
    )
    got = [r.gap_hours for r in stations.reporting_gaps(raw, 6.0).collect()]
    assert got == [6.5]


def test_completeness_counts_distinct_hours(spark):
    raw = make(
        spark,
        {"local": "2024-03-11T08:00:00+03:00"},
        {"local": "2024-03-11T08:30:00+03:00"},
        {"local": "2024-03-11T09:00:00+03:00"},
        {"local": "2024-03-11T10:00:00+03:00", "value": "0"},
    )
    row = stations.reporting_completeness(raw).first()
    assert row.hours_reported == 2 and abs(row.completeness - 2 / 24) < 1e-12


def test_directory_sorts_by_code_point(spark):
    raw = make(spark, {"city": "b"}, {"city": "B"}, {"city": "b "}, {"city": None}, {"country": "NA"})
    row = stations.station_directory(raw).first()
    assert row.cities == ["Alpha", "B", "b", "b "] and row.countries == ["AA", "NA"] and row.rows == 5


def test_unit_conflicts(spark):
    raw = make(
        spark,
        {"location": "S1", "parameter": "co", "unit": "ppm"},
        {"location": "S1", "parameter": "co", "unit": "µg/m³"},
        {"location": "S1", "parameter": "co", "unit": "µg/m³"},
        {"location": "S1", "parameter": "co", "unit": None},
        {"location": "S2", "parameter": "co", "unit": "ppm"},
        {"location": "S2", "parameter": "co", "unit": None},
    )
    got = sorted((r.location, r.unit or "", r.rows, r.units) for r in stations.unit_conflicts(raw).collect())
    assert got == [("S1", "", 1, 2), ("S1", "ppm", 1, 2), ("S1", "µg/m³", 2, 2)]
