"""Clean, reject and complement rules, validation, value choice, duplicates."""

import datetime as dt


from airq import schemas
from airq.operators import readings
from tests.rows import readings as make


def test_clean_reject_and_complement(spark):
    raw = make(
        spark,
        {"parameter": "pm25", "value": "5"},
        {"parameter": "pm25", "value": "-1"},
        {"parameter": "o3", "value": "5"},
        {"parameter": "o3", "value": "0"},
        {"parameter": "co", "value": None},
        {"parameter": "PM25", "value": "3"},
        {"parameter": "co ", "value": "-2"},
        {"parameter": None, "value": "-2"},
        {"parameter": "so2", "value": "NaN"},
    )
    clean = readings.clean(raw).collect()
    assert [(r.parameter, r.value) for r in clean] == [("pm25", 5.0)]
    rejects = sorted((r.parameter, r.value) for r in readings.incoherent(raw).collect())
    assert rejects == [("co ", -2.0), ("o3", 0.0)]
    comp = readings.complement(raw)
    assert comp.count() + len(clean) == raw.count()
    reasons = {(r.parameter, r.reject_reason) for r in comp.collect()}
    assert ("pm25", "non_positive") in reasons
    assert ("o3", "untracked_parameter") in reasons
    assert ("co", "missing_value") in reasons
    assert ("so2", "missing_value") in reasons
    assert (None, "untracked_parameter") in reasons


def test_clean_dates_come_from_the_wall_clock(spark):
    raw = make(spark, {"local": "2024-03-31T23:30:00-03:00", "utc": "2024-04-01T02:30:00.000Z"}, {"local": None})
    rows = sorted(readings.clean(raw).collect(), key=lambda r: r.year is None)
    assert (rows[0].year, rows[0].month, rows[0].day) == (2024, 3, 31)
    assert (rows[1].year, rows[1].month, rows[1].day) == (None, None, None)


def test_value_choice_struct(spark):
    raw = make(spark, {"value": "1.5"}, {"value": "n/a"}, {"value": None}, {"value": ""}, {"value": "NaN"})
    got = [(r.value_choice["double"], r.value_choice["string"]) for r in readings.value_choice(raw).collect()]
    assert got == [(1.5, None), (None, "n/a"), (None, None), (None, ""), (None, "NaN")]


def test_failed_checks_are_listed_in_order(spark):
    raw = make(
        spark,
        {},
        {"value": "abc", "utc": None, "local": "garbage", "attribution": "[{"},
        {"value": None},
    )
    got = sorted(tuple(r.failed_checks) for r in readings.failed_checks(raw).collect())
    assert got == [
        ("value_missing",),
        ("value_not_number", "utc_unparseable", "local_unparseable", "attribution_invalid"),
    ]


def test_drop_null_columns_removes_columns_not_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, 5)], "a int, b string, c int")
    out = readings.drop_null_columns(df)
    assert out.columns == ["a", "c"] and out.count() == 2


def test_null_only_columns_per_file(spark):
    raw = make(
        spark,
        {"source_file": "f1", "latitude": None, "city": None},
        {"source_file": "f1", "latitude": None},
        {"source_file": "f2"},
        {"source_file": "f3", "value": "-1"},
    )
    got = sorted(
        (r.source_file, r.column_name)
        for r in readings.null_only_columns(readings.clean(raw, keep=("source_file",))).collect()
    )
    assert got == [("f1", "latitude")]


def test_deduplicate_keeps_earliest_copy_and_is_idempotent(spark):
    t0 = dt.datetime(2024, 3, 11, 23, 30, tzinfo=dt.timezone.utc)
    raw = make(
        spark,
        {"source_file": "b.csv", "arrived_at": t0},
        {"source_file": "a.csv", "arrived_at": t0},
        {"source_file": "a-resent.csv", "arrived_at": t0 + dt.timedelta(hours=3)},
        {"source_file": "a.csv", "arrived_at": t0},
        {"city": None, "source_file": "c.csv", "arrived_at": t0},
        {"city": None, "source_file": "d.csv", "arrived_at": t0 - dt.timedelta(hours=1)},
    )
    once = readings.deduplicate_lines(raw)
    rows = sorted((r.city or "", r.source_file) for r in once.collect())
    assert rows == [("", "d.csv"), ("Alpha", "a.csv")]
    twice = readings.deduplicate_lines(once)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))
    dup = readings.duplicate_lines(raw).collect()
    assert sorted((r.copies, r.files) for r in dup) == [(2, 2), (4, 3)]


def test_late_readings(spark):
    raw = make(
        spark,
        {"utc": "2024-03-09T23:00:00.000Z", "source_file": "ingest/readings/2024/03/11/f.csv"},
        {"utc": "2024-03-10T00:00:00.000Z", "source_file": "ingest/readings/2024/03/11/f.csv"},
        {"utc": None, "source_file": "ingest/readings/2024/03/11/f.csv"},
    )
    got = [(r.utc, r.lateness_days) for r in readings.late_readings(raw, 2).collect()]
    assert got == [("2024-03-09T23:00:00.000Z", 2)]


def test_unit_profile_keeps_spellings_apart(spark):
    raw = make(spark, {"unit": "µg/m³"}, {"unit": "µg/m3"}, {"unit": "μg/m³", "value": "NaN"}, {"unit": None, "value": "-1"})
    got = {r.unit: (r.rows, r.numeric_rows, r.positive_rows) for r in readings.unit_spelling_profile(raw).collect()}
    assert got == {"µg/m³": (1, 1, 1), "µg/m3": (1, 1, 1), "μg/m³": (1, 0, 0), None: (1, 1, 0)}


def test_value_parse_failures(spark):
    raw = make(spark, {"value": ""}, {"value": "n/a"}, {"value": "NaN"}, {"value": "-999"}, {"value": " 1.5"}, {"value": None})
    row = readings.value_parse_failures(raw).first()
    assert (row.rows, row.null_values, row.bad_values) == (6, 1, 3)


def test_typed_columns(spark):
    raw = make(spark, {})
    row = readings.typed(raw).first()
    assert row.local_wall == dt.datetime(2024, 3, 11, 8, 0)
    assert (row.year, row.month, row.day, row.hour) == (2024, 3, 11, 8)
    assert row.value == 10.0
    assert row.attribution[0]["name"] == 'Agency, "North"'


def test_lines_that_occur_once_are_not_shuffled_whole(spark):
    rows = make(spark, *({"location": f"S{i % 90}", "source_file": f"f{i}.csv"} for i in range(100)))
    marked = readings._with_repeats_marked(rows, schemas.READING_FILE_COLUMNS)
    assert marked.where("_repeats").count() == 20
    assert readings.deduplicate_lines(rows).count() == 90
    assert [(r.copies, r.files) for r in readings.duplicate_lines(rows).collect()] == [(2, 2)] * 10
