"""Parsing of raw text: numbers, wall clocks, instants, attribution, units."""

import datetime as dt

from pyspark.sql import functions as F

from airq import functions as AF


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first().y


def test_number_accepts_plain_decimals_only(spark):
    cases = {
        "1.5": 1.5,
        " 2": 2.0,
        "-0.5": -0.5,
        "1e-3": 0.001,
        "2.5E2": 250.0,
        ".5": 0.5,
        "-999": -999.0,
        "0": 0.0,
        "NaN": None,
        "inf": None,
        "1.5d": None,
        "n/a": None,
        "": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, AF.number, text) == want, text


def test_wall_clock_ignores_offset_and_session_zone(spark):
    assert _one(spark, AF.wall_clock, "2020-03-01T00:30:00+05:30") == dt.datetime(2020, 3, 1, 0, 30)
    assert _one(spark, AF.wall_clock, "2024-03-11 08:00:00-04:00") == dt.datetime(2024, 3, 11, 8, 0)
    assert _one(spark, AF.wall_clock, "not a time") is None
    assert _one(spark, AF.wall_clock, "2024-02-30T00:00:00+00:00") is None
    row = (
        spark.createDataFrame([("2020-03-01T00:30:00+05:30",)], "x string")
        .select(F.dayofmonth(AF.wall_clock("x")).alias("d"), F.hour(AF.wall_clock("x")).alias("h"))
        .first()
    )
    assert (row.d, row.h) == (1, 0)


def test_utc_instant_and_date(spark):
    df = spark.createDataFrame([("2024-03-11T23:30:00.000Z",), ("2024-03-11 23:30:00",), (None,)], "x string")
    rows = df.select(AF.utc_instant("x").alias("t"), AF.utc_date(AF.utc_instant("x")).alias("d")).collect()
    assert rows[0].d == dt.date(2024, 3, 11)
    assert rows[0].t.astimezone(dt.timezone.utc) == dt.datetime(2024, 3, 11, 23, 30, tzinfo=dt.timezone.utc)
    assert rows[1].t is None and rows[2].t is None


def test_attribution_round_trip_and_invalid_text(spark):
    texts = ['[{"name":"a, \\"b\\"","url":"u"}]', '[{"name":"a"', None, '{"name":"x"}']
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    out = [r.y for r in df.select(AF.attribution("x").alias("y")).collect()]
    assert out[0][0]["name"] == 'a, "b"' and out[0][0]["url"] == "u"
    assert out[1] is None and out[2] is None and out[3] is None


def test_to_ppm_converts_only_the_exact_unit(spark):
    rows = [
        ("co", 1000.0, "µg/m³"),
        ("so2", 1000.0, "µg/m³"),
        ("pm25", 1000.0, "µg/m³"),
        ("co", 1000.0, "µg/m3"),
        ("co", 1000.0, "μg/m³"),
        ("co", 4.0, "ppm"),
    ]
    df = spark.createDataFrame(rows, "p string, v double, u string")
    out = [r.y for r in df.select(AF.to_ppm("p", "v", "u").alias("y")).collect()]
    assert [round(x, 6) for x in out] == [0.873, 0.382, 1000.0, 1000.0, 1000.0, 4.0]


def test_folder_date(spark):
    got = _one(spark, AF.folder_date, "ingest/readings/2024/03/30/feed00-002-20240330-resent.csv")
    assert got == dt.date(2024, 3, 30)


def test_command_line_lists_jobs():
    from airq.__main__ import find_job, job_names

    names = job_names()
    assert "run_batch_ingest" in names and "daily_top_cities" in names
    assert "merge_day" not in names and find_job("merge_day") is None


def test_attribution_must_be_valid_json_to_its_end(spark):
    texts = ['[{"name":"A","url":"u"}]', "[{'name':'A','url':'u'}]", '[{"name":"A","url":"u"}] more', '[{"name":"A"', "[]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = df.select("i", AF.attribution("t").isNotNull().alias("valid")).orderBy("i").collect()
    assert [r.valid for r in valid] == [True, False, False, False, True]
