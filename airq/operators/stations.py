"""Per-station profiles: daily summaries, completeness, latest readings, gaps
and the station directory.

Series of one station are bounded by the time grid of its readings (at most
one point per quarter hour), so windows partitioned by station stay small even
when a city holds a large share of all rows.  Series are reduced to distinct
instants before any window is applied.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq import functions as AF


def station_daily_summary(raw: DataFrame) -> DataFrame:
    """Per station, local day, pollutant and unit: count, min, max and mean of positive numbers."""
    v = AF.number("value")
    wall = AF.wall_clock("local")
    rows = raw.select(
        "location",
        F.year(wall).alias("year"),
        F.month(wall).alias("month"),
        F.dayofmonth(wall).alias("day"),
        "parameter",
        "unit",
        v.alias("v"),
    ).filter(F.col("v") > 0)
    return rows.groupBy("location", "year", "month", "day", "parameter", "unit").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
    )


def reporting_completeness(raw: DataFrame, hours_in_day: int = 24) -> DataFrame:
    """Per station and wall-clock date: hours with at least one positive reading."""
    wall = AF.wall_clock("local")
    rows = raw.select("location", wall.alias("w"), AF.number("value").alias("v")).filter(
        (F.col("v") > 0) & F.col("w").isNotNull()
    )
    hours = rows.select("location", F.to_date("w").alias("day"), F.hour("w").alias("h")).distinct()
    return hours.groupBy("location", "day").agg(F.count(F.lit(1)).cast("int").alias("hours_reported")).withColumn(
        "completeness", F.col("hours_reported") / F.lit(float(hours_in_day))
    )


def latest_reading(raw: DataFrame) -> DataFrame:
    """Per station and pollutant: the latest instant, the largest number at it,
    and the smallest unit among rows with that instant and number.

    One aggregation, combined map-side: the smallest of (-instant, -number,
    unit is null, unit) orders rows by latest instant, then largest number,
    then smallest non-null unit.
    """
    rows = raw.select(
        "location", "parameter", AF.utc_instant("utc").alias("ts"), AF.number("value").alias("v"), "unit"
    ).filter(F.col("ts").isNotNull() & (F.col("v") > 0))
    order = F.struct(
        (-F.unix_micros("ts")).alias("t"),
        (-F.col("v")).alias("n"),
        F.col("unit").isNull().alias("no_unit"),
        F.col("unit").alias("unit"),
    )
    best = rows.groupBy("location", "parameter").agg(F.min(order).alias("b"))
    return best.select(
        "location",
        "parameter",
        F.timestamp_micros(-F.col("b.t")).alias("utc_ts"),
        (-F.col("b.n")).alias("value"),
        F.col("b.unit").alias("unit"),
    )


def reporting_gaps(raw: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Silences longer than `gap_hours` between consecutive distinct instants
    of a station and pollutant."""
    instants = (
        raw.select("location", "parameter", AF.utc_instant("utc").alias("ts"))
        .filter(F.col("ts").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("location", "parameter").orderBy("ts")
    pairs = instants.select(
        "location", "parameter", F.lag("ts").over(order).alias("gap_start"), F.col("ts").alias("gap_end")
    )
    seconds = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        pairs.filter(F.col("gap_start").isNotNull())
        .withColumn("gap_hours", seconds / F.lit(3_600_000_000.0))
        .filter(F.col("gap_hours") > gap_hours)
    )


def station_directory(raw: DataFrame) -> DataFrame:
    """Per station: sorted distinct cities, countries and pollutants, rows, and
    first and last reading instants."""
    ts = AF.utc_instant("utc")
    return raw.groupBy("location").agg(
        F.sort_array(F.collect_set("city")).alias("cities"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.sort_array(F.collect_set("parameter")).alias("parameters"),
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_reading"),
        F.max(ts).alias("last_reading"),
    )


def approx_distinct_stations(raw: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct stations per country code and UTC day (HyperLogLog++)."""
    ts = AF.utc_instant("utc")
    return (
        raw.select("country", "location", AF.utc_date(ts).alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("country", "day")
        .agg(F.approx_count_distinct("location", relative_sd).alias("stations_approx"))
    )


def monthly_pm25_quantiles(clean_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city and local month: clean PM2.5 readings and approximate p50, p90, p99."""
    rows = clean_rows.filter(F.col("parameter") == "pm25")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("city", "year", "month").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "city", "year", "month", "readings",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def month_over_month(clean_rows: DataFrame) -> DataFrame:
    """Monthly mean clean PM2.5 per city with the previous calendar month's mean."""
    rows = clean_rows.filter(
        (F.col("parameter") == "pm25") & F.col("city").isNotNull() & F.col("year").isNotNull()
    )
    monthly = rows.groupBy("city", "year", "month").agg(F.avg("value").alias("pm25_avg"))
    month_index = F.col("year") * 12 + F.col("month") - 1
    current = monthly.withColumn("_m", month_index)
    previous = monthly.select(
        F.col("city").alias("_pcity"), (month_index + 1).alias("_pm"), F.col("pm25_avg").alias("prev_pm25_avg")
    )
    joined = current.join(
        previous, (F.col("city") == F.col("_pcity")) & (F.col("_m") == F.col("_pm")), "left"
    )
    return joined.select(
        "city", "year", "month", "pm25_avg", "prev_pm25_avg",
        (F.col("pm25_avg") - F.col("prev_pm25_avg")).alias("change"),
    )


def unit_conflicts(raw: DataFrame) -> DataFrame:
    """Stations that report one pollutant in more than one unit spelling.

    One row per (station, pollutant, unit) of such a pair, with its rows and
    the number of distinct non-null spellings of the pair.  The window runs on
    one row per spelling, so it stays small.
    """
    per_unit = raw.groupBy("location", "parameter", "unit").agg(F.count(F.lit(1)).alias("rows"))
    pair = Window.partitionBy("location", "parameter")
    spellings = F.count("unit").over(pair)
    return per_unit.withColumn("units", spellings).filter(F.col("units") >= 2)


def influence(readings: DataFrame) -> DataFrame:
    """How often each station alone sets the highest value of its city, and how far it is from the others.

    `readings` has city, location, parameter, local_time and value.  A time is shared
    when another station of the city reports the pollutant too.  The other stations'
    mean comes from the city's sum at that time, in which the largest value is kept apart,
    so a far too high reading takes no digits from the others.
    """
    station = readings.groupBy("city", "location", "parameter", "local_time").agg(F.max("value").alias("value"))
    together = Window.partitionBy("city", "parameter", "local_time")
    station = station.withColumn("n", F.count(F.lit(1)).over(together)).withColumn("top", F.max("value").over(together))
    is_top = F.col("value") == F.col("top")
    station = station.withColumn("tops", F.count(F.when(is_top, 1)).over(together)).withColumn(
        "rest", F.coalesce(F.sum(F.when(~is_top, F.col("value"))).over(together), F.lit(0.0))
    )
    others = F.when(is_top, F.col("rest") + (F.col("tops") - 1) * F.col("top")).otherwise(F.col("tops") * F.col("top") + (F.col("rest") - F.col("value")))
    return station.where("n > 1").groupBy("city", "location", "parameter").agg(
        F.count(F.lit(1)).alias("shared_times"), F.count(F.when(is_top & (F.col("tops") == 1), 1)).alias("highest_times"),
        F.avg(F.col("value") / (others / (F.col("n") - 1))).alias("mean_ratio"),
    )
