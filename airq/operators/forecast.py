"""Hourly forecasts of a pollutant for each city.

The model is a level for each city times a pattern over the hours of the day.
Both are means of logarithms, which suit values that are often low and sometimes
very high.  The level of a city with few hours is drawn towards that of all cities,
and its own pattern towards the common one.  All of it comes from grouped sums over the
hours before the forecast dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq import functions as AF
from airq.operators.enrich import sized_broadcast

#: Hours that the mean of all cities is worth when a city's own is drawn towards it.
LEVEL_HOURS = 4.0
PATTERN_HOURS = 10.0


def hourly_series(wide: DataFrame, column: str = "pm25", place: str = "city") -> DataFrame:
    """Mean of the positive values of `column` per place and wall-clock hour."""
    hour = F.date_trunc("HOUR", AF.wall_clock("local_time")).cast("timestamp_ntz").alias("hour_start")
    rows = wide.where((F.col(column) > 0) & F.col(place).isNotNull()).select(place, hour, column)
    return rows.where("hour_start is not null").groupBy(place, "hour_start").agg(F.avg(column).alias("actual"))


def forecast(hourly: DataFrame, days: int = 7, place: str = "city") -> DataFrame:
    """`hourly` (place, hour_start, actual) of the last `days` local dates, with `baseline`, the mean of the
    place's earlier hours, and `forecast`. Both learn from earlier dates only.

    A place without earlier hours gets those of all places; without any earlier hour both are null.
    """
    last = hourly.agg(F.max(F.to_date("hour_start")).alias("last"))
    dated = hourly.crossJoin(F.broadcast(last)).withColumn("future", F.to_date("hour_start") > F.date_sub("last", days)).withColumn("hour", F.hour("hour_start"))
    by_hour = dated.where("not future").groupBy(place, "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("actual").alias("total"), F.sum(F.log("actual")).alias("logs")
    )
    everywhere = by_hour.agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"), F.sum("logs").alias("all_logs"))
    common = F.col("all_logs") / F.col("all_n")
    level = (F.sum("logs") + LEVEL_HOURS * F.first(common)) / (F.sum("n") + LEVEL_HOURS)
    places = by_hour.crossJoin(F.broadcast(everywhere)).groupBy(place).agg(
        (F.sum("total") / F.sum("n")).alias("mean"), level.alias("level"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("n", "logs")))).alias("own"),  # at most 24
    )
    around = by_hour.join(places.select(place, "level"), place).groupBy("hour").agg(
        (F.sum(F.col("logs") - F.col("n") * F.col("level")) / (F.sum("n") + PATTERN_HOURS)).alias("pattern")
    )
    rows = (
        dated.where("future").join(sized_broadcast(places), place, "left").join(F.broadcast(around), "hour", "left")
        .crossJoin(F.broadcast(everywhere))
    )
    own, pattern = F.try_element_at("own", F.col("hour")), F.coalesce("pattern", F.lit(0.0))
    base = F.coalesce("level", common)
    apart = F.coalesce((own["logs"] - own["n"] * (base + pattern)) / (own["n"] + PATTERN_HOURS), F.lit(0.0))
    return rows.select(
        place, "hour_start", "actual", F.coalesce("mean", F.col("all_total") / F.col("all_n")).alias("baseline"),
        F.exp(base + pattern + apart).alias("forecast"),
    )
