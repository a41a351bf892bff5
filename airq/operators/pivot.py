"""The wide form of clean readings, shared by every analytic view.

One wide row per place (city or country name) and reading time holds the
largest CO and SO2 value in ppm and the largest PM2.5 value across the
place's stations.  With `fill=0.0` (the views' rule) a pollutant the time did
not report counts as 0; with `fill=None` it stays null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq import functions as AF

WIDE_KEYS = ("local_time", "year", "month", "day")


def pivot_pollutants(curated: DataFrame, place: str = "city", place_alias=None, fill=0.0) -> DataFrame:
    """Long clean readings to one row per (place, local_time, year, month, day)."""
    converted = AF.to_ppm("parameter", "value", "unit")

    def largest(pollutant):
        picked = F.when(F.col("parameter") == pollutant, converted)
        if fill is not None:
            picked = picked.otherwise(F.lit(float(fill)))
        return F.max(picked).alias(pollutant)

    return curated.groupBy(F.col(place).alias(place_alias or place), *WIDE_KEYS).agg(
        largest("co"), largest("so2"), largest("pm25")
    )


# Decimal type used to average values exactly before rounding.
EXACT_MEAN_TYPE = "decimal(38,18)"


def rounded_mean(column: str, digits: int = 6):
    """Mean of `column` rounded half-up to `digits`, computed in exact decimal
    arithmetic so that the order of summation cannot move a value across a
    rounding boundary.  Groups with a value or sum beyond the decimal range are averaged
    as doubles."""
    value = F.col(column)
    exact = value.try_cast(EXACT_MEAN_TYPE)
    mean = F.when(F.count(exact) == F.count(value), F.round(F.try_avg(exact), digits).cast("double"))
    return F.coalesce(mean, F.round(F.avg(value), digits))


def with_hour(wide: DataFrame) -> DataFrame:
    """Adds the hour of the wall clock written in `local_time`."""
    return wide.withColumn("hour", F.hour(AF.wall_clock("local_time")))


def daily_means(wide: DataFrame, place: str = "city") -> DataFrame:
    """Per place and local day: mean PM2.5, CO and SO2 and the number of reading times."""
    return wide.groupBy(place, "year", "month", "day").agg(
        F.avg("pm25").alias("pm25_avg"),
        F.avg("co").alias("co_avg"),
        F.avg("so2").alias("so2_avg"),
        F.count(F.lit(1)).alias("reading_times"),
    )


def monthly_means(wide: DataFrame, place: str = "city") -> DataFrame:
    """Per place and month: mean CO (`co_avg`) and SO2 (`so_avg`)."""
    return wide.groupBy(place, "year", "month").agg(
        F.avg("co").alias("co_avg"), F.avg("so2").alias("so_avg")
    )


def hourly_pm25_means(wide: DataFrame, place: str = "city", digits: int = 6) -> DataFrame:
    """Per place, day and wall-clock hour: mean PM2.5 rounded to `digits`."""
    return (
        with_hour(wide)
        .groupBy(place, "year", "month", "day", "hour")
        .agg(rounded_mean("pm25", digits).alias("pm25_avg"))
    )


def rolling_mean(
    wide: DataFrame, column: str = "pm25", seconds: int = 86400, place: str = "city", name: str = "pm25_24h"
) -> DataFrame:
    """Mean of `column` over the place's rows whose wall clock lies in
    (t - seconds, t], for each row at wall clock t.

    The frame is a range over the wall clock, so rows at the same time are all
    included and missing times leave no hole in the arithmetic.  Each row also
    goes to the later days whose frames reach back to it, so a window task holds
    one place and day with what precedes it, not the place's whole history.
    """
    day, reach = 86_400_000_000, seconds * 1_000_000 - 1
    rows = wide.withColumn("local_wall", AF.wall_clock("local_time")).filter(
        F.col(place).isNotNull() & F.col("local_wall").isNotNull()
    )
    own = lambda t: F.floor(t / day)
    rows = rows.withColumn("_t", AF.micros_of_wall("local_wall")).withColumn(
        "_day", F.explode(F.sequence(own(F.col("_t")), own(F.col("_t") + reach)))
    )
    frame = Window.partitionBy(place, "_day").orderBy("_t").rangeBetween(-reach, 0)
    return (
        rows.withColumn(name, F.avg(column).over(frame))
        .where(F.col("_day") == own(F.col("_t")))
        .select(place, "local_time", "local_wall", column, name)
    )
