"""How daily means change as late and re-sent files come in.

A reading time counts with its largest value so far, so a new arrival either adds
a reading time, raises one, or changes nothing.  The changes of each arrival day are
summed up by city and date, and running sums give the mean as of every arrival
day, without aggregating the earlier readings again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq import functions as AF

DATE = ("year", "month", "day")


def daily_mean_revisions(clean_rows: DataFrame, pollutant: str = "pm25", place: str = "city") -> DataFrame:
    """Per place, local date and arrival day with clean rows: the daily mean of `pollutant` known by then.

    `clean_rows` needs `arrived_at` besides the clean columns.  A reading time
    that only has other pollutants counts as 0.
    """
    value = F.when(F.col("parameter") == pollutant, F.col("value")).otherwise(0.0)
    arrived = clean_rows.groupBy(place, "local_time", *DATE, AF.utc_date("arrived_at").alias("arrival_day")).agg(F.max(value).alias("value"))
    before = Window.partitionBy(place, "local_time", *DATE).orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    known = F.max("value").over(before)
    change = F.greatest(F.col("value") - F.coalesce(known, F.lit(0.0)), F.lit(0.0))
    days = (
        arrived.withColumn("change", change).withColumn("new", F.when(known.isNull(), 1).otherwise(0))
        .groupBy(place, *DATE, "arrival_day").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    )
    so_far = Window.partitionBy(place, *DATE).orderBy("arrival_day")
    times = F.sum("new").over(so_far)
    mean = days.withColumn("reading_times", times).withColumn(f"{pollutant}_avg", F.sum("change").over(so_far) / times)
    return mean.select(
        place, *DATE, "arrival_day", f"{pollutant}_avg", F.lag(f"{pollutant}_avg").over(so_far).alias(f"previous_{pollutant}_avg"), "reading_times"
    )
