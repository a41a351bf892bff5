"""Percentiles of any period from small summaries of each day.

One KLL sketch for each city, pollutant and local date is kept.  Sketches merge, so a
period of any length is answered from those of its days, without the readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq import functions as AF

#: Size parameter of a sketch; ranks are off by less than half a percent.
SKETCH_SIZE = 1000


def daily_summaries(clean_rows: DataFrame, place: str = "city") -> DataFrame:
    """Per place, pollutant and local date: the number of clean readings and a sketch of their values (gases in ppm)."""
    date = F.make_date("year", "month", "day")
    rows = clean_rows.select(place, "parameter", date.alias("date"), AF.to_ppm("parameter", "value", "unit").alias("value"))
    return rows.where(F.col(place).isNotNull() & F.col("date").isNotNull()).groupBy(place, "parameter", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.expr(f"kll_sketch_agg_double(value, {SKETCH_SIZE})").alias("sketch")
    )


def merged(sketches: Column) -> Column:
    """One sketch from a list of them."""
    return F.aggregate(F.slice(sketches, F.lit(2), F.size(sketches)), F.get(sketches, F.lit(0)), lambda a, b: F.call_function("kll_sketch_merge_double", a, b))


def trailing_percentiles(summaries: DataFrame, days: int = 28, shares=(0.5, 0.9, 0.98), place: str = "city") -> DataFrame:
    """Per summary: readings and percentiles of the `days` dates up to its own."""
    number = F.unix_date("date")
    period = Window.partitionBy(place, "parameter").orderBy(number).rangeBetween(1 - days, 0)
    joined = summaries.select(
        place, "parameter", "date", F.sum("readings").over(period).alias("readings"), F.collect_list("sketch").over(period).alias("sketches")
    )
    found = joined.select(place, "parameter", "date", "readings", merged(F.col("sketches")).alias("sketch"))
    at = lambda share: F.call_function("kll_sketch_get_quantile_double", "sketch", F.lit(float(share))).alias(f"p{round(share * 100)}")
    return found.select(place, "parameter", "date", "readings", *map(at, shares))
