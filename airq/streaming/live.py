"""Arriving readings in the curated table that the views read, and each country's current status.

Two streams share the work.  The first appends the clean rows of arriving files to
the curated table; the table's own log names the files of finished batches, and
readers see only these.  The second reads that table as it grows and keeps, for each
country, the pollutants of its latest hour.  Each goes on from its own
checkpoint, so a stop at any point, also between both, loses and repeats nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq import functions as AF
from airq import schemas
from airq.operators import air_index, sql_views
from airq.plans import tables
from airq.sources import catalog
from airq.streaming import jobs, partials
from airq.streaming.sources import ANY_AGE

POLLUTANTS = ("co", "so2", "pm25")
LATEST_HOUR = "country string, hour_start timestamp_ntz, co double, so2 double, pm25 double"


def _of_latest_hour(rows: DataFrame) -> DataFrame:
    """Per country: its latest hour and the largest value of each pollutant in it. Works on rows and on earlier results."""
    largest = lambda p: F.max(F.struct("hour_start", p))[p].alias(p)
    return rows.groupBy("country").agg(F.max("hour_start").alias("hour_start"), *map(largest, POLLUTANTS))


def latest_hours(curated: DataFrame) -> DataFrame:
    """The latest wall-clock hour of each country in `curated`, with 0 for a pollutant that it lacks."""
    hour = F.date_trunc("HOUR", AF.wall_clock("local_time")).cast("timestamp_ntz").alias("hour_start")
    value = AF.to_ppm("parameter", "value", "unit")
    of = lambda p: F.when(F.col("parameter") == p, value).otherwise(0.0).alias(p)
    return _of_latest_hour(curated.select(F.col("english_short_name").alias("country"), hour, *map(of, POLLUTANTS)).where("hour_start is not null"))


def start_latest_hours(spark: SparkSession, curated_path: str, path: str, checkpoint: str, **kw):
    """Keep the latest hour of each country as the curated table grows."""
    grown = spark.readStream.schema(schemas.CURATED_TABLE).option("maxFileAge", ANY_AGE).parquet(curated_path)
    return partials.start(grown, latest_hours, path, checkpoint, **kw)


def country_status(spark: SparkSession, path: str) -> DataFrame:
    """The current air status of each country: its latest hour, the values in it, and the highest level they exceed."""
    schema = spark.createDataFrame([], LATEST_HOUR).schema
    latest = _of_latest_hour(partials.read(spark, path, schema))
    index, status = air_index.level_exceeded()
    return latest.select(
        "country", *(getattr(F, part)("hour_start").alias(name) for part, name in (("year", "year"), ("month", "month"), ("dayofmonth", "day"), ("hour", "hour"))),
        *POLLUTANTS, status.alias("status"), F.coalesce(index, F.lit(0)).alias("index"),
    )


def register_live_table(spark: SparkSession, curated_path: str) -> None:
    """Let the catalog's curated table and its stored views read the stream's output."""
    tables.register(spark, tables.CURATED_TABLE, curated_path)
    curated = catalog.qualified(tables.CURATED_TABLE)
    catalog.store_views(spark, {name: text(curated) for name, text in sql_views.STORED_VIEWS.items()})


def run_live_status(
    spark: SparkSession, stream: DataFrame, countries: DataFrame, curated_path: str, path: str, checkpoint: str
) -> DataFrame:
    """Bring everything that has landed into the curated table and return each country's status."""
    jobs.start_ingest(stream, countries, curated_path, f"{checkpoint}/curated").awaitTermination()
    register_live_table(spark, curated_path)
    start_latest_hours(spark, curated_path, path, f"{checkpoint}/latest").awaitTermination()
    return country_status(spark, path)
