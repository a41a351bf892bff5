"""Joining readings to the country list.

The country list is a small, slowly changing dimension.  It is broadcast only
after its row count has been checked against a limit; a larger list falls
back to a shuffled join, so the plan stays correct whatever its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.schemas import CURATED_COLUMNS
from airq.settings import BROADCAST_ROW_LIMIT


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`dim` marked for broadcast when it has at most `max_rows` rows."""
    if dim.isStreaming:
        return dim
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def country_dimension(countries: DataFrame) -> DataFrame:
    """The country list as stored: five text columns, codes kept as written."""
    return countries.select("english_short_name", "alpha_2_code", "alpha_3_code", "numeric_code", "iso_3166_2")


def curate(clean_rows: DataFrame, countries: DataFrame, keep=()) -> DataFrame:
    """Clean readings with the attributes of their country (left join on the code).

    Matching is exact, so lower-case or unknown codes keep null attributes and
    the code `NA` matches its row.  Every clean row appears exactly once,
    because the country codes are unique.
    """
    dim = sized_broadcast(country_dimension(countries))
    joined = clean_rows.join(dim, on="alpha_2_code", how="left")
    return joined.select(*keep, *CURATED_COLUMNS)


def unmatched_country_codes(clean_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Codes of clean readings with no country row, and the data they carry.

    `clean_rows` needs the columns `alpha_2_code`, `location` and `city`.
    """
    codes = sized_broadcast(countries.select("alpha_2_code"))
    unmatched = clean_rows.join(codes, on="alpha_2_code", how="left_anti")
    return unmatched.groupBy(F.col("alpha_2_code").alias("country")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("location").alias("stations"),
        F.count_distinct("city").alias("cities"),
    )


def country_daily_summary(curated_rows: DataFrame) -> DataFrame:
    """Per country name and local day: stations, cities, readings and PM2.5 figures.

    `curated_rows` needs `location` besides the curated columns.
    """
    pm25 = F.when(F.col("parameter") == "pm25", F.col("value"))
    return curated_rows.groupBy(
        F.col("english_short_name").alias("country"), "year", "month", "day"
    ).agg(
        F.count_distinct("location").alias("stations"),
        F.count_distinct("city").alias("cities"),
        F.count(F.lit(1)).alias("clean_readings"),
        F.max(pm25).alias("max_pm25"),
        F.avg(pm25).alias("mean_pm25"),
    )


def attribution_sources(clean_rows: DataFrame) -> DataFrame:
    """Each (name, url) source named in clean readings, with the rows, stations
    and cities it covers.  A row naming the same source twice counts once."""
    entries = clean_rows.select(
        "location", "city", F.explode(F.array_distinct("attribution")).alias("source")
    )
    return entries.groupBy(F.col("source.name").alias("name"), F.col("source.url").alias("url")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("location").alias("stations"),
        F.count_distinct("city").alias("cities"),
    )

