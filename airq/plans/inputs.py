"""Shared first steps of the jobs: raw readings to clean and curated rows."""

from pyspark.sql import DataFrame, SparkSession

from airq.operators import enrich, pivot, readings
from airq.sources import tables


def clean_rows(spark: SparkSession, source_dir: str, keep=()) -> DataFrame:
    """Clean readings of the input folder, with the raw columns in `keep` in front."""
    return readings.clean(tables.read_measurements(spark, source_dir), keep=keep)


def curated_rows(spark: SparkSession, source_dir: str, keep=()) -> DataFrame:
    """Clean readings with the attributes of their country."""
    countries = tables.read_countries(spark, source_dir)
    return enrich.curate(clean_rows(spark, source_dir, keep), countries, keep=keep)


def city_wide(spark: SparkSession, source_dir: str, fill=0.0) -> DataFrame:
    """Wide readings per city and reading time."""
    return pivot.pivot_pollutants(curated_rows(spark, source_dir), "city", fill=fill)


def country_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide readings per country name and reading time."""
    return pivot.pivot_pollutants(curated_rows(spark, source_dir), "english_short_name", place_alias="country")
