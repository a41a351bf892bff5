"""Readers of the landing-zone inputs.

Inputs are read with their declared schemas.  Tables kept as Parquet are read
from `<source_dir>/<name>.parquet`; delivered CSV files are read with standard
quoting, where a quote inside a field is doubled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq import schemas
from airq.operators.mapping import apply_mapping


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from a folder of Parquet tables."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw readings of the input folder."""
    return read_table(spark, source_dir, "measurements")


def read_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country list of the input folder."""
    return read_table(spark, source_dir, "countries")


def read_gas_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gas conversion table of the input folder."""
    return read_table(spark, source_dir, "gas_factors")


def read_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The operational metric points of the input folder."""
    return read_table(spark, source_dir, "metrics")


def read_upload_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The upload notifications of the input folder."""
    return read_table(spark, source_dir, "upload_events")


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan delivered readings CSV files under `path`, dated subfolders included.

    Each row keeps the file it came from as `source_file` and that file's
    modification time as `arrived_at`.  Files whose name does not end in `csv`
    are skipped.
    """
    return (
        spark.read.schema(schemas.READINGS_CSV)
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*csv")
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
        )
    )


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan the delivered country list, renaming its headers to column names."""
    header_schema = T.StructType([T.StructField(h, T.StringType()) for h, _ in schemas.COUNTRY_CSV_HEADERS])
    df = spark.read.schema(header_schema).options(**CSV_OPTIONS).csv(path)
    return apply_mapping(df, [(h, c, "string") for h, c in schemas.COUNTRY_CSV_HEADERS])
