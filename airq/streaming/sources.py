"""Streaming readers of the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq import schemas
from airq.sources.tables import CSV_OPTIONS

# By default a file older than the newest one by a week is skipped for good.
# Files may be delivered at any age.
ANY_AGE = "36500d"

# Files taken in one batch.  Deliveries come as many small files, and each batch
# has its own cost, so the size of the files counts and not their number.
BATCH_BYTES = 4 << 30

# Tasks that look up the files of a batch; by default each file gets its own.
LISTING_TASKS = 64


def readings_stream(spark: SparkSession, landing: str, max_files_per_trigger=None) -> DataFrame:
    """Reading CSV files as they land (names ending in csv only), oldest first.

    Each row carries its file as `source_file` and the file's modification
    time as `arrived_at`.  A batch takes files of `BATCH_BYTES`, or as many as
    `max_files_per_trigger`.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
    reader = (
        spark.readStream.schema(schemas.READINGS_CSV)
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*csv")
        .option("latestFirst", "false")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.csv(landing).select(
        *schemas.READING_FILE_COLUMNS,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def table_stream(spark: SparkSession, landing: str, name: str, max_files_per_trigger=None) -> DataFrame:
    """Parquet files of an input table (`metrics`, `upload_events`) as they land."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)
