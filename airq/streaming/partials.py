"""Partial aggregates per micro-batch, merged on read.

Each micro-batch is aggregated on its own and written to
`<path>/batch_id=<n>` with overwrite, so a batch replayed after a failure
replaces its own output and nothing is counted twice.  Merging the partials
gives the same result as aggregating the whole input at once, for any order
or lateness of arrival.

So that reads do not grow with the number of batches, `compact` writes the
merge of all partials up to the latest batch as a generation under
`<path>/_compacted/upto=<n>`.  A read takes the newest generation and only the
partials of later batches.  Older folders are left in place and ignored.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.sources.storage import path_exists

BATCH_PATTERN = re.compile(r"/batch_id=(\d+)/")
GENERATION_PATTERN = re.compile(r"/_compacted/upto=(\d+)/")


def write_partial(batch: DataFrame, batch_id: int, path: str, aggregate) -> None:
    """Store the partial aggregate of one micro-batch, replacing any earlier copy."""
    aggregate(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start(stream: DataFrame, aggregate, path: str, checkpoint: str, available_now: bool = True, name=None):
    """Start a query that stores `aggregate(batch)` for every micro-batch."""
    writer = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: write_partial(batch, batch_id, path, aggregate))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _numbers(spark: SparkSession, path: str, pattern) -> list:
    if not path_exists(spark, path):
        return []
    files = spark.read.parquet(path).inputFiles()
    return sorted({int(m.group(1)) for f in files for m in [pattern.search(f)] if m})


def read(spark: SparkSession, path: str, schema) -> DataFrame:
    """The partials to merge: the newest compacted generation and the batches
    after it, or no rows before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = schema.fieldNames()
    partials = spark.read.parquet(path)
    generations = _numbers(spark, f"{path}/_compacted", GENERATION_PATTERN)
    if not generations:
        return partials.select(*names)
    upto = generations[-1]
    base = spark.read.schema(schema).parquet(f"{path}/_compacted/upto={upto}")
    return base.unionByName(partials.filter(F.col("batch_id") > upto).select(*names))


def compact(spark: SparkSession, path: str, schema, merge) -> int:
    """Write the merge of all current partials as a new generation; returns
    the batch id it covers, or -1 when there is nothing to compact."""
    ids = _numbers(spark, path, BATCH_PATTERN)
    if not ids:
        return -1
    upto = ids[-1]
    merged = merge(read(spark, path, schema)).select(*schema.fieldNames())
    merged.write.mode("overwrite").parquet(f"{path}/_compacted/upto={upto}")
    return upto
