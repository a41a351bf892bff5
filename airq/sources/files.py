"""Writers of the stored tables.

Date-partitioned tables are written with a `rebalance` hint on the partition
columns: adaptive execution then splits a date that holds a large share of
the rows over several tasks and merges small dates, so each date gets a few
files of the advisory size and the write stays parallel.  A whole rerun
replaces the table; an incremental run replaces only the dates it rebuilds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.schemas import DATE_PARTITIONS
from airq.sources.tables import CSV_OPTIONS

# Upper bound on rows per written file, so a hot date never becomes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def rebalance(df: DataFrame, keys=DATE_PARTITIONS) -> DataFrame:
    """Spread rows so that each value of `keys` is written by right-sized tasks."""
    return df.hint("rebalance", *keys)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys=DATE_PARTITIONS,
    mode: str = "overwrite",
    compression: str = "snappy",
    spread: bool = True,
) -> None:
    """Write `df` as Parquet partitioned by `keys`.

    `mode="overwrite"` replaces the table, `"append"` adds files, and
    `"replace_partitions"` replaces only the partitions present in `df`.  Rows that
    come from files laid out by `keys` need no `spread` over the tasks.
    """
    writer = (rebalance(df, keys) if spread else df).write.option("compression", compression).option(
        "maxRecordsPerFile", MAX_RECORDS_PER_FILE
    )
    if mode == "replace_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*keys).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table with `df`."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def compact(spark: SparkSession, path: str, target: str, keys=DATE_PARTITIONS) -> None:
    """Rewrite the partitioned table at `path` into `target` with few files per partition."""
    write_partitioned(spark.read.parquet(path), target, keys, mode="overwrite")


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV with one header line; quotes inside fields are doubled."""
    (
        df.write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def file_bytes(spark: SparkSession, paths) -> int:
    """Total size in bytes of the files in `paths`, from file metadata only."""
    paths = list(paths)
    if not paths:
        return 0
    total = spark.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0]
    return int(total or 0)
