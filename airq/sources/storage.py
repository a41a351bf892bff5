"""Where jobs keep their tables, checkpoints and scratch output.

Tables go under the session's warehouse folder (or `spark.airq.output.dir`
when set); streaming checkpoints and lineage cuts go under the shared folder
named by `spark.checkpoint.dir`.  Both are read from the session, so on a
cluster they point at shared storage, never at a machine-local folder.
"""

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.airq.output.dir"
DATABASE = "airq"


def _conf(spark: SparkSession, key: str):
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession) -> str:
    """Root folder of the tables written by the jobs."""
    root = _conf(spark, OUTPUT_DIR_KEY)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/airq"
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Folder of the table `name` under the output root."""
    return f"{output_root(spark)}/{name}"


def new_version(spark: SparkSession, name: str) -> str:
    """A new folder for the table `name`, so a run never changes files that others read."""
    return f"{table_path(spark, name)}/version-{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the session.

    Uses `spark.checkpoint.dir`; when the session names none, a folder under
    the output root is taken and registered as the checkpoint folder.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = f"{output_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of the job `name` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/airq/{name}"


def input_key(source: str) -> str:
    """Short stable key of an input location, used to keep the incremental
    state of different inputs apart."""
    import hashlib

    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder already holds Parquet data; other errors are raised."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
