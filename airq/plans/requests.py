"""Running views and SQL texts as jobs whose results are kept.

The analytic views are stored in the catalog as SQL text, so any session can read
them.  A batch of requests is run one after another: each result is written as CSV to
a folder of its own and can be read as the table `result_<request>`.  A failing
request is reported and doesn't stop the others.
"""

import re
import time
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.operators import sql_views
from airq.plans import tables
from airq.sources import catalog, files, storage

REPORT = "request string, state string, columns array<string>, rows bigint, elapsed_ms bigint, bytes_read bigint"

#: Requests of the standard batch besides the views: readings by pollutant, and one that must fail.
STANDARD_REQUESTS = {
    "readings_by_parameter": "select parameter, count(*) as readings from curated_measurements group by parameter",
    "broken_query": "select no_such_column from curated_measurements",
}


def _as_text(df: DataFrame) -> DataFrame:
    """`df` with nested columns as JSON, which CSV can hold."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.withColumns({f.name: F.to_json(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, nested)})


def run_request(session: SparkSession, name: str, query: str) -> tuple:
    """Run a view or SQL text in `session`, keep its result and return a row of `REPORT`."""
    started, tag = time.monotonic(), f"request-{uuid.uuid4().hex}"
    state, columns, rows = "FAILED", None, None
    session.sparkContext.addJobTag(tag)
    try:
        is_view = re.fullmatch(r"[\w.]+", query) and session.catalog.tableExists(query)
        df = session.table(query) if is_view else session.sql(query)
        counted, path = Observation(), storage.new_version(session, f"results/{name}")
        result = _as_text(df)
        files.write_csv(result.observe(counted, F.count(F.lit(1)).alias("rows")), path)
        catalog.register_csv(session, "result_" + re.sub(r"\W", "_", name), path, result.schema)
        state, columns, rows = "SUCCEEDED", df.columns, counted.get["rows"]
    except PySparkException:
        pass  # the report says that it failed
    finally:
        session.sparkContext.removeJobTag(tag)
    elapsed = int((time.monotonic() - started) * 1000)
    return name, state, columns, rows, elapsed, catalog.bytes_read(session, tag)


def run_requests(session: SparkSession, requests: dict[str, str]) -> DataFrame:
    """Run `requests` (name -> view or SQL text) in `session`; returns a row of `REPORT` for each."""
    session.catalog.setCurrentDatabase(storage.DATABASE)
    return session.createDataFrame([run_request(session, name, query) for name, query in requests.items()], REPORT)


def run_query_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the analytic views in the catalog, run them and two SQL texts from another session, and report on each."""
    tables.register(spark, tables.CURATED_TABLE, tables.stored_curated_table(spark, source_dir))
    curated = catalog.qualified(tables.CURATED_TABLE)
    catalog.store_views(spark, {name: text(curated) for name, text in sql_views.STORED_VIEWS.items()})
    report = run_requests(spark.newSession(), {name: name for name in sql_views.STORED_VIEWS} | STANDARD_REQUESTS)
    for name in spark.catalog.listTables(storage.DATABASE):
        if name.name.startswith("result_"):  # this session may still know the files of an earlier run
            spark.catalog.refreshTable(catalog.qualified(name.name))
    return spark.createDataFrame(report.collect(), REPORT)  # one row for each request
