"""From raw documents to a training mix.

`STAGES` are applied in order.  Each takes `(spark, docs, source)`, where `source`
is the folder of input tables, and returns the documents that go on:

1. language: documents in no known language go;
2. lines: boilerplate lines that spread over many sites are taken out;
3. near_duplicates: one document of each near-duplicate group stays;
4. decontamination: documents with benchmark passages go;
5. mixture: sources are mixed by weight, with documents repeated or left out.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import decontamination, languages, lines, mixing, similarity
from airq.llm.wordhash import small_batches
from airq.sources.storage import output_root


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    small_batches(spark)
    return languages.in_known_language(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    cleaned = lines.without_spread_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*(F.col(f"`{c}`") for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    small_batches(spark)
    return similarity.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    small_batches(spark)
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixture", mixture),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents table; every result is stored under a new folder and read again."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
