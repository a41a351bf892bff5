"""Cutting the lineage of intermediate results on shared storage."""

import uuid

from pyspark.sql import DataFrame

from airq.sources.storage import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the session's shared checkpoint folder.

    Later steps read the stored rows, so values such as row numbers stay the
    same, and a lost executor costs nothing that has to be computed again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """`df` written once as a compressed table in the shared checkpoint folder, for rows that are read several times."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
