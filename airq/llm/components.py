"""Connected components of a graph whose links are rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.lineage import cut


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """`links` (a, b) to one row per linked node: `node`, and its `component`, the smallest node it reaches.

    Stars are formed around ever smaller nodes until nothing changes, which
    takes a number of steps that grows with the logarithm of the longest path.
    Links of a node to itself and nulls are ignored.
    """
    links = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).alias("state")
    seen = None
    while (now := links.agg(state).first()["state"]) != seen:
        seen = now
        links = cut(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
