"""Mixing sources to target weights.

Every source of a corpus gets a budget of words from its weight.  Documents
are put in an order given by hash-random keys, and a source's budget is cut
out of that order exactly: whole passes over the source first, then the
documents up to the point where the rest of the budget ends.

The order is never sorted as a whole.  Keys are split into fixed ranges, the
words of each range are summed, and running totals over the ranges of a source
say where each range starts; only inside a range are keys sorted.  A source
with a third of all documents is spread over as many ranges as any other.

Cases: a null source is a source of its own; a null or empty text has size 0
and is never taken; an empty table gives an empty mix; rows that repeat
completely share one key and are taken alike, also where the budget ends.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.columns import own_columns_kept
from airq.llm.lineage import cut
from airq.operators.enrich import sized_broadcast

WORD = r"[^\x20\x09-\x0D]+"
#: The high bits of a key that name its range: 4,096 ranges for each source.
RANGE_BITS = 12
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights=(5, 2, 1)) -> DataFrame:
    """`sources` (one row each) with a `weight`: the given ones in turn, by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, share: float = 1.0, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """`sources` (source, source_size, weight) with the `target` of each in words.

    The targets share `share` of all words by weight.  None is above
    `max_repeats` times its source; what is cut off there goes to the others by
    weight.  With sources in the order of limit over weight, the words for one
    unit of weight are the most that any split into limited and free sources gives.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("_unit", left / weight)
        .withColumn("target", F.least(limit, F.max("_unit").over(everything) * F.col("weight")))
        .drop("_unit")
    )


def keyed(docs: DataFrame, seed: int = 17) -> DataFrame:
    """`docs` (doc_id, text, source) with `_size` in words and the random `_key`."""
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"), F.col("source"))
    return docs.withColumn("_size", word_count(F.col("text"))).withColumn("_key", key)


def source_cuts(sized: DataFrame, weigh=cycled_weights, share: float = 1.0, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Where the budget of each source ends.

    `sized` has source, _size and _key.  Returns per source: source_size,
    target, `passes` (how often all of it is taken), `cut_key` (documents with
    a lower key are taken once more) and `cut_words` (the words taken once more
    from the document at that key).
    """
    place = F.shiftright("_key", 64 - RANGE_BITS)
    same = sized.groupBy("source", place.alias("_range"), "_key", "_size").agg(F.count(F.lit(1)).alias("_copies"))
    ranges = sized.groupBy("source", place.alias("_range")).agg(F.sum("_size").alias("_words"))
    sources = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    budgets = targets(weigh(sources), share, max_repeats).select(
        "source", "source_size", "target", F.floor("target").alias("_budget")
    ).withColumn("passes", F.coalesce(F.expr("_budget div nullif(source_size, 0)"), F.lit(0)).cast("long"))
    budgets = cut(budgets.withColumn("_rest", F.col("_budget") - F.col("passes") * F.col("source_size")))
    by_range = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("_start", F.coalesce(F.sum("_words").over(by_range), F.lit(0)))
    # The one range of each source in which its budget ends.
    ends = starts.alias("r").join(budgets.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source"))).where(
        (F.col("_start") < F.col("_rest")) & (F.col("_rest") <= F.col("_start") + F.col("_words"))
    ).select(F.col("r.source").alias("source"), "_range", "_start", "_rest")
    by_key = Window.partitionBy("source", "_range").orderBy("_key", "_size").rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("_copies") * F.col("_size")
    inside = same.alias("s").join(
        sized_broadcast(ends).alias("e"),
        F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("s._range") == F.col("e._range")),
    ).select("s.*", "_start", "_rest").withColumn("_before", F.col("_start") + F.coalesce(F.sum(words).over(by_key), F.lit(0)))
    last = inside.where((F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + words)).select(
        "source", F.col("_key").alias("cut_key"), F.expr("(_rest - _before) div _copies").alias("cut_words")
    )
    return budgets.alias("b").join(last.alias("l"), F.col("b.source").eqNullSafe(F.col("l.source")), "left").select(
        "b.source", "source_size", "target", "passes", "cut_key", "cut_words"
    )


def _with_cuts(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """`sized` with `_passes` and `_more`: full passes, and words taken once more."""
    more = F.when(F.col("_key") < F.col("cut_key"), F.col("_size")).when(F.col("_key") == F.col("cut_key"), F.col("cut_words"))
    named = cuts.withColumnRenamed("source", "_source")
    return sized.join(sized_broadcast(named), F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
        "_more", F.coalesce(more, F.lit(0)).cast("long")
    )


@own_columns_kept
def mix_plan(docs: DataFrame, weigh=cycled_weights, share: float = 1.0, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, and the words `taken` (repeats counted)."""
    sized = cut(keyed(docs.select("doc_id", "text", "source")).select("doc_id", "source", "_size", "_key"))
    planned = _with_cuts(sized, cut(source_cuts(sized, weigh, share, max_repeats)))
    return planned.select(
        "doc_id", "source", F.col("_size").alias("size"), "source_size", "target",
        (F.col("passes") * F.col("_size") + F.col("_more")).alias("taken"),
    )


def first_words(text: Column, n: Column) -> Column:
    """`text` up to and with the white space after its n-th word."""
    pieces = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


@own_columns_kept
def mixed_documents(docs: DataFrame, weigh=cycled_weights, share: float = 1.0, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed training set: the columns of `docs`, one row for each time a document is taken.

    `repeat` counts from 1.  The document at which a budget ends is cut after
    its last taken word.
    """
    slim = cut(keyed(docs.select("doc_id", "text", "source")).select("source", "_size", "_key"))
    planned = _with_cuts(keyed(docs), cut(source_cuts(slim, weigh, share, max_repeats)))
    times = F.when(F.col("_size") > 0, F.col("passes") + (F.col("_more") > 0).cast("long")).otherwise(0)
    taken = planned.withColumn("repeat", F.explode(F.when(times > 0, F.sequence(F.lit(1), times.cast("int")))))
    part = (F.col("repeat") > F.col("passes")) & (F.col("_more") < F.col("_size"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars", "repeat")]
    return taken.withColumn("text", F.when(part, first_words(F.col("text"), F.col("_more"))).otherwise(F.col("text"))).select(
        *kept, "text", F.length("text").cast("long").alias("n_chars"), "repeat"
    )
