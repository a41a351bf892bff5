"""Removing boilerplate lines that spread over many sites.

For each line a sketch estimates on how many distinct sites it occurs.  Sketches
are built where the rows are and merged by aggregation, so a line on every page
of the corpus costs one small sketch for each task.  Lines whose estimate is
near the limit are counted exactly.

Menus, notices and the like are short or stand between other text.  A text that would
lose more than half of its characters, with a long unbroken run of spread lines among
them, is a copy of a spread text, not a page with boilerplate, and is left as it is.

Cases: lines are compared without white space at their ends; lines shorter than
`SHORTEST` characters never count as boilerplate; a null site is no site; a null
text stays null; a line that repeats inside a text goes each time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.columns import own_columns_kept
from airq.llm.lineage import cut

SITES = 10
SHORTEST = 20
#: Characters in an unbroken run of spread lines that tell a copied text from boilerplate.
COPIED_RUN = 600
#: Half the width of the band, as a part of the limit, in which sites are counted exactly;
#: an estimate is off by more with a probability below one in a thousand.
BAND = 0.06


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """`line`: the hashes of lines found on at least `sites` distinct sites, from `docs` (text, site)."""
    line = F.explode(F.array_distinct(F.split("text", "\n")))
    lines = docs.where("site is not null").select(F.xxhash64("site").alias("site"), line.alias("line")).where(
        F.length(F.trim("line")) >= SHORTEST
    ).select("site", _line_hash(F.col("line")).alias("line"))
    # Most lines occur once; they need no sketch.
    shared = cut(lines.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a <> b").select("line"))
    estimates = cut(
        lines.join(shared, "line", "left_semi").groupBy("line").agg(F.hll_sketch_agg("site").alias("sketch"))
        .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    )
    band = max(1.0, sites * BAND)
    near = estimates.where(F.abs(F.col("sites") - sites) <= band).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return estimates.where(F.col("sites") > sites + band).select("line").unionByName(exact.where(F.col("sites") >= sites).select("line"))


@own_columns_kept
def without_spread_lines(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """`docs` with boilerplate lines taken out of `text`, and `removed_lines`, their number."""
    spread = cut(spread_lines(docs.select("text", F.col(site).alias("site")), sites))
    # Every entry is a spread line, so texts that share a hash by chance do no harm.
    own = docs.select(F.xxhash64("text").alias("_of"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    drop = own.select("_of", _line_hash(F.col("line")).alias("line")).distinct().join(spread, "line").groupBy("_of").agg(F.collect_set("line").alias("_drop"))
    marked = docs.join(drop, F.xxhash64("text") == F.col("_of"), "left")
    lines = F.split("text", "\n")
    goes = lambda x: (F.length(F.trim(x)) >= SHORTEST) & F.array_contains("_drop", _line_hash(x))
    kept = F.filter(lines, lambda x: ~goes(x))
    run = F.struct(F.lit(0).alias("now"), F.lit(0).alias("longest"))
    longer = lambda done, x: F.when(goes(x), done.now + F.length(x)).when(F.trim(x) == "", done.now).otherwise(0)
    longest = F.aggregate(lines, run, lambda done, x: F.struct(longer(done, x).alias("now"), F.greatest(done.longest, longer(done, x)).alias("longest")), lambda done: done.longest)
    cleaned = marked.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept)).withColumn("_text", F.array_join("_kept", "\n"))
    changes = F.col("_text").isNotNull() & ((F.length("_text") * 2 >= F.length("text")) | (longest < COPIED_RUN))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "removed_lines")]
    return cleaned.select(
        *others, F.when(changes, F.col("_text")).otherwise(F.col("text")).alias("text"),
        F.when(changes, F.size(lines) - F.size("_kept")).otherwise(0).cast("long").alias("removed_lines"),
    )
