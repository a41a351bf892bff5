"""Language identification that weighs several kinds of evidence.

For each text the probability of every language combines, by Bayes' rule,

* the text itself: the likelihood of its letter sequences, from counts fitted on
  a bounded sample of the rows of each declared language, however rare it is;
* the declared language of its markup or feed, which is right most of the time;
* where it comes from: the languages found on its host, smoothed towards those
  of its address suffix, and these towards those of all texts.

The counts behind the origins cover every row.  A text fits no language, and is
rejected as `und`, when unstructured bytes explain it better than any language
does, or when it has no letters.

Cases: a null or empty text is `und`; a null or unknown declared language and a
null host say nothing; without any declared language in the table all rows are
`und`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.columns import own_columns_kept
from airq.llm.lineage import cut
from airq.llm.wordhash import slices, text_bytes
from airq.operators.enrich import sized_broadcast

UNKNOWN = "und"
#: Rows of each language from which its letter counts are fitted.
SAMPLE_ROWS = 2_000
KINDS = 1 << 14
#: Languages and bytes of text scored at once: each pair of them needs a number in memory.
SCORED_AT_ONCE = 16
SCORED_BYTES = 64 << 10
#: Neighbouring sequences share letters, so each counts for less than an independent one.
WEIGHT = 0.3
DECLARED_RIGHT = 0.9
#: The part of texts in no language that is expected before a text is seen.
UNKNOWN_SHARE = 0.01
#: Rows that a wider origin is worth when a narrower one is smoothed.
SMOOTHING = 20.0


def _folded() -> np.ndarray:
    """Bytes of letters, A-Z as a-z, and a blank for all others."""
    table = np.full(256, ord(" "), np.uint32)
    table[128:] = np.arange(128, 256)
    lower = np.arange(ord("a"), ord("z") + 1)
    table[lower] = table[lower - 32] = lower
    return table


_FOLDED = _folded()


def _letter_kinds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The kind of each three-byte sequence of letters and word edges (`KINDS` for others), and where texts begin."""
    data, offsets = text_bytes(texts)
    padded = np.concatenate([_FOLDED[data], np.full(2, 32, np.uint32)])
    one, two, three = padded[:-2], padded[1:-1], padded[2:]
    kinds = (((one << 16) | (two << 8) | three) * np.uint32(0x9E3779B1)) >> np.uint32(18)
    useful = (two != 32) & ((one != 32) | (three != 32))
    for back in (1, 2):
        edges = offsets[1:] - back
        useful[edges[edges >= 0]] = False
    return np.where(useful, kinds, KINDS), offsets


def _count_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        kinds, offsets = _letter_kinds(batch.column("text"))
        codes = batch.column("declared").dictionary_encode()
        rows = np.repeat(codes.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(offsets))
        counts = np.bincount(rows * (KINDS + 1) + kinds, minlength=1)
        found = np.flatnonzero(counts)
        found = found[found % (KINDS + 1) != KINDS]
        names = codes.dictionary.take(pa.array(found // (KINDS + 1)))
        yield pa.RecordBatch.from_pydict({"language": names, "kind": pa.array(found % (KINDS + 1)), "n": pa.array(counts[found])})


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """The languages declared in `docs` (text, declared) and the log-likelihoods of letter sequences.

    The last column of the likelihoods is for unstructured bytes.  About
    `sample_rows` rows of each language are used, and all of one with fewer.
    """
    labelled = docs.where("declared is not null and text is not null").select("declared", "text")
    rows = cut(labelled.groupBy("declared").agg(F.count(F.lit(1)).alias("rows")))
    sample = labelled.join(sized_broadcast(rows), "declared").where(F.rand(5) * F.col("rows") < sample_rows).select("declared", "text")
    counts = sample.mapInArrow(_count_kinds, "language string, kind bigint, n bigint").groupBy("language", "kind").agg(F.sum("n").alias("n"))
    found = counts.toArrow()  # at most KINDS rows for each language
    languages = found.column("language").to_numpy()
    names = sorted(set(languages))
    places = {name: i for i, name in enumerate(names)}
    table = np.zeros((KINDS, len(names)))
    table[found.column("kind").to_numpy(), np.array([places[name] for name in languages], np.int64)] = found.column("n").to_numpy()
    table = (table + 0.05) / (table.sum(axis=0) + 0.05 * KINDS)
    likelihood = np.log(np.column_stack([table, np.full(KINDS, 1 / KINDS)]))
    return names, np.vstack([likelihood, np.zeros(len(names) + 1)]).astype(np.float32)


def _scorer(likelihood: np.ndarray):
    """An Arrow function from texts to their log-likelihoods, unstructured bytes last; null without letters."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", SCORED_BYTES):
            kinds, offsets = _letter_kinds(batch.column("text"))
            sums = np.zeros((batch.num_rows, likelihood.shape[1]))
            filled = np.flatnonzero(np.diff(offsets))
            letters = np.zeros(batch.num_rows, np.int64)
            if len(filled):
                for i in range(0, likelihood.shape[1], SCORED_AT_ONCE):
                    some = slice(i, i + SCORED_AT_ONCE)
                    sums[filled, some] = np.add.reduceat(likelihood[:, some][kinds], offsets[filled], axis=0, dtype=np.float64)
                letters[filled] = np.add.reduceat(kinds < KINDS, offsets[filled], dtype=np.int64)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * likelihood.shape[1]
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(sums.ravel()), mask=pa.array(letters == 0)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.float64()))

    return score


def _shares(weights: Column) -> Column:
    """Log-weights as shares that add up to 1."""
    raised = F.transform(weights, lambda w: F.exp(w - F.array_max(weights)))
    total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
    return F.transform(raised, lambda w: w / total)


def address_suffix(host: Column) -> Column:
    """The last label of a host name, and null for names without a dot."""
    return F.when(F.contains(host, F.lit(".")), F.lower(F.substring_index(host, ".", -1)))


def _origins(found: DataFrame, n: int) -> DataFrame:
    """Per host: the smoothed log-share of each language, from `found` (_host, _suffix, _own)."""
    sums = lambda rows, *by: rows.groupBy(*by).agg(F.array(*(F.sum(F.col("_own")[i]) for i in range(n))).alias("_own"))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    toward = lambda own, wider: F.transform(own, lambda x, i: (x + SMOOTHING * F.get(wider, i)) / (total(own) + SMOOTHING))
    hosts = cut(sums(found, "_host", "_suffix"))
    suffixes = sums(hosts, "_suffix")
    everything = sums(suffixes).select(F.col("_own").alias("_all"))
    even = F.array(*[F.lit(1.0 / n)] * n)
    suffixes = suffixes.join(F.broadcast(everything)).select(  # one row
        F.col("_suffix").alias("_of"), toward(F.col("_own"), toward(F.col("_all"), even)).alias("_wider")
    )
    return hosts.join(suffixes, F.col("_suffix").eqNullSafe(F.col("_of"))).select(
        F.col("_host").alias("_from"), F.transform(toward(F.col("_own"), F.col("_wider")), lambda x: F.log(x)).alias("_prior")
    )


@own_columns_kept
def identified(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`docs` with `language` and its probability `confidence`; `und` for a text that fits none."""
    names, likelihood = fit(docs.select(F.col(text).alias("text"), F.lower(declared).alias("declared")), sample_rows)
    if not names:
        return docs.withColumn("language", F.lit(UNKNOWN)).withColumn("confidence", F.lit(1.0))
    n = len(names)
    languages = F.array(*map(F.lit, names))
    label = F.lower(declared)
    says = F.transform(
        languages,
        lambda name: F.when(label == name, F.log(F.lit(DECLARED_RIGHT)))
        .when(F.array_contains(languages, label), F.log(F.lit((1 - DECLARED_RIGHT) / max(n - 1, 1))))
        .otherwise(0.0),
    )
    scored = docs.withColumn("_scores", _scorer(likelihood)(F.col(text)))
    own = F.transform(F.slice("_scores", 1, n), lambda s: s * WEIGHT)
    evidence = F.zip_with(own, says, lambda a, b: a + b)
    fits = F.array_max(evidence) > F.col("_scores")[n] * WEIGHT + F.log(F.lit(UNKNOWN_SHARE))
    found = scored.where(fits).select(F.col(host).alias("_host"), address_suffix(F.col(host)).alias("_suffix"), _shares(evidence).alias("_own"))
    origins = cut(_origins(found, n))
    known = scored.join(sized_broadcast(origins), F.col(host) == F.col("_from"), "left")
    prior = F.coalesce("_prior", F.array(*[F.lit(0.0)] * n))
    shares = F.when(fits, _shares(F.zip_with(evidence, prior, lambda a, b: a + b)))
    best = F.array_max("_shares")
    return known.withColumn("_shares", shares).select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in ("language", "confidence")),
        F.coalesce(F.get(languages, F.array_position("_shares", best).cast("int") - 1), F.lit(UNKNOWN)).alias("language"),
        F.coalesce(best, F.lit(1.0)).alias("confidence"),
    )


@own_columns_kept
def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text is in one of the corpus's languages."""
    return identified(docs).where(F.col("language") != UNKNOWN).select(*docs.columns)
