"""Finding benchmark passages in training texts.

Texts and benchmark items are winnowed: of every six neighbouring five-word
sequences the one with the smallest hash is a fingerprint, so any ten words
that two texts share contain a fingerprint both have.  Fingerprints are joined,
and each match is extended word by word to both sides; ten matching words in a
row are a hit.  An item of fewer than ten words is a hit where all of it occurs.

Before the join, documents keep only the fingerprints that may occur in the
benchmark, by a bit set of fixed size.  What passes it by chance finds no
partner in the join.

Cases: a null or empty text has no words and no hits, and such an item occurs
nowhere; an item listed twice under one id counts once; an empty benchmark or
document table gives no hits.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.bitset import bit_set, may_hold
from airq.llm.columns import own_columns_kept
from airq.llm.lineage import cut
from airq.llm.wordhash import Words, mix, sequences, slices, words
from airq.operators.enrich import sized_broadcast

SEQUENCE = 5
NEIGHBOURS = 6
PASSAGE = SEQUENCE + NEIGHBOURS - 1
_SHORT = np.uint64(0x5BD1E995C3B2AE35)
_HIT = "array<struct<fingerprint:bigint,at:int,length:int,before:array<bigint>,after:array<bigint>>>"


def _winnowed(found: Words) -> np.ndarray:
    """Positions with the smallest hash among some `NEIGHBOURS` sequences of their text."""
    hashes, whole = sequences(found, SEQUENCE)
    if len(hashes) < NEIGHBOURS:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, NEIGHBOURS)
    chosen = np.zeros(len(hashes), bool)
    chosen[views.argmin(axis=1) + np.arange(len(views))] = True
    return np.flatnonzero(chosen & whole)


def _context(found: Words, at: np.ndarray, length: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words before (nearest first) and after each sequence, within its text."""
    rows = found.rows[at]
    steps = np.arange(SEQUENCE)
    sides = []
    for places in (at[:, None] - 1 - steps, (at + length)[:, None] + steps):
        inside = (places >= found.first[rows][:, None]) & (places < found.first[rows + 1][:, None])
        hashes = found.hashes[np.where(inside, places, 0)] if len(at) else np.zeros(places.shape, np.uint64)
        sides.append(np.where(inside, hashes, np.uint64(padding)).view(np.int64))
    return sides[0], sides[1]


def _hits(found: Words, at: np.ndarray, length: np.ndarray, fingerprint: np.ndarray, padding: int) -> pa.Array:
    """One list of hits for each text, from hits in the order of `at`."""
    before, after = _context(found, at, length, padding)
    spread = lambda side: pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * SEQUENCE), pa.array(side.ravel()))
    rows = found.rows[at] if len(at) else at
    inner = pa.StructArray.from_arrays(
        [pa.array(fingerprint.view(np.int64)), pa.array((at - found.first[rows]).astype(np.int32)), pa.array(length.astype(np.int32)), spread(before), spread(after)],
        ["fingerprint", "at", "length", "before", "after"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, found.first).astype(np.int32)), inner)


def _item_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = words(batch.column("text"))
        counts = np.diff(found.first)
        short = np.flatnonzero((counts > 0) & (counts < PASSAGE))
        at, length = _winnowed(found), SEQUENCE
        at = at[counts[found.rows[at]] >= PASSAGE] if len(at) else at
        hashes = [sequences(found, SEQUENCE)[0][at]]
        places, lengths = [at], [np.full(len(at), length)]
        for n in range(1, SEQUENCE + 1):
            own = short[np.minimum(counts[short], SEQUENCE) == n]
            places.append(found.first[own])
            lengths.append(np.full(len(own), n))
            hashes.append(mix(sequences(found, n)[0][found.first[own]] ^ _SHORT) if len(own) else np.zeros(0, np.uint64))
        at, length, hashes = np.concatenate(places), np.concatenate(lengths), np.concatenate(hashes)
        order = np.argsort(at, kind="stable")
        hits = _hits(found, at[order], length[order], hashes[order], 1)
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(counts), hits], ["item_id", "item_words", "hits"])


def _document_hits(bits: np.ndarray, lengths: list[int]):
    """A function for `mapInArrow` that adds to each text its words and its possible hits.

    `lengths` are the sequence lengths with which short items are looked up.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            at = _winnowed(found)
            hashes = sequences(found, SEQUENCE)[0][at]
            keep = may_hold(bits, hashes)
            places, sizes, prints = [at[keep]], [np.full(keep.sum(), SEQUENCE)], [hashes[keep]]
            for n in lengths:
                hashes, whole = sequences(found, n)
                hashes = mix(hashes ^ _SHORT)
                at = np.flatnonzero(whole & may_hold(bits, hashes))
                places.append(at)
                sizes.append(np.full(len(at), n))
                prints.append(hashes[at])
            at = np.concatenate(places)
            order = np.argsort(at, kind="stable")
            hits = _hits(found, at[order], np.concatenate(sizes)[order], np.concatenate(prints)[order], 0)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(np.diff(found.first)), "hits": hits})

    return find


def _matching(left: Column, right: Column) -> Column:
    """How many leading entries two arrays of equal length have in common."""
    same = F.zip_with(left, right, lambda a, b: a == b)
    return F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)) - 1


def contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Per row of `docs` (text and the columns `keep`): the benchmark passages in its text.

    Adds `n_words`, `n_hit` (words inside a passage) and `items` (the sorted
    ids of the benchmark items with passages there).
    """
    items = cut(
        benchmark.select("item_id", "text")
        .mapInArrow(_item_fingerprints, f"item_id {dict(benchmark.dtypes)['item_id']}, item_words bigint, hits {_HIT}")
        .select("item_id", "item_words", F.inline("hits"))
        .select("item_id", "item_words", "fingerprint", F.col("length").alias("item_length"), F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    )
    bits = bit_set(items.select("fingerprint"))
    lengths = sorted(r[0] for r in items.where(F.col("item_words") < PASSAGE).select("item_length").distinct().collect())

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "n_words bigint", f"hits {_HIT}"])
    found = cut(docs.select(*keep, "text").mapInArrow(_document_hits(bits, lengths), schema).withColumn("_row", F.monotonically_increasing_id()))

    matched = found.select("_row", F.inline("hits")).join(items, "fingerprint").select(
        "_row", "item_id", "item_words", "at", "length",
        _matching(F.col("before"), F.col("item_before")).alias("earlier"),
        _matching(F.col("after"), F.col("item_after")).alias("later"),
    ).where(F.col("earlier") + F.col("length") + F.col("later") >= F.least(F.lit(PASSAGE), "item_words"))
    span = F.struct((F.col("at") - F.col("earlier")).alias("start"), (F.col("at") + F.col("length") + F.col("later")).alias("end"))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("upto")),
        lambda done, s: F.struct(
            (done.total + F.greatest(F.lit(0).cast("long"), s.end - F.greatest(s.start, done.upto))).alias("total"),
            F.greatest(done.upto, s.end).alias("upto"),
        ),
        lambda done: done.total,
    )
    per_row = matched.groupBy("_row").agg(F.collect_set(span).alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return found.join(per_row.select("_row", covered.alias("n_hit"), "items"), "_row", "left").select(
        *keep, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


@own_columns_kept
def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark passage.

    Hits depend on the text alone, so rows are dropped by the digest of their text.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    hit = contamination(docs.select("text", digest.alias("_digest")), benchmark, ["_digest"]).where("n_hit > 0")
    dirty = cut(hit.select(F.col("_digest").alias("_dirty")).distinct())
    return docs.join(sized_broadcast(dirty), digest == F.col("_dirty"), "left_anti")
