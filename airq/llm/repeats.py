"""Removing byte passages that occur more than once in a corpus.

A byte goes when it lies in a string of `LENGTH` bytes that also starts somewhere
else, in the same text or another.  Every such string has an anchor: of the first
128 places in it, the one where the next 16 bytes have the smallest hash.  Equal
strings lie equally around equal anchors, so only these need to be compared:

1. the strings around an anchor are taken together, and the bytes that all of them
   share are grouped by hash; what is alone drops out, which is most of a corpus;
2. where the whole spans that they cover are equal as well, all of them repeat;
3. where spans differ, as at the ends of a shared passage, the strings are split
   into parts, which go through the same steps, down to single strings.

Cases: texts are UTF-8 bytes and null is empty; a text shorter than `LENGTH`
never loses anything; matches don't cross texts; copies of a text lose the same.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.bitset import bit_set, may_hold
from airq.llm.lineage import cut
from airq.llm.wordhash import mix, powers, slices, text_bytes

LENGTH = 200
#: How many neighbouring strings are compared together, step by step.
CELLS = (128, 16, 4, 1)
PLACES = CELLS[0]
GRAM = 16
FILTER_BITS = 27
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64((1 << 32) - 1)
RESULT = T.StructType().add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.BinaryType())


class Anchors(NamedTuple):
    """Runs of string starts with the same anchor: from `first` to `last`, in all texts of a batch."""

    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray


def _hash(sums: np.ndarray, start: np.ndarray, length) -> np.ndarray:
    return mix((sums[start + length] - sums[start]) * powers(len(sums))[1][start])


def _anchors(texts: pa.Array) -> Anchors:
    data, offsets = text_bytes(texts)
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return Anchors(none, none, none, offsets, sums)
    starts = np.arange(len(data) - GRAM + 1)
    least = (_hash(sums, starts, GRAM) & ~_PLACE_BITS) | starts.astype(np.uint64)
    width = 1
    while width < PLACES:  # the smallest of `width` places becomes that of up to twice as many
        step = min(width, PLACES - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    fits = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    np.add.at(fits, offsets[long], 1)
    np.add.at(fits, offsets[long + 1] - LENGTH + 1, -1)
    valid = np.flatnonzero(np.cumsum(fits[: len(data)], dtype=np.int8) > 0)
    if not len(valid):
        return Anchors(none, none, none, offsets, sums)
    anchor = (least[valid] & _PLACE_BITS).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    first, last, at = valid[new], valid[np.concatenate([new[1:], [len(valid)]]) - 1], anchor[new]
    return Anchors(first, last, at, offsets, sums)


def _compared(found: Anchors, differing: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size of cell: the first and last string of each, the hash of their shared bytes, and that of their span.

    A cell is split further where its shared bytes may be in the set of its size in `differing`.
    """
    anchor, cell = np.arange(len(found.at)), np.zeros(len(found.at), np.int64)
    for level, size in enumerate(CELLS):
        nearest = found.at[anchor] - cell * size
        first, last = np.maximum(found.first[anchor], nearest - size + 1), np.minimum(found.last[anchor], nearest)
        filled = first <= last
        anchor, cell, nearest, first, last = anchor[filled], cell[filled], nearest[filled], first[filled], last[filled]
        shared = mix(_hash(found.sums, nearest, LENGTH - size + 1) + np.uint64(level))
        yield first, last, shared, _hash(found.sums, first, last - first + LENGTH)
        if level == len(differing):
            return
        split = may_hold(differing[level], shared)
        parts = size // CELLS[level + 1]
        anchor, cell = np.repeat(anchor[split], parts), (cell[split][:, None] * parts + np.arange(parts)).ravel()


def _surroundings(differing: list[np.ndarray]):
    """A function for `mapInArrow` with the hashes of all cells of the next size."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            *_, (_, _, shared, span) = _compared(_anchors(batch.column("text")), differing)
            if len(differing) == len(CELLS) - 1:  # single strings share all of their span
                span = np.zeros_like(span)
            yield pa.RecordBatch.from_pydict({"shared": pa.array(shared.view(np.int64)), "span": pa.array((span >> np.uint64(32)).astype(np.uint32).view(np.int32))})

    return find


def _candidates(repeated: np.ndarray, differing: list[np.ndarray]):
    """A function for `mapInArrow` with the spans of the cells that may repeat as a whole."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _anchors(batch.column("text"))
            for first, last, shared, _ in _compared(found, differing):
                kept = may_hold(repeated, shared)
                first, last = first[kept], last[kept]
                row = np.searchsorted(found.offsets, first, side="right") - 1
                yield pa.RecordBatch.from_pydict({
                    "of": batch.column("of").take(pa.array(row)),
                    "hash": pa.array(shared[kept].view(np.int64)),
                    "start": pa.array((first - found.offsets[row]).astype(np.int32)),
                    "end": pa.array((last + LENGTH - found.offsets[row]).astype(np.int32)),
                })

    return find


@F.arrow_udf(RESULT)
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, a list of places in bytes: the start in the high half, the end in the low half."""
    out = []
    for text, own in zip(texts, spans):
        data = (text.as_py() or "").encode()
        kept, upto, removed, runs = [], 0, 0, 0
        last = -1
        for start, end in (divmod(s, 1 << 32) for s in sorted(own.as_py() or [])):
            runs += start > last
            if start > upto:
                kept.append(data[upto:start])
            removed += max(0, end - max(start, upto))
            upto = last = max(upto, end)
        kept.append(data[upto:])
        out.append({"n_removed": removed, "n_spans": runs, "kept": b"".join(kept)})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit set with room for `hashes`, of at most 2**FILTER_BITS bits; every task gets a copy."""
    return bit_set(hashes, min(FILTER_BITS, max(16, (32 * hashes.count()).bit_length())))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """`of`, `start` and `end` in bytes of repeated passages, from `texts` (text, and `of`, which tells texts apart).

    Spans may overlap, and repeat where a text has copies.
    """
    repeated, differing = None, []
    for size in CELLS:
        groups = cut(
            texts.select("text").mapInArrow(_surroundings(differing), "shared bigint, span int").groupBy("shared")
            .agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("a"), F.max("span").alias("b")).where("n > 1")
            .select(F.col("shared").alias("hash"), F.expr("a <> b").alias("differ"))
        )
        if size > 1:
            differing.append(_filter(groups.where("differ").select("hash")))
        whole = groups.where("not differ").select("hash")
        repeated = repeated.unionByName(whole) if repeated else whole
    find = _candidates(_filter(repeated), differing)
    found = texts.select("text", "of").mapInArrow(find, "of bigint, hash bigint, start int, end int")
    return found.join(repeated, "hash", "left_semi").select("of", "start", "end")


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with `n_removed` bytes, `n_spans` (maximal removed runs) and `kept`, the bytes that stay."""
    of = F.xxhash64(F.coalesce("text", F.lit("")), F.octet_length("text"))
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans = repeated_spans(docs.select("text", of.alias("of"))).groupBy(F.col("of").alias("_of")).agg(F.collect_set(span).alias("_spans"))
    joined = docs.withColumn("_of", of).join(spans, "_of", "left")
    names = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_removed", "n_spans", "kept")]
    return joined.withColumn("_result", _without("text", "_spans")).select(*names, "_result.*")
