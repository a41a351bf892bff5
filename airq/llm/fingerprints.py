"""Document fingerprints that survive edits: digests of content-defined chunks.

A rolling gear hash over the last 32 bytes decides where a text is cut, so an
edit changes the chunks around it and leaves the others, wherever they move.
The cut is normalised: harder before a chunk's usual length, easier after it.

A fingerprint lists the digest and the length in bytes of each distinct chunk.
How much of one text another contains is the share of its bytes whose chunks
both have.  Cases: equal texts have equal fingerprints; a null or empty text has
an empty one, contained in every other; nothing of a text is in an empty one.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.wordhash import mix, powers, slices, text_bytes

SHORTEST, USUAL, LONGEST = 32, 64, 256
_chance = np.random.default_rng(3)
_GEAR = _chance.integers(0, 1 << 32, 256, dtype=np.uint32)
_VALUES = _chance.integers(1, 1 << 63, 256, dtype=np.uint64)
_HARD, _EASY = np.uint32(0x7F << 25), np.uint32(0x1F << 27)


def _rolling(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte, which depends on 32 bytes."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[step:] += hashes[:-step] << np.uint32(step)
        hashes = longer
    return hashes


def _cuts(start: int, end: int, hard: list[int], easy: list[int]) -> list[int]:
    """Where the chunks of the text from `start` to `end` end."""
    cuts = []
    while end - start > SHORTEST:
        i = bisect_left(hard, start + SHORTEST)
        cut = hard[i] if i < len(hard) and hard[i] < start + USUAL else None
        if cut is None:
            i = bisect_left(easy, start + USUAL)
            cut = min(easy[i] if i < len(easy) else end, start + LONGEST)
        if cut >= end:
            break
        cuts.append(start := cut)
    return [*cuts, end]


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """`digest:length` of each distinct chunk, by digest and separated by blanks."""
    out = []
    for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
        data, offsets = text_bytes(batch.column("text"))
        hashes = _rolling(data)
        hard = (np.flatnonzero((hashes & _HARD) == 0) + 1).tolist()
        easy = (np.flatnonzero((hashes & _EASY) == 0) + 1).tolist()
        ends, counts = [], []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = _cuts(start, end, hard, easy) if end > start else []
            ends += own
            counts.append(len(own))
        ends = np.array(ends, np.int64)
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        up, down = powers(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[: len(data)])])
        digests = (mix((sums[ends] - sums[begins]) * down[begins]) >> np.uint64(16)).tolist()
        chunks = [f"{digest:012x}:{length}" for digest, length in zip(digests, (ends - begins).tolist())]
        at = 0
        for n in counts:
            out.append(" ".join(sorted(set(chunks[at : at + n]))))
            at += n
    return pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def contained(one: pa.Array, other: pa.Array) -> pa.Array:
    """The share, from 0 to 1, of the text behind fingerprint `one` that the text behind `other` contains."""
    shares = []
    for a, b in zip(one.to_pylist(), other.to_pylist()):
        chunks, others = (a or "").split(), set((b or "").split())
        lengths = [int(chunk[13:]) for chunk in chunks]
        common = sum(length for chunk, length in zip(chunks, lengths) if chunk in others)
        shares.append(common / sum(lengths) if chunks else 1.0)
    return pa.array(shares, pa.float64())
