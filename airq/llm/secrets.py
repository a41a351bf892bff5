"""Finding credentials in texts.

Known forms are found by their patterns: values assigned to a name such as
`password`, access keys, and long runs of hexadecimal digits.  Other random
strings show by how badly a public tokenizer compresses them: words come to
four characters a token and more, random strings to fewer than two.  Digests of
usual lengths and UUIDs are identifiers, not secrets, and are left out there.
So are numbers, dates and paths of short words, whose separators cost tokens, and
letters without a digit below 20 characters, as rare words compress as badly.

Spans are in characters, with the end excluded.  Cases: a null or empty text has
no spans; of a string that touches spans of known forms, the parts beside them are judged.
"""

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from airq.llm.wordhash import slices

#: The known forms in the order in which spans at one place are listed, with the
#: group and the length that a match needs.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
#: What a text must hold for a form to occur in it, to pass over the others quickly.
HINTS = {"assign": r"(?i)(password|passwd|secret|token|api_?key)", "access": "AKIA[A-Z0-9]{14}", "hex": "[0-9a-f]{16}", "random": "[A-Za-z0-9+/_=-]{16}"}
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGEST = re.compile(r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}", re.I)
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
#: Numbers, dates and short words, unless lower case, upper case and digits come together as in grouped keys.
PLAIN = re.compile(r"(?!(?=.*[a-z])(?=.*[A-Z]).*[0-9])(([A-Za-z]{1,4}|[0-9]+(T[0-9]+)?Z?)?[+/_=-])*([A-Za-z]{1,4}|[0-9]+(T[0-9]+)?Z?)?")
SHORTEST, LONGEST_WORD = 16, 19
CHARACTERS_PER_TOKEN = 2.0
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


@lru_cache(1)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(found: str, encoding: tiktoken.Encoding) -> bool:
    if DIGEST.fullmatch(found) or UUID.fullmatch(found) or PLAIN.fullmatch(found):
        return False
    if len(found) <= LONGEST_WORD and not re.search("[0-9]", found):
        return False
    return len(found) < CHARACTERS_PER_TOKEN * len(encoding.encode_ordinary(found))


def spans_of(text: str, hints: set[str], encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """The spans of `text`, by start and kind. `hints` names the forms that may occur."""
    found = [
        (m.start(), place, kind, m.end())
        for place, (kind, pattern, group, length) in enumerate(FORMS)
        if kind in hints
        for m in pattern.finditer(text)
        if len(m[group]) >= length
    ]
    if "random" in hints:
        known = sorted((start, end) for start, _, _, end in found)
        for m in RANDOM.finditer(text):
            start = m.start()
            for other, end in [*((a, b) for a, b in known if a < m.end() and m.start() < b), (m.end(), m.end())]:
                if other - start >= SHORTEST and looks_random(text[start:other], encoding):
                    found.append((start, len(FORMS), "random", other))
                start = max(start, end)
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def with_secrets(docs: DataFrame, keep: list[str], vocabulary: str | None = None) -> DataFrame:
    """The columns `keep` of `docs` (with text), and `spans`: kind, start and end of each secret.

    `vocabulary` is a tiktoken rank file; by default `byte_bpe_50k.tiktoken` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            hinted = {name: pc.fill_null(pc.match_substring_regex(texts, hint), False).to_pylist() for name, hint in HINTS.items()}
            spans = []
            for i in range(batch.num_rows):
                hints = {name for name, rows in hinted.items() if rows[i]}
                found = spans_of(texts[i].as_py(), hints, encoding) if hints else []
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            columns = {name: batch.column(name) for name in keep}
            yield pa.RecordBatch.from_pydict(columns | {"spans": pa.array(spans, kind)})

    kinds = dict(docs.dtypes)
    return docs.select(*keep, "text").mapInArrow(scan, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), f"spans {SPANS}"]))
