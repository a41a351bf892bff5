"""Byte-pair encoding by a transducer, and streaming decoding.

A vocabulary of ranked tokens is compiled into a finite-state transducer that reads
a piece of text byte by byte.  Its states are worked out when a text first needs
them.  A state holds every way in which a token may still be going on: the token
before it, and its place in the tree of all tokens.  Each byte ends exactly one
token that can stand last if the piece ends there.  Tokens are given out once all
ways come through them, after a lookahead that depends on the longest tokens and
not on the piece.

Two tokens can follow each other if merging the bytes of both gives the same two
again.  A row of tokens is the encoding of its bytes exactly if this holds for
each neighbouring pair.

Cases: a null or empty text has no tokens; no text stands for a special token;
bytes that are no valid UTF-8 are decoded as U+FFFD.
"""

import base64
import codecs
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.wordhash import slices

#: The pieces of a text that are encoded separately, for the usual rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States kept in memory; beyond them the transducer starts anew, which changes no result.
MOST_STATES = 200_000
TOKEN_BITS, NODE_BITS = 24, 32
TOKENS = (1 << TOKEN_BITS) - 1
#: Pieces whose tokens are remembered.
PIECES_KEPT = 1 << 18
#: Bytes after which a long piece gives out the tokens that are certain.
EMITTED_AFTER = 512
#: Above every rank.
NONE = 1 << 62


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: one in base 64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        #: The tree of all tokens: from node * 256 + byte to the next node; node 0 is the root.
        self.next: dict[int, int] = {}
        self.token_at, self.leaf, self.depth = [-1], [True], [0]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.leaf[node] = False
                if (place := node << 8 | byte) not in self.next:
                    self.next[place] = len(self.token_at)
                    self.token_at.append(-1)
                    self.leaf.append(True)
                    self.depth.append(self.depth[node] + 1)
                node = self.next[place]
            self.token_at[node] = rank
        #: The tokens of a piece of text; those of frequent pieces are remembered.
        self.encode = lru_cache(PIECES_KEPT)(lambda piece: self.read(piece.encode()))
        self.restart()

    def restart(self):
        start = (0,)
        #: A state is a tuple of ways, each the token before it plus 1, or 0, and `NODE_BITS` for its place in the tree.
        self.states, self.numbers = [start], {start: 0}
        #: From state * 256 + byte to the next state and, in `TOKEN_BITS`, the token that ends with this byte.
        self.moves: dict[int, int] = {}
        self.neighbours: dict[int, bool] = {}

    def merged(self, data: bytes) -> list[int]:
        """The tokens of a few bytes: the pair with the lowest rank is merged until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [self.ranks.get(data[i : i + 2], NONE) for i in range(len(data) - 1)]
        while ranks and (least := min(ranks)) != NONE:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], NONE)
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], NONE)
        return [self.ranks[part] for part in parts]

    def can_follow(self, one: int, other: int) -> bool:
        """Whether `other` can come after `one` (-1: at the beginning)."""
        pair = (one + 1) << TOKEN_BITS | other
        if pair not in self.neighbours:
            before, wanted = (self.bytes_of[one], [one, other]) if one >= 0 else (b"", [other])
            self.neighbours[pair] = self.merged(before + self.bytes_of[other]) == wanted
        return self.neighbours[pair]

    def learn(self, state: int, byte: int) -> int:
        """Work out where `byte` leads from `state`, and which token it ends."""
        going, ended = [], None
        for way in self.states[state]:
            last = way >> NODE_BITS
            node = self.next.get((way - (last << NODE_BITS)) << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if ended is None and token >= 0 and self.can_follow(last - 1, token):
                ended = token
            if not self.leaf[node]:
                going.append(last << NODE_BITS | node)
        reached = (*going, (ended + 1) << NODE_BITS)
        if reached not in self.numbers:
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
        self.moves[state << 8 | byte] = move = self.numbers[reached] << TOKEN_BITS | ended
        return move

    def path(self, ended: list[int], end: int) -> list[int]:
        """The tokens of the first `end` bytes, from the token that ends with each byte."""
        out = []
        while end:
            out.append(ended[end - 1])
            end -= self.length[out[-1]]
        return out[::-1]

    def certain(self, state: int, ended: list[int]) -> int:
        """Up to where the tokens stay the same whatever follows: the last place that all ways come through."""
        places = {len(ended) - self.depth[way & ((1 << NODE_BITS) - 1)] for way in self.states[state]}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - self.length[ended[last - 1]])
        return places.pop()

    def read(self, piece: bytes) -> list[int]:
        """The tokens of a piece."""
        if len(self.states) > MOST_STATES:
            self.restart()
        moves, state, ended, out = self.moves, 0, [], []
        for start in range(0, len(piece), EMITTED_AFTER):
            if start:
                place = self.certain(state, ended)
                out += self.path(ended, place)
                ended = ended[place:]
            for byte in piece[start : start + EMITTED_AFTER]:
                move = moves.get(state << 8 | byte)
                if move is None:
                    move = self.learn(state, byte)
                state = move >> TOKEN_BITS
                ended.append(move & TOKENS)
        out += self.path(ended, len(ended))
        # A token that merging never reaches only stands for a whole piece.
        return [self.ranks[piece]] if len(out) > 1 and piece in self.ranks else out


@lru_cache(2)
def _compiled(content: bytes) -> Transducer:
    return Transducer(read_ranks(content))


def encoder(content: bytes, pattern: str = PATTERN):
    """A function from a text column to the list of its token ids, for a rank file with this content."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def token_ids(texts: pa.Array) -> pa.Array:
        transducer, pieces = _compiled(content), regex.compile(pattern)
        parts = []
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                rows.append(list(chain.from_iterable(map(transducer.encode, pieces.findall(text or "")))))
            parts.append(pa.array(rows, pa.list_(pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Otherwise Spark would encode a text again for each use of its ids.
    return token_ids.asNondeterministic()


class StreamDecoder:
    """Text from token ids as they come; bytes of an unfinished character wait for the next token."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self.bytes_of = bytes_of
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, tokens: Iterable[int]) -> str:
        """The text that is complete with these tokens."""
        return self.machine.decode(b"".join(map(self.bytes_of.__getitem__, tokens)))

    def end(self) -> str:
        """What is left at the end of a text; the next token begins another one."""
        left = self.machine.decode(b"", True)
        self.machine.reset()
        return left


@lru_cache(2)
def _stream_decoder(content: bytes) -> StreamDecoder:
    return StreamDecoder({rank: token for token, rank in read_ranks(content).items()})


def decoder(content: bytes):
    """A function from a column of token ids to their text, for a rank file with this content."""

    @F.arrow_udf(T.StringType())
    def decoded(ids: pa.Array) -> pa.Array:
        stream, tokens, start, texts = _stream_decoder(content), ids.flatten().to_numpy(), 0, []
        for length in ids.value_lengths().fill_null(0).to_pylist():
            texts.append(stream.feed(tokens[start : start + length].tolist()) + stream.end())
            start += length
        return pa.array(texts, pa.string())

    return decoded


@F.arrow_udf(T.BinaryType())
def packed(ids: pa.Array) -> pa.Array:
    """Token ids as training shards store them: little-endian, 32 bits each."""
    return pa.array([one.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if one.is_valid else b"" for one in ids], pa.binary())
