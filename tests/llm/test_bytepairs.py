"""The transducer gives the tokens of a public library, and decoding gives the text back."""

import os

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airq.llm import bytepairs


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoding(content):
    return tiktoken.Encoding("own", pat_str=bytepairs.PATTERN, mergeable_ranks=bytepairs.read_ranks(content), special_tokens={})


# Made-up texts: none, blanks, a special token's name, long runs, several scripts, and a very long word.
TEXTS = [None, "", " ", "\n\n  x", "<|endoftext|>", "a" * 5000, "=" * 777 + "-", "Größe 12345 'll don't", "日本語のテキスト", "مرحبا بالعالم", "🙂👩‍👩‍👧 é", "abcdefghij" * 20_000]


def test_columns_round_trip(spark, content, encoding):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("ids", bytepairs.encoder(content)("text"))
    found = rows.select("id", "ids", bytepairs.decoder(content)("ids").alias("back"), bytepairs.packed("ids").alias("bytes")).collect()
    for row in found:
        wanted = encoding.encode_ordinary(TEXTS[row.id] or "")
        assert row["ids"] == wanted and row.back == (TEXTS[row.id] or "")
        assert bytes(row.bytes) == b"".join(i.to_bytes(4, "little") for i in wanted)
    assert rows.limit(0).select(bytepairs.decoder(content)("ids")).count() == 0


def test_any_text_has_the_usual_tokens(content, encoding, monkeypatch):
    monkeypatch.setattr(bytepairs, "EMITTED_AFTER", 24)
    monkeypatch.setattr(bytepairs, "MOST_STATES", 3000)
    transducer, pieces = bytepairs.Transducer(bytepairs.read_ranks(content)), regex.compile(bytepairs.PATTERN)

    @settings(max_examples=400, deadline=None)
    @given(st.one_of(st.text(), st.text("aeioutnsr ", max_size=200), st.text("的一是不ábcß", max_size=80)))
    def same(text):
        assert [i for piece in pieces.findall(text) for i in transducer.read(piece.encode())] == encoding.encode_ordinary(text)

    same()


def test_a_token_that_merging_never_reaches_stands_for_a_whole_piece():
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256}
    transducer = bytepairs.Transducer(ranks)
    assert transducer.encode("abc") == [256] and transducer.encode("abcd") == [97, 98, 99, 100]


def test_unfinished_characters_wait(content):
    stream = bytepairs.StreamDecoder({0: b"\xe2\x82", 1: b"\xac!", 2: b"\xff"})
    assert [stream.feed([0]), stream.feed([1]), stream.feed([2]), stream.feed([0]), stream.end(), stream.feed([1])] == ["", "€!", "�", "", "�", "�!"]
