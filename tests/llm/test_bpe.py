"""The byte-pair codec against the tokenizers library."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _random(alphabet, n, seed):
    return "".join(random.Random(seed).choices(alphabet, k=n))


TEXTS = [
    "",
    "Don't stop; it'LL be 3.14 km!\r\n\r\n  ok ",
    "<|endoftext|>a<|endoftext|> b<|endoftext",
    "naïve Straße 東京 👩‍👩‍👧 \u0085 　x \x1c\x1d\x00",
    " " * 3000 + "x",
    "a" * 4000,
    "ÃÂ" * 700,
    _random("thean ", 5000, 1),
    _random("thean", 5000, 2),
    _random("=-*_#", 4000, 3),
    _random("0123456789", 3000, 4),
]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(bpe.read_definition(PATH))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_equals_the_library(codec, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert codec.encode(text) == expected
    assert "".join(codec.decode(expected)) == library.decode(expected, skip_special_tokens=False)


def test_tokens_leave_before_the_input_ends(codec):
    data = _random("thean", 20_000, 5).encode()
    taken = 0

    def chunks():
        nonlocal taken
        for i in range(0, len(data), 100):
            taken += 100
            yield data[i : i + 100]

    ids = []
    for token in codec.stream(chunks()):
        ids.append(token)
        read = sum(len(t.encode()) for t in codec.decode(ids[-1:]))
        assert read > 0
        if len(ids) == 10:
            assert taken <= 2 * codec.lookahead + 100
    assert ids == codec.encode(data.decode())


def test_lookahead_of_a_small_merge_list():
    # A c after "ab" changes nothing; a b after "a" does, and through (x, ab) one byte more.
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"x", b"ab")]) == 2


def test_columns(spark):
    definition = bpe.read_definition(PATH)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, None])] + [(0, "", "x")], "doc_id long, text string, n_tokens string")
    rows = bpe.round_trip_digests(df, definition).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r["doc_id"]] if r["doc_id"] < len(TEXTS) else ""
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    back = df.select("text", bpe.text_of_ids(bpe.token_ids(F.col("text"), definition), definition).alias("back"))
    assert all(r["back"] == (r["text"] or "") for r in back.collect())
