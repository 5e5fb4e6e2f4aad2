"""Encoding and counting against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fleetcast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_documents, read_ranks
from fleetcast.llm.token_counts import TokenCounter, count_tokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")

_rng = random.Random(5)
# texts made up for the test: long runs, mixed scripts, control characters, a special token's string
TEXTS = [
    "", " ", "\n\n \t x", "It's the   end.\n", "a" * 3000, "ab" * 2000, "日本語のテキスト" * 200, "naïve café ½²3 <|endoftext|> x\x85y\x1cz",
    "".join(_rng.choice("aäb \n1.é漢'") for _ in range(8000)),
    "".join(_rng.choice("etaoinshr") for _ in range(4000)),
    " ".join("".join(_rng.choice("theandior") for _ in range(_rng.randint(1, 12))) for _ in range(3000)),
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))


def test_ids_are_those_of_plain_merging(ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = ByteBpe(ranks)
    for text in TEXTS:
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_encoded_documents_keep_all_rows(spark, ranks):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = encode_documents(docs, ranks).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in got) == sorted((i is None, i) for i, *_ in rows)
    for row in got:
        text = (TEXTS[row.doc_id] if row.doc_id is not None else "").encode()
        assert row.decoded_sha256 == hashlib.sha256(text).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(row.token_ids).hexdigest()
        assert row.n_tokens == len(np.frombuffer(row.token_ids, "<u4"))
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_spliced_counts_equal_whole_encoding():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read(), chunk=150, overlap=12)
    for text in [*TEXTS, "x" * 700 + " " + "y" * 400 + " z", "<|endoftext|> á ́b " * 80, ". " * 400]:
        expected = len(whole.encode(text, add_special_tokens=False).ids)
        assert counter.count_huge(text) == expected
        assert counter.count_words(text) == expected


@pytest.mark.parametrize("sentence", ["日本語のテキスト、次の文です。", "日本語のテキスト次の文です"])
def test_work_grows_with_the_length_of_texts_without_spaces(sentence):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read(), chunk=500, overlap=20)
    encode, read = counter._encode, []
    counter._encode = lambda text: read.append(len(text)) or encode(text)
    for repeats in (100, 1600):
        read.clear()
        text = sentence * repeats
        assert counter.count_huge(text) == len(encode(text).ids)
        assert sum(read) < 5 * len(text)


def test_counts_of_a_table(spark):
    rows = [(1, "Hello there"), (1, "Hello there"), (2, ""), (None, None), (3, "word " * 2049)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = count_tokens(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in got) == [
        (0, 0, 0, False), (1, 11, 2, False), (1, 11, 2, False), (2, 0, 0, False), (3, 10245, 2049, True),
    ]
