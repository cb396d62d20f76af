"""Encoding against the public library, and texts that come back from their tokens."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from pulseboard.llm.byte_pairs import BytePairEncoder, decoded, encoded, tokenized_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as file:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def test_odd_texts(spark, ranks, library):
    rng = random.Random(1)
    texts = [None, "", " ", "'s's", " 's", "don't  we'll\n\n x", "<|endoftext|>", "\U0001f642é" * 3, "ab" * 5000, "a" * 3000, " " * 900 + "x"]
    texts += ["".join(rng.choice(" '\n\tabsrtevml1.é\U0001f642") for _ in range(rng.randrange(40))) for _ in range(3000)]
    rows = [(i if i % 7 else None, t, "clash", b"x") for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, ids binary")
    encoder = BytePairEncoder.from_ranks(ranks)
    got = decoded(encoded(df, encoder), encoder).collect()
    assert [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.text)) for r in got] == \
        [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows]
    assert decoded(encoded(df.limit(0), encoder), encoder).count() == 0


def test_token_that_no_merge_reaches():
    # In this made-up vocabulary "abc" is a token, but "ab" and "bc" aren't.
    encoder = BytePairEncoder({bytes([b]): b for b in range(256)} | {b"abc": 256, b"de": 257})
    ids, bounds = encoder.encode(np.frombuffer(b"abcabcd", dtype=np.uint8), np.array([0, 3, 7]))
    assert ids.tolist() == [256, *b"abcd"] and bounds.tolist() == [0, 1, 5]


def test_whole_table(spark, sf001, library):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for row in tokenized_documents(spark, sf001).collect():
        text = texts.pop(row.doc_id) or ""
        ids = library.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert not texts
