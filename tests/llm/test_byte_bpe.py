"""Encoding by tree reduction against the tokenizer library, and back."""

import os
import random

import numpy as np
import pytest
import tiktoken

from autolake.llm import byte_bpe
from autolake.llm.packing import SPLIT

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_small_leaves_give_the_same_ids(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 5)
    monkeypatch.setattr(byte_bpe, "LEAF_PIECE", 3)
    codec, rng = byte_bpe.Codec(byte_bpe.read_ranks(RANKS)), random.Random(1)
    parts = ["a", "b", "'", "s", "'re", "'ll", " ", "  ", "\n", "é", "ñ", "😀", "1", "12", "!", "?!", "the", "ing", " th", "\t", "　", "x" * 9]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(40)))
        coded = codec.encode(text)
        assert ids_of(coded) == library.encode_ordinary(text) and codec.decode(coded) == text.encode()


@pytest.mark.parametrize("text", ["a" * 100_000, "éa" * 30_000 + "b", " " * 50_000, "-=" * 40_000, "one two 'll " * 20_000])
def test_very_long_words_and_texts(library, text):
    assert ids_of(byte_bpe.Codec(byte_bpe.read_ranks(RANKS)).encode(text)) == library.encode_ordinary(text)


def test_round_trip_of_whole_tables(spark, data_dir, library):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).withColumnRenamed("n_chars", "ids")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert ids_of(r.ids) == library.encode_ordinary(texts[r.id]) and len(r.ids) == 4 * r.n_tokens and r.decoded == texts[r.id].encode()
    assert byte_bpe.encode_texts(docs.limit(0), RANKS).count() == 0
