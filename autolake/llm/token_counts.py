"""Count greedy longest-match word pieces in linear time, without building the pieces."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.llm.packing import byte_alphabet
from autolake.llm.words import Texts, texts_of

_WORDS_AT_ONCE = 1 << 15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


WORD_END = "</w>"


def read_pieces(path: str) -> tuple[set[bytes], set[bytes]]:
    """The pieces of a byte-level vocabulary file: those inside words, and those that end a word; special tokens are neither."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", [])}
    alphabet = byte_alphabet()
    pieces = [t for t in content["model"]["vocab"] if t not in special and t != WORD_END]
    spell = lambda t: bytes(alphabet[c] for c in t.removesuffix(WORD_END))
    ends = {spell(t) for t in pieces if t.endswith(WORD_END)}
    inside = {spell(t) for t in pieces if not t.endswith(WORD_END)}
    return inside, ends or inside


def build_trie(pieces: set[bytes], ends: set[bytes] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary as a trie: each node's parent, its last byte, whether it is a whole piece, and the pieces it leaves at the end of a word.

    ``ends`` are the pieces that may end a word, while ``pieces`` then only stand inside words; without it
    all pieces may do both.  Nodes are numbered by length, then by spelling, so a node's
    children stand together.
    """
    ends = pieces if ends is None else ends
    ordered = sorted(pieces | ends)
    longest = max(map(len, ordered), default=0)
    if longest > 255:
        raise ValueError("a piece is longer than 255 bytes")
    nodes = {b"": 0}
    for size in range(1, longest + 1):
        for piece in ordered:
            if len(piece) >= size:
                nodes.setdefault(piece[:size], len(nodes))
    parent = np.array([nodes[n[:-1]] if n else -1 for n in nodes], dtype=np.int32)
    left = {b"": 0}

    def pieces_left(rest: bytes) -> int:
        """Greedy pieces of what was read when a word ends: the last one must be able to end it."""
        if rest not in left:
            size = next((k for k in range(len(rest) - 1, 0, -1) if rest[:k] in pieces), 1)
            left[rest] = 1 if rest in ends else 1 + pieces_left(rest[size:])
        return left[rest]

    return (parent, np.array([n[-1] if n else 0 for n in nodes], dtype=np.uint8), np.array([n in pieces for n in nodes]),
            np.array([pieces_left(n) for n in nodes], dtype=np.int32))


def link_steps(parent: np.ndarray, byte: np.ndarray, whole: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Work the failure links of a trie into tables, so that each byte costs one look-up.

    When no piece goes on with the next byte, the longest pieces of what was read are
    complete; their number is stored with the link, and reading goes on from what is
    left.  A byte that starts no piece counts as one.

    The first holds, for each node and byte, the next node times 256 plus the pieces
    completed; the second, for each node, the pieces in what a word's end leaves there.
    """
    n = len(parent)
    step = np.empty((n, 256), dtype=np.int32)
    link = np.ones(n, dtype=np.int32)  # a whole piece leaves nothing: back to the start with one piece
    children = np.searchsorted(parent, np.arange(n + 1))
    for node in range(n):
        if node:
            step[node] = step[link[node] >> 8] + (link[node] & 255)
        else:
            step[node] = 1
        own = slice(children[node], children[node + 1])
        link[own] = np.where(whole[own], 1, step[node, byte[own]])
        step[node, byte[own]] = np.arange(own.start, own.stop) << 8
    return step.ravel(), left


def count_pieces(t: Texts, step: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Pieces of each word, treating A-Z as a-z; many words take each step together."""
    total = np.zeros(len(t.start), dtype=np.int64)
    data = _LOWER[t.data]
    for i in range(0, len(total), _WORDS_AT_ONCE):
        size = t.end[i:i + _WORDS_AT_ONCE] - t.start[i:i + _WORDS_AT_ONCE]
        order = np.argsort(-size, kind="stable")
        start, size = t.start[i:i + _WORDS_AT_ONCE][order], size[order]
        node, pieces = np.zeros(len(order), dtype=np.int32), np.zeros(len(order), dtype=np.int64)
        longer = np.searchsorted(-size, -np.arange(size[0]), side="left")  # words with a byte at each place
        for place, n in enumerate(longer):
            found = step[(node[:n].astype(np.int64) << 8) + data[start[:n] + place]]
            node[:n] = found >> 8
            pieces[:n] += found & 255
        total[i + order] = pieces + left[node]
    return total


def _counter(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, left = link_steps(*shared.value)
        for batch in batches:
            words, pieces = [], []
            for t in texts_of(batch.column("text")):
                words.append(np.bincount(t.text, minlength=len(t)))
                pieces.append(np.bincount(t.text, weights=count_pieces(t, step, left), minlength=len(t)).astype(np.int64))
            counts = [pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for x in (words, pieces)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counts], names=["id", "n_words", "n_pieces"])
    return run


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the words and the greedy longest-match pieces of every whole text.

    Returns one row for each input row: ``id``, ``n_words`` and ``n_pieces``.  Pieces
    never span white space, and only those marked for it end a word.  Empty and missing texts have none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(build_trie(*read_pieces(vocabulary_path)))
    return rows.mapInArrow(_counter(shared), f"id {dict(rows.dtypes)['id']}, n_words long, n_pieces long")
