"""Byte-level BPE in both directions by tree reduction, so that texts and words of any length are cut and joined again.

A text is a product of its parts: halves are encoded apart and joined by encoding anew
only where they meet.  The same holds at two levels.

* Text to pieces: a piece depends on at most three characters from its start and on one
  after its end, so all but the last two pieces of a left half are final.  From the first
  place where the new split and the right half both start a piece, they agree.
* Piece to tokens: a row of tokens is what merging by rank gives exactly when each two
  neighbours are what merging gives for their own bytes.  So a window around the seam is
  final once both its outer pairs pass that test; otherwise it grows on the failing side.

Decoding needs no care at seams: the bytes of a row of tokens are those of its parts.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.llm.packing import SPLIT, WORDS_REMEMBERED

LEAF_CHARS = 1 << 14   # texts up to this length are split at once
LEAF_PIECE = 64        # pieces up to this length are encoded at once
IDS_AT_ONCE = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one token a line, as base64 and number."""
    with open(path, "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


class Codec:
    """Encodes and decodes with one vocabulary; remembers the pieces and neighbours seen last."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.encode_leaf = tiktoken.Encoding("leaf", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        self._neighbours: dict[tuple[int, int], bool] = {}

    # ------------------------------------------------------------ text to pieces
    def pieces(self, text: str) -> list[str]:
        if len(text) <= LEAF_CHARS:
            return self.split(text)
        half = len(text) // 2
        return self._join_pieces(self.pieces(text[:half]), self.pieces(text[half:]))

    def _join_pieces(self, left: list[str], right: list[str]) -> list[str]:
        final = max(0, len(left) - 2)
        seam, taken = "".join(left[final:]), 4
        while taken < len(right):
            window = self.split(seam + "".join(right[:taken]))
            starts, at = {}, len(seam)
            for i, piece in enumerate(right[:taken]):
                starts[at] = i
                at += len(piece)
            at = 0
            for i, piece in enumerate(window[:-2]):  # the last two may still change with what follows
                if at in starts:
                    return left[:final] + window[:i] + right[starts[at]:]
                at += len(piece)
            taken *= 2
        return left[:final] + self.split(seam + "".join(right))

    # ------------------------------------------------------------ piece to tokens
    def merge(self, data: bytes) -> list[int]:
        """Tokens of a window inside a piece; one that cuts characters is merged here, always the leftmost pair of least rank."""
        try:
            return self.encode_leaf(data.decode())
        except UnicodeDecodeError:
            pass
        parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        rank = self.ranks.get
        pairs = [(r, i, data[i:i + 2]) for i in range(len(data) - 1) if (r := rank(data[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, i, both = heapq.heappop(pairs)
            j = after[i]
            if parts[i] is None or j >= len(data) or parts[i] + parts[j] != both:
                continue  # one of the two was merged before
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[i] < len(data):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(data) and (r := rank(parts[x] + parts[y])) is not None:
                    heapq.heappush(pairs, (r, x, parts[x] + parts[y]))
        return [self.ranks[x] for x in parts if x is not None]

    def _fit(self, a: int, b: int) -> bool:
        """Whether the two tokens stay apart when they stand next to each other."""
        if (a, b) not in self._neighbours:
            if len(self._neighbours) >= WORDS_REMEMBERED:
                self._neighbours.clear()
            self._neighbours[a, b] = self.merge(self.bytes_of[a] + self.bytes_of[b]) == [a, b]
        return self._neighbours[a, b]

    def tokens(self, piece: str) -> list[int]:
        """Tokens of one piece."""
        if len(piece) <= LEAF_PIECE:
            return self.encode_leaf(piece)
        half = len(piece) // 2
        return self.join(self.tokens(piece[:half]), self.tokens(piece[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbouring parts of a piece, from the tokens of each."""
        if not left or not right or self._fit(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            window = self.merge(b"".join(self.bytes_of[i] for i in left[-a:] + right[:b]))
            left_final = a == len(left) or self._fit(left[-a - 1], window[0])
            right_final = b == len(right) or self._fit(window[-1], right[b])
            if left_final and right_final:
                return left[:-a] + window + right[b:]
            a = a if left_final else min(2 * a, len(left))
            b = b if right_final else min(2 * b, len(right))

    # ------------------------------------------------------------ whole texts
    def _ids(self, piece: str) -> bytes:
        ids = self._known.get(piece)
        if ids is None:
            if len(self._known) >= WORDS_REMEMBERED:
                self._known.clear()
            ids = self._known[piece] = np.array(self.tokens(piece), dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self._ids, self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that the ids spell."""
        numbers = np.frombuffer(ids, dtype="<u4")
        return b"".join(b"".join(map(self.bytes_of.__getitem__, numbers[i:i + IDS_AT_ONCE].tolist()))
                        for i in range(0, len(numbers), IDS_AT_ONCE))


def _coder(shared, column: str, into: str, encode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        code = (lambda x: codec.encode(x or "")) if encode else (lambda x: codec.decode(x or b""))
        for batch in batches:
            coded = pa.array([code(x.as_py()) for x in batch.column(column)], pa.binary())
            yield batch.append_column(into, coded)
    return run


def _with_binary(rows: DataFrame, into: str):
    return rows.withColumn(into, F.lit(None).cast("binary")).schema


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text; special tokens in a text are spelled out like other text.

    Returns one row for each input row: ``id``, ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit numbers).  Missing and empty texts have no tokens.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    coded = rows.mapInArrow(_coder(shared, "text", "ids", True), _with_binary(rows, "ids"))
    return coded.select("id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the token ids in ``ids`` spell, to any rows; missing ids spell nothing."""
    rows = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return rows.mapInArrow(_coder(shared, "ids", "decoded", False), _with_binary(rows, "decoded"))
