"""Pack tokenized documents into sequences that hold every source in its target proportion."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autolake.llm.frames import running_total, stored, uniform

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_REMEMBERED = 400_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary file, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", [])}
    alphabet = byte_alphabet()
    return {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def read_special_tokens(path: str) -> dict[str, int]:
    """Text and id of the special tokens of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file).get("added_tokens", [])}


class _WordIds(dict):
    """Ids of a word as bytes; remembers the words seen last."""

    def __init__(self, vocabulary: dict[bytes, int], kind: str):
        super().__init__()
        self.encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary
        self.kind = kind

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        ids = self[word] = np.array(self.encode(word), dtype=self.kind).tobytes()
        return ids


def _tokenizer(vocabulary, special: dict[str, int], kind: str, end_id: int):
    split = regex.compile(SPLIT).findall
    end = np.array([end_id], dtype=kind).tobytes()
    special_ids = {token: np.array([i], dtype=kind).tobytes() for token, i in special.items()}
    longest_first = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
    # Every second part is a special token.
    parts = regex.compile(f"({longest_first})").split if special else lambda text: [text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordIds(vocabulary.value, kind)
        width = len(end)

        def encode(text: str) -> bytes:
            return b"".join(special_ids[part] if i % 2 else b"".join(map(words.__getitem__, split(part))) for i, part in enumerate(parts(text)))

        for batch in batches:
            ids = [encode(x.as_py() or "") + end for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("source"), pa.array([len(x) // width for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "source", "doc_tokens", "ids"])
    return run


def _cutter(length: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for i, (begin, ids) in enumerate(zip(batch.column("begin").to_pylist(), batch.column("ids"))):
                ids = np.frombuffer(ids.as_buffer(), dtype=kind).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(begin + start, length)
                    piece = ids[start:start + length - offset]
                    rows.append((i, start, len(piece), len(ids), sequence, offset, piece.tobytes()))
                    start += len(piece)
            which, *columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(which, pa.int64())), *[pa.array(c, pa.int64()) for c in columns[:-1]], pa.array(columns[-1], pa.binary())],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, vocabulary_path: str, length: int = 2048, end_id: int = 1, shares: dict[str, float] | None = None,
                   id_col: str = "doc_id", text_col: str = "text", seed: int = 5, encode_special_tokens: bool = True) -> DataFrame:
    """Tokenize all documents and cut them into sequences of ``length`` tokens, filled to the last token.

    Each source is a queue of documents in random order.  The queue that lags furthest
    behind its target share serves the next document, so every window of the packed
    stream holds the sources in proportion, to within one document, and what a source
    is owed carries over to the next window.  When that happens follows from how much
    of its queue a source has served, so all windows are filled at once.

    ``shares`` gives sources their target share of tokens; by default, and for sources
    not listed, it is their share of all tokens, which keeps the mixture even to the
    end.  With other shares the sources that last longest fill the end.

    A special token of the vocabulary that stands in a text, such as ``<|endoftext|>``, is
    spelled out like other text, or becomes its own id if ``encode_special_tokens`` is
    false.  The setting of that name in the tokenizers package does the same.

    Returns one row for each piece: ``id``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (position there) and
    ``ids`` (little-endian unsigned 32-bit numbers).  Only the last sequence can be
    shorter.  A missing or empty text is just the end token.  Missing sources form one
    queue, and repeated rows are separate documents, each at a random place of its own.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    special = {} if encode_special_tokens else read_special_tokens(vocabulary_path)
    kind = "<u2" if max(*vocabulary.values(), *special.values(), end_id) < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("."), F.col("source").cast("string")), F.lit("")).alias("source"), F.col(text_col).alias("text"))
    id_kind = dict(rows.dtypes)["id"]
    tokens = rows.mapInArrow(_tokenizer(shared, special, kind, end_id), f"id {id_kind}, source string, doc_tokens long, ids binary")
    tokens = stored(tokens.withColumn("row_no", F.monotonically_increasing_id()), "tokens")

    # Copies of a document are numbered, so that each gets a place of its own.
    copy = F.row_number().over(Window.partitionBy("id", "doc_tokens").orderBy("row_no"))
    lengths = tokens.select("row_no", "source", "id", "doc_tokens", copy.alias("copy"))
    lengths = lengths.select("row_no", "source", "doc_tokens", uniform(F.lit(seed), "id", "doc_tokens", "copy").alias("spread"))
    n_rows = tokens.count()
    totals = lengths.groupBy("source").agg(F.sum("doc_tokens").alias("source_tokens"))
    all_sources = Window.partitionBy()
    target = F.col("source_tokens") / F.sum("source_tokens").over(all_sources)
    for source, share in (shares or {}).items():
        target = F.when(F.col("source") == f".{source}", F.lit(float(share))).otherwise(target)
    totals = totals.withColumn("duration", F.col("source_tokens") / target)
    totals = totals.select("source", (F.col("source_tokens") * F.max("duration").over(all_sources) / F.col("duration")).alias("pace"))
    served = running_total(lengths, ["source"], "spread", ["row_no"], "doc_tokens", "served", n_rows)
    turns = stored(served.join(totals, "source").select("row_no", "source", "doc_tokens", (F.col("served") / F.col("pace")).alias("turn")), "turns")
    placed = running_total(turns, [], "turn", ["source", "row_no"], "doc_tokens", "begin", n_rows)
    return (tokens.select("row_no", "id", "ids").join(placed.select("row_no", "begin"), "row_no")
            .select("id", "ids", "begin").mapInArrow(_cutter(length, kind), f"id {id_kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
