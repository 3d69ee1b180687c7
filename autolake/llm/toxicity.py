"""Toxic documents and the sentences that make them so, learnt from document labels only."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.llm.frames import uniform
from autolake.llm.words import Texts, texts_of

TABLE_BITS = 20
STEM_BYTES = 4  # inflected and compound insults share their beginning
_PUNCTUATION = np.array([chr(i) in "!?;:\"'()[]{}=+/\\^~@_`,.-*#|<>&%$" for i in range(256)])
_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


@dataclass
class Sentences:
    """Sentences of some texts: the features of their words and where they lie."""

    texts: Texts
    feature: np.ndarray   # two for each word: its spelling and its beginning, without case and outer punctuation
    first: np.ndarray     # index of each sentence's first word
    text: np.ndarray      # index of the text that holds each sentence


def sentences_of(column: pa.Array) -> Iterator[Sentences]:
    """Cut texts into sentences, which end with ``.``, ``!``, ``?`` or a line break."""
    for t in texts_of(column):
        start, end = t.start, t.end
        for _ in range(3):
            end = end - (_PUNCTUATION[t.data[end - 1]] & (end - start > 1))
            start = start + (_PUNCTUATION[t.data[np.minimum(start, len(t.data) - 1)]] & (end - start > 1))
        ends = end, np.minimum(end, start + STEM_BYTES)
        feature = np.stack([replace(t, start=start, end=e).hashes(fold_case=True) >> np.uint64(64 - TABLE_BITS) for e in ends], axis=1).astype(np.int32)
        line = np.concatenate([[0], np.cumsum(t.data == 10)])[t.start]
        new = np.ones(len(t.start), dtype=bool)
        new[1:] = _SENTENCE_END[t.data[t.end[:-1] - 1]] | (line[1:] != line[:-1]) | (t.text[1:] != t.text[:-1])
        first = np.flatnonzero(new)
        yield Sentences(t, feature, first, t.text[first])


@dataclass
class Model:
    """Weight of every word feature, and what a sentence scores without any."""

    weights: np.ndarray
    bias: float

    def score(self, s: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Each sentence's probability, and each document's: that at least one sentence is toxic."""
        n = len(s.texts)
        if not len(s.first):
            return np.empty(0), np.zeros(n)
        logit = np.add.reduceat(self.weights[s.feature].sum(axis=1), s.first, dtype=np.float64) + self.bias
        doubt = np.logaddexp(0, logit)  # -log of the chance that the sentence is harmless
        return -np.expm1(-doubt), -np.expm1(-np.bincount(s.text, weights=doubt, minlength=n))


def fit(feature: np.ndarray, sentence: np.ndarray, document: np.ndarray, label: np.ndarray,
        words: int = 500, least: float = 5.0, rounds: int = 300, rate: float = 0.1, decay: float = 1e-5) -> Model:
    """Train sentence scores so that their noisy-or matches the document labels.

    ``feature`` (two columns) and ``sentence`` describe words, ``document`` sentences (in order) and
    ``label`` documents.  Only features that toxic documents hold more often than chance
    explains (by ``least`` standard deviations, and at most ``words`` of them) take part;
    the others keep weight 0.
    """
    size = 1 << TABLE_BITS
    if not len(document) or label.min() == label.max():
        return Model(np.zeros(size, np.float32), -9.0)
    of_word = document[sentence]
    seen, toxic = np.zeros(size), np.zeros(size)
    for i in range(0, len(label), 500):  # a few documents at a time, to bound the memory
        part = slice(*np.searchsorted(of_word, [i, i + 500]))
        pairs = np.unique(of_word[part, None].astype(np.int64) << TABLE_BITS | feature[part])
        found = pairs & (size - 1)
        seen += np.bincount(found, minlength=size)
        toxic += np.bincount(found, weights=label[pairs >> TABLE_BITS], minlength=size)
    mean = label.mean()
    surprise = (toxic - seen * mean) / np.sqrt(seen * mean * (1 - mean) + 0.1)
    chosen = np.argsort(-surprise, kind="stable")[:words]
    chosen = chosen[surprise[chosen] >= least]
    number = np.full(size, -1, dtype=np.int32)
    number[chosen] = np.arange(len(chosen))
    column = number[feature]
    word = np.nonzero(column >= 0)[0]
    column = column[column >= 0]
    marked, row = np.unique(sentence[word], return_inverse=True)  # sentences with a chosen feature
    of = document[marked]
    plain = np.bincount(document, minlength=len(label)) - np.bincount(of, minlength=len(label))

    weight = np.zeros(len(chosen) + 1)
    weight[-1] = -6.0
    mean_step, mean_square = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, rounds + 1):
        logit = np.bincount(row, weights=weight[column], minlength=len(marked)) + weight[-1]
        doubt = np.bincount(of, weights=np.logaddexp(0, logit), minlength=len(label)) + plain * np.logaddexp(0, weight[-1])
        # Slope of the log loss: a clean document pushes every sentence down, a toxic one
        # pushes up those that already explain it best.
        pull = np.where(label == 1, -np.exp(-doubt) / np.maximum(-np.expm1(-doubt), 1e-9), 1.0)
        slope = pull[of] * np.exp(-np.logaddexp(0, -logit))
        rest = (pull * plain).sum() * np.exp(-np.logaddexp(0, -weight[-1]))
        gradient = np.append(np.bincount(column, weights=slope[row], minlength=len(chosen)), slope.sum() + rest) / len(label)
        gradient[:-1] += decay * weight[:-1]
        mean_step = 0.9 * mean_step + 0.1 * gradient
        mean_square = 0.99 * mean_square + 0.01 * gradient ** 2
        weight -= rate * (mean_step / (1 - 0.9 ** step)) / (np.sqrt(mean_square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(size, np.float32)
    weights[chosen] = weight[:-1]
    return Model(weights, float(weight[-1]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for s in sentences_of(batch.column("text")):
            ends = np.append(s.first, len(s.feature))
            cut = np.searchsorted(s.text, np.arange(len(s.texts) + 1))
            rows = [(s.feature[ends[cut[i]]:ends[cut[i + 1]]].tobytes(), np.diff(ends[cut[i]:cut[i + 1] + 1]).astype(np.int32).tobytes())
                    for i in range(len(s.texts))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array(labels[s.texts.first:s.texts.first + len(s.texts)], pa.int32())], names=["features", "sizes", "label"])


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = 12_000, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit a model on a sample of about ``sample_docs`` labelled documents.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; rows without it are skipped).  The
    sample is chosen by a hash of the id, so reruns agree.  Without usable labels the
    model gives every text the same low score.
    """
    known = labels.where("toxic is not null").select(F.col(id_col).alias("of_id"), F.col("toxic").cast("int").alias("label"))
    share = sample_docs / max(1, known.count())
    sample = F.broadcast(known.where(uniform("of_id") < share))  # about sample_docs rows at any size
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(sample, F.col("id") == F.col("of_id")).select("text", "label", uniform("of_id").alias("order"))
    collected = rows.orderBy("order").drop("order").mapInArrow(_features, "features binary, sizes binary, label int").toArrow()
    size = [np.frombuffer(x, np.int32) for x in collected["sizes"].to_pylist()]
    label = np.array(collected["label"].to_pylist())
    feature = np.frombuffer(b"".join(collected["features"].to_pylist()), np.int32).reshape(-1, 2)
    del collected
    if not size:
        return fit(feature, *[np.empty(0, np.int64)] * 3)
    return fit(feature, np.repeat(np.arange(sum(map(len, size)), dtype=np.int32), np.concatenate(size)),
               np.repeat(np.arange(len(size), dtype=np.int32), [len(x) for x in size]), label)


def _scorer(shared, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in batches:
            scores, found = [], []
            for s in sentences_of(batch.column("text")):
                sentence, document = model.score(s)
                scores.append(document)
                spans: list[list] = [[] for _ in range(len(s.texts))]
                toxic = np.flatnonzero(sentence >= least)
                if len(toxic):
                    chars = np.concatenate([[0], np.cumsum((s.texts.data & 0xC0) != 0x80)])
                    last = np.append(s.first[1:], len(s.feature)) - 1
                    origin = chars[s.texts.bounds[s.text]]
                    start, end = chars[s.texts.start[s.first]] - origin, chars[s.texts.end[last]] - origin
                    for i in toxic:
                        spans[s.text[i]].append({"start": int(start[i]), "end": int(end[i]), "score": float(sentence[i])})
                found += spans
            score = np.concatenate(scores) if scores else np.empty(0)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array(found, kind)], names=["id", "score", "sentences"])
    return run


def score_toxicity(docs: DataFrame, model: Model, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text and locate its toxic sentences.

    Returns one row for each input row: ``id``, ``score`` (0 to 1) and ``sentences``,
    those that score ``least`` or more with their start and end in characters.  Empty
    and missing texts score 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    return rows.mapInArrow(_scorer(shared, least), f"id {dict(rows.dtypes)['id']}, score double, sentences array<struct<start:bigint,end:bigint,score:double>>")
