"""Quality rules whose cutoffs follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolake.llm.frames import stored
from autolake.llm.words import Texts, texts_of, windows

REPEAT_WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_MARKS = np.array([chr(i) in "!?;:\"'()[]{}=+/\\^~@_`,.-" for i in range(256)])

#: Shares that mark a document as unusual: what they are shares of, and by how much one
#: accidental occurrence adds to the count (a run of eight words that occurs twice: 16 words).
MEASURES = {"symbol_share": ("n_words", 1), "capital_share": ("word_chars", 1), "mark_share": ("n_words", 1),
            "repeat_share": ("n_words", 2 * REPEAT_WINDOW), "dup_line_share": ("n_lines", 1)}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]


def _repeated_words(texts: Texts) -> np.ndarray:
    """For each text, its words inside runs of eight words that the text holds twice or more."""
    run, first = windows(texts.hashes(), texts.text, REPEAT_WINDOW)
    run = run ^ (texts.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(run)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(texts), dtype=np.int64)
    at = np.minimum(np.searchsorted(again, run), len(again) - 1)
    first = first[again[at] == run]
    cover = np.zeros(len(texts.text) + 1, dtype=np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + REPEAT_WINDOW, -1)
    return np.bincount(texts.text[np.cumsum(cover[:-1]) > 0], minlength=len(texts))


def _lines(text: str | None) -> tuple[int, int]:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: dict[str, list] = {name: [] for name in COUNTS}
        for t in texts_of(batch.column("text")):
            first_byte = (t.data & 0xC0) != 0x80
            chars = np.concatenate([[0], np.cumsum(first_byte)])
            in_words = np.bincount(t.text, weights=chars[t.end] - chars[t.start], minlength=len(t))
            lines = [_lines(batch.column("text")[t.first + i].as_py()) for i in range(len(t))]
            for name, values in {
                "n_words": np.bincount(t.text, minlength=len(t)), "word_chars": in_words,
                "n_symbols": t.per_text(_SYMBOLS[t.data]), "n_capitals": t.per_text(_CAPITALS[t.data]),
                "n_marks": t.per_text(_MARKS[t.data]), "n_repeat_words": _repeated_words(t),
                "n_lines": [x[0] for x in lines], "n_dup_lines": [x[1] for x in lines],
            }.items():
                parts[name].append(np.asarray(values).astype(np.int64))
        columns = [np.concatenate(v) if v else np.empty(0, np.int64) for v in parts.values()]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "lang", "source")] + [pa.array(c) for c in columns],
                                         names=["id", "lang", "source", *COUNTS])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each document's words, symbols, capitals, marks and repetitions; one row for each input row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    schema = f"id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(_count, schema)


def _shares() -> dict[str, Column]:
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {"symbol_share": per("n_symbols", "n_words"), "capital_share": per("n_capitals", "word_chars"),
            "mark_share": per("n_marks", "n_words"), "repeat_share": per("n_repeat_words", "n_words"),
            "dup_line_share": per("n_dup_lines", "n_lines")}


def cutoffs(measured: DataFrame, reach: float = 7.0, least_docs: int = 30) -> DataFrame:
    """The largest usual value of every measure, for each language and source.

    Every task summarises its documents in small mergeable quantile sketches; merging
    them gives each group's quartiles without a sort or a shuffle of documents.  The
    cutoff lies ``reach`` interquartile ranges above the median.  The range is taken from the
    lower half, as if values spread evenly, so the cutoff holds until half of a group is
    poor.  Where most documents have the same value, as with symbols in prose, the range is what one
    accidental occurrence adds in a document of the group's median length.  Large distances
    shrink towards what is left up to a share of 1, so every rule can be broken.  Groups of fewer than ``least_docs`` documents take the merged sketches of
    all groups of their language.
    """
    measures = [*MEASURES, *sorted({per for per, _ in MEASURES.values()})]
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n_docs"), *[F.kll_sketch_agg_double(F.col(m).cast("double")).alias(m) for m in measures])
    by_lang = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in measures])
    joined = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))

    def cutoff(name: str) -> Column:
        def quantile(of: str, at: float) -> Column:
            return F.kll_sketch_get_quantile_double(F.when(F.col("n_docs") >= least_docs, F.col(of)).otherwise(F.col(f"all_{of}")), F.lit(at))

        per, occurrence = MEASURES[name]
        median = quantile(name, 0.5)
        spread = F.greatest(2 * (median - quantile(name, 0.25)), occurrence / F.greatest(quantile(per, 0.5), F.lit(1.0)))
        distance = reach * spread
        return (median + F.greatest(1 - median, F.lit(0.0)) * distance / (1 + distance)).alias(f"max_{name}")

    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[cutoff(m) for m in MEASURES])


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every document by fixed base rules and by cutoffs learnt from its language and source.

    Returns one row for each input row: ``id``, the counts, ``base_failed`` (fewer than
    20 words, or over 30 % of them in repeated runs), ``broken`` (names of the measures
    above their cutoff) and ``kept``.  A missing text has no words and fails.  Missing
    languages and sources form groups of their own.
    """
    measured = stored(measure(docs, id_col, text_col), "quality").withColumns(_shares())
    limits = cutoffs(measured)
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(F.col(m) > F.col(f"max_{m}"), F.lit(m)) for m in MEASURES]))
    return judged.select("id", *COUNTS, base.alias("base_failed"), broken.alias("broken"),
                         (~base & (F.size(broken) == 0)).alias("kept"))
