"""Mine phrases whose words occur together more than apart, from a weighted de Bruijn graph of word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autolake.llm.components import connected_components
from autolake.llm.frames import lookup, stored
from autolake.llm.words import Texts, mix, texts_of

LONGEST = 4
WORD_COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
NO_LANGUAGE = "und"
_PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_BETWEEN_WORDS = _PIECE_END | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FOLD = np.uint64(0x9E3779B97F4A7C15)
_WORDS_AT_ONCE = 300_000    # words that one task sums up before it hands them on
_BYTES_AT_ONCE = 1 << 20    # texts split at once: well below that many words
_PART_SIZE = 15             # runs are counted in parts, each for 2^15 bits of the bit set
_REST = 32 - _PART_SIZE     # more bits of the hash to tell runs apart: two that share them only pass the filter sooner


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, list[tuple[int, Texts]]]]:
    """Some million words at a time: language names, each word's hash, language and piece, and the texts with the index of their first word."""
    names: dict[str, int] = {}
    parts: list[tuple] = []
    held = pieces = 0
    for batch in batches:
        langs = np.array([names.setdefault(x, len(names)) for x in batch.column("lang").to_pylist()], dtype=np.int64)
        for t in texts_of(batch.column("text"), _BETWEEN_WORDS, _BYTES_AT_ONCE):
            ends = np.searchsorted(np.flatnonzero(_PIECE_END[t.data]), t.start) + t.text + pieces  # grows with every piece end and text
            parts.append((t.hashes(fold_case=True) | np.uint64(1), langs[t.first + t.text], ends, (held, t)))
            held += len(t.start)
            pieces += len(t.data) + len(t) + 1
            if held >= _WORDS_AT_ONCE:
                yield list(names), *[np.concatenate([p[i] for p in parts]) for i in range(3)], [p[3] for p in parts]
                parts, held = [], 0
    if held:
        yield list(names), *[np.concatenate([p[i] for p in parts]) for i in range(3)], [p[3] for p in parts]


def _runs(names: list[str], word: np.ndarray, lang: np.ndarray, piece: np.ndarray, frequent: bytes, known: int, longest: int = LONGEST) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one to ``longest`` words from each place: a hash within the language, and whether the run can be frequent.

    A run lies in one piece and both shorter runs in it can be frequent; runs of up to
    ``known`` words are also looked up in the bit set of frequent ones.
    """
    bits = np.frombuffer(frequent, dtype=np.uint8)
    key, possible = mix(word ^ mix(_language_keys(names, lang))), np.ones(len(word), dtype=bool)
    runs = []
    for size in range(1, longest + 1):
        if size > 1:
            key = mix(key[:-1] * _FOLD + word[size - 1:])
            possible = possible[:-1] & possible[1:]
        if size == 2:
            possible &= piece[:-1] == piece[1:]
        if size <= known:
            slot = key % np.uint64(8 * len(bits))
            possible = possible & ((bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1)
        runs.append((key, possible))
    return runs


def _language_keys(names: list[str], lang: np.ndarray) -> np.ndarray:
    return np.array([hash_text(n) for n in names], dtype=np.uint64)[lang]


def hash_text(text: str) -> int:
    """A 64-bit hash of a short text that is the same in every task."""
    value = 1469598103934665603
    for byte in text.encode():
        value = (value ^ byte) * 1099511628211 % (1 << 64)
    return value


def _run_counter(frequent, known: int, sizes: tuple[int, ...], least: int):
    """Count the runs of some sizes that can be frequent, with one row for all runs of a part of the bit set.

    A row a run would cost Spark far more than counting does.  ``runs`` holds 32 bits of each hash
    and ``counts`` how often it occurs, up to ``least``; both are arrays of 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_size = (8 * len(frequent.value)).bit_length() - 1
        for names, word, lang, piece, _ in _words(batches):
            runs = _runs(names, word, lang, piece, frequent.value, known, max(sizes))
            key = np.concatenate([runs[i - 1][0][runs[i - 1][1]] for i in sizes])
            slot, rest = key & np.uint64((1 << slot_size) - 1), key >> np.uint64(slot_size) & np.uint64((1 << _REST) - 1)
            found, count = np.unique(slot << np.uint64(_REST) | rest, return_counts=True)
            part = (found >> np.uint64(32)).astype(np.int32)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            offsets = pa.array(np.append(starts, len(found)) * 4, pa.int32()).buffers()[1]
            values = [found.astype(np.uint32), np.minimum(count, least).astype(np.uint32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[starts]), *[pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(v)]) for v in values]], names=["part", "runs", "counts"])
    return run


def _frequent_part(least: int):
    """The bits of one part that belong to runs with ``least`` occurrences over all rows."""
    def run(rows: pa.Table) -> pa.Table:
        runs, counts = [np.frombuffer(b"".join(rows.column(c).to_pylist()), dtype=np.uint32) for c in ("runs", "counts")]
        order = np.argsort(runs)
        runs, counts = runs[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        bits = np.zeros(1 << _PART_SIZE, dtype=bool)
        bits[runs[starts[np.add.reduceat(counts, starts) >= least]] >> np.uint32(_REST)] = True
        return pa.table({"part": rows.column("part").slice(0, 1), "bitmap": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})
    return run


def _spell(texts: list[tuple[int, Texts]], at: np.ndarray) -> list[str]:
    """The words at some ascending indexes, in lower case."""
    out: list[str] = []
    for first, t in texts:
        here = at[(at >= first) & (at < first + len(t.start))] - first
        data = _LOWER[t.data].tobytes()
        out += [data[a:b].decode("utf-8", "replace") for a, b in zip(t.start[here].tolist(), t.end[here].tolist())]
    return out


def _edge_counter(frequent):
    """Count word sequences of four, cut short at the end of a piece and before the first run that is not frequent.

    Words that are not frequent themselves are only counted together.  Each frequent one is also spelled out once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, word, lang, piece, texts in _words(batches):
            columns = []
            for i, (_, possible) in enumerate(_runs(names, word, lang, piece, frequent.value, LONGEST - 1)):
                columns.append(np.zeros(len(word), dtype=np.uint64))
                columns[i][:len(possible)] = np.where(possible, word[i:], np.uint64(0))
            key = mix(lang.astype(np.uint64) + np.uint64(1))
            for c in columns:
                key = mix(key * _FOLD + c)
            _, at, count = np.unique(key, return_index=True, return_counts=True)
            _, spelled = np.unique(columns[0] ^ mix(lang.astype(np.uint64)), return_index=True)
            spelled = np.sort(spelled[columns[0][spelled] != 0])
            lang_names = pa.array(names, pa.string())
            yield pa.RecordBatch.from_arrays(
                [lang_names.take(pa.array(lang[at])), *[pa.array(c[at].view(np.int64)) for c in columns], pa.array(count.astype(np.int64)), pa.nulls(len(at), pa.string())],
                names=["lang", *WORD_COLUMNS, "n", "word"])
            none = pa.array(np.zeros(len(spelled), np.int64))
            yield pa.RecordBatch.from_arrays(
                [lang_names.take(pa.array(lang[spelled])), pa.array(word[spelled].view(np.int64)), none, none, none, none, pa.array(_spell(texts, spelled), pa.string())],
                names=["lang", *WORD_COLUMNS, "n", "word"])
    return run


def _frequent_runs(rows: DataFrame, least: int, bits: int) -> bytes:
    """A bit set of fixed size that holds every run of up to three words with ``least`` occurrences, and few others.

    Words and pairs are counted first; then only those runs of three whose pairs are frequent.
    """
    found = bytes(bits // 8)
    for known, sizes in ((0, (1, 2)), (2, (3,))):
        frequent = rows.sparkSession.sparkContext.broadcast(found)
        counts = rows.mapInArrow(_run_counter(frequent, known, sizes, least), "part int, runs binary, counts binary")
        now = np.frombuffer(found, dtype=np.uint8).copy().reshape(-1, (1 << _PART_SIZE) // 8)
        for part in counts.groupBy("part").applyInArrow(_frequent_part(least), "part int, bitmap binary").collect():
            now[part["part"]] |= np.frombuffer(part["bitmap"], dtype=np.uint8)
        found = now.tobytes()
    return found


def _passages(edges: DataFrame) -> DataFrame:
    """Compact the graph's unary paths: sequences that only continue each other get one number and their count.

    Nodes are runs of three words; a node with one frequent sequence into it and one out
    of it joins the two.
    """
    node = lambda cols: F.xxhash64("lang", *cols)
    ends = edges.select("edge", F.explode(F.array(
        F.struct(node(WORD_COLUMNS[1:]).alias("node"), F.lit(1).alias("enters")), F.struct(node(WORD_COLUMNS[:-1]).alias("node"), F.lit(0).alias("enters")))).alias("end"))
    unary = ends.groupBy("end.node").agg(F.sum("end.enters").alias("ins"), F.count("*").alias("all"), F.min("edge").alias("a"), F.max("edge").alias("b")).where("ins = 1 and all = 2")
    paths = connected_components(unary.select("a", "b"))
    number = edges.select("edge").join(paths, F.col("edge") == F.col("node"), "left").select("edge", F.coalesce("component", "edge").alias("passage"))
    sizes = number.groupBy("passage").agg((F.count("*") + LONGEST - 1).alias("passage_words"))
    return number.join(sizes, "passage")


def mine_phrases(docs: DataFrame, least_count: int = 30, most: int = 2000, redundant_percent: int = 80, text_col: str = "text", lang_col: str = "lang",
                 filter_bits: int = 1 << 26) -> DataFrame:
    """Rank phrases of two to four words by how much more often their parts stand together than apart.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line breaks.  The
    occurrences of all sequences of four words are the weighted edges between overlapping
    runs of three; a shorter phrase occurs as often as all that starts with it, sequences
    cut short by the end of a piece included.  Sequences are also cut before a run of up to three words
    with fewer than ``least_count`` occurrences, since no phrase contains one; runs are
    looked up in a bit set of ``filter_bits`` (a power of two, at least 2^15) bits, and an overfull one only cuts less.

    A phrase of ``a`` occurrences whose parts occur ``l`` and ``r`` times scores
    2,000,000 a / (l + r), rounded down, at its weakest cut.  Phrases that make up a
    longer one in ``redundant_percent`` of their occurrences are left out.

    Returns the first ``most`` of each language by score, count and spelling: ``lang``
    (``und`` if missing), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``.  Phrases of four words that only continue each other are parts of one longer passage, and
    share its number in ``passage`` and its length in ``passage_words``.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_runs(rows, least_count, filter_bits))
    found = rows.mapInArrow(_edge_counter(frequent), "lang string, " + ", ".join(f"{w} long" for w in WORD_COLUMNS) + ", n long, word string")
    # Spelled words are keys of their own: a text among the results would make Spark sort the rows instead of hashing them.
    edges = stored(found.groupBy("lang", *WORD_COLUMNS, "word").agg(F.sum("n").alias("n")), "edges")
    names = edges.where("word is not null").groupBy("lang", F.array("w1").alias("words")).agg(F.min("word").alias("word"))
    edges = edges.where("word is null")

    # What starts with a run of words: the edges out of it and the sequences that end with it.
    flows = []
    for size in range(1, LONGEST + 1):
        run = WORD_COLUMNS[:size]
        counted = edges.where(F.col(run[-1]) != 0).groupBy("lang", *run).agg(F.sum("n").alias("n"))
        flows.append(counted.select("lang", F.array(*run).alias("words"), "n"))
    runs = flows[0].union(flows[1]).union(flows[2]).union(flows[3])
    totals = stored(edges.groupBy("lang").agg(F.sum("n").alias("all_words")), "languages")
    runs = stored(runs.where(F.col("n") >= least_count), "runs")

    size = F.size("words")
    phrases = runs.where(size > 1).select("lang", "words", F.col("n").alias("a"))
    # The longest run inside a longer phrase that is not the phrase itself is one word shorter.
    inner = phrases.where(size > 2).select("lang", "a", F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    inner = inner.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    whole = lambda c: F.col(c).cast("decimal(20,0)")
    alone = phrases.join(inner, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * whole("longer") < redundant_percent * whole("a")))
    cuts = alone.select("lang", F.col("words").alias("phrase_words"), "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = stored(cuts.select("lang", "phrase_words", "a", "k", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.slice("phrase_words", F.lit(1), F.col("k")).alias("words")),
        F.struct(F.lit(1).alias("side"), F.slice("phrase_words", F.col("k") + 1, F.size("phrase_words") - F.col("k")).alias("words")))).alias("part"))
        .select("lang", "phrase_words", "a", "k", "part.side", "part.words"), "parts")
    known = lookup(sides, runs, ["lang", "words"])
    cuts = known.groupBy("lang", "phrase_words", "a", "k").agg(*[F.max(F.when(F.col("side") == i, F.col("n"))).alias(c) for i, c in enumerate("lr")])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    weakest = cuts.groupBy("lang", "phrase_words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Only phrases that can be among the first ones are spelled out; ties at the border stay in.
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc())
    first = weakest.select("lang", "phrase_words", "a", "cut.l", "cut.r", "cut.score").withColumn("place", F.rank().over(best)).where(F.col("place") <= most)
    first = stored(first.drop("place"), "first_phrases")
    each = stored(first.select("lang", "phrase_words", F.posexplode("phrase_words").alias("i", "single")).select("lang", "phrase_words", "i", F.array("single").alias("words")), "words")
    spelled = lookup(each, names, ["lang", "words"]).groupBy("lang", "phrase_words").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("spelled"))
    first = first.join(spelled, ["lang", "phrase_words"]).withColumn("phrase", F.array_join(F.col("spelled.word"), " "))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = first.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)

    full = edges.where((F.col(WORD_COLUMNS[-1]) != 0) & (F.col("n") >= least_count)).withColumn("edge", F.xxhash64("lang", F.array(*WORD_COLUMNS)))
    passages = _passages(stored(full.select("lang", *WORD_COLUMNS, "edge"), "frequent_edges"))
    return (ranked.join(totals, "lang").withColumn("edge", F.xxhash64("lang", "phrase_words")).join(passages, "edge", "left")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), F.col("score").cast("long").alias("score"), "passage", "passage_words"))
