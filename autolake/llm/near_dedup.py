"""Near-duplicate documents: MinHash signatures, banding, verification and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.llm.components import connected_components
from autolake.llm.frames import MembershipFilter, stored
from autolake.llm.words import mix, texts_of, windows

SHINGLE_WORDS = 5
LEAST_PERCENT = 75       # shared shingles of all shingles, in percent, that link two documents
BANDS, ROWS = 32, 4      # a pair at 75 % shares no band once in 200,000 times
#: A pair at 75 % has fewer equal minima than this once in several million times.
LEAST_EQUAL = 70
BLOCK_SHINGLES, BLOCK_SETS = 300_000, 1500  # about what one block holds when documents are compared in blocks
_COMMON = 64

_random = np.random.default_rng(20240229)
_FACTOR = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts of fewer words have one shingle of all of them."""
    for t in texts_of(column):
        words = t.hashes(fold_case=True)
        run, first = windows(words, t.text, SHINGLE_WORDS)
        cut = np.searchsorted(t.text[first], np.arange(len(t) + 1))
        word_cut = t.words_from()
        for i in range(len(t)):
            n = word_cut[i + 1] - word_cut[i]
            if 0 < n < SHINGLE_WORDS:
                own = words[word_cut[i]:word_cut[i + 1]]
                yield windows(own, np.zeros(n, np.int64), int(n))[0] + np.uint64(n)
            else:
                yield np.unique(run[cut[i]:cut[i + 1]])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """For each universal hash function, the least value over all shingles."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(least, (values[i:i + 1024, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    return least


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat).cast(kind))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, one, two, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            size.append(len(shingles))
            one.append(shingles.sum(dtype=np.uint64))
            two.append(mix(shingles).sum(dtype=np.uint64))
            signatures.append(_signature(shingles).view(np.int32))
        numbers = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (size, one, two)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *numbers, _lists(signatures, pa.int32())],
                                         names=["id", "n_shingles", "set_one", "set_two", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, first = [], 0
        held = 0
        for i, shingles in enumerate(shingle_sets(batch.column("text"))):
            rows.append(shingles.view(np.int64))
            held += len(shingles)
            if held > 1 << 20 or i + 1 == batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(rows)), _lists(rows, pa.int64())],
                                                 names=["id", "shingles"])
                first, rows, held = i + 1, [], 0


def _shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents in ``ids``, from their texts; other texts are not shuffled."""
    texts = MembershipFilter(ids, ["id"]).mark(docs, [F.col("id")], "needed").where("needed").select("id", "text")
    return stored(texts.mapInArrow(_sets, f"id {dict(docs.dtypes)['id']}, shingles array<bigint>"), "shingles")


def _verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) that share enough shingles: first by signature, then on the full sets."""
    sign = signed.select("id", "n_shingles", "signature")
    a, b = (sign.select(*[F.col(c).alias(f"{side}_{c}") for c in sign.columns]) for side in "ab")
    equal = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda x: x))
    likely = stored(
        pairs.join(a, F.col("a") == F.col("a_id")).join(b, F.col("b") == F.col("b_id"))
        .where(100 * F.least("a_n_shingles", "b_n_shingles") >= LEAST_PERCENT * F.greatest("a_n_shingles", "b_n_shingles"))
        .where(equal >= LEAST_EQUAL).select("a", "b"), "pairs")
    sets = _shingles_of(docs, likely.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    both = (likely.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return both.where(100 * shared >= LEAST_PERCENT * union).select("a", "b")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of some sets share, as a square matrix."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(x) for x in sets])
    value, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((n, n), dtype=np.float32)
    # Elements of many sets are counted by a matrix product, the others pair by pair.
    common = np.flatnonzero(count > _COMMON)
    number = np.full(len(value), -1)
    number[common] = np.arange(len(common))
    for i in range(0, len(common), 2048):
        here = (number[column] >= i) & (number[column] < i + 2048)
        part = np.zeros((n, min(2048, len(common) - i)), dtype=np.float32)
        part[row[here], number[column[here]] - i] = 1
        shared += part @ part.T
    rare = (number[column] < 0) & (count[column] > 1)
    order = np.argsort(column[rare], kind="stable")
    row, column = row[rare][order], column[rare][order]
    for step in range(1, min(_COMMON, len(row))):
        same = np.flatnonzero(column[step:] == column[:-step])
        if not len(same):
            break
        np.add.at(shared, (row[same], row[same + step]), 1)
        np.add.at(shared, (row[same + step], row[same]), 1)
    return shared


def _links_between(table: pa.Table) -> pa.Table:
    """One verified link for each two components that have any among the sets of two blocks."""
    component = table.column("component").to_numpy()
    sets = [x.values.to_numpy() for x in table.column("shingles")]
    if len(np.unique(component)) < 2:
        return table.select(["id", "component"]).slice(0, 0).rename_columns(["a", "b"])
    size = np.array([len(x) for x in sets], dtype=np.float32)
    shared = shared_counts(sets)
    linked = 100 * shared >= LEAST_PERCENT * (size[:, None] + size[None, :] - shared)
    x, y = np.nonzero(linked & (component[:, None] < component[None, :]))
    _, first = np.unique(np.stack([component[x], component[y]], axis=1), axis=0, return_index=True)
    ids = table.column("id").combine_chunks()
    return pa.table({"a": ids.take(pa.array(x[first])), "b": ids.take(pa.array(y[first]))})


def _links_across(clouds: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different components among the documents around one centre.

    ``clouds`` has ``centre``, ``id``, ``component`` and ``n_shingles``.  A cloud is cut into blocks of
    bounded size, and each two blocks are compared in one task, which reports only
    links that join components.
    """
    open_clouds = (clouds.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                F.sum("n_shingles").alias("total"), F.count("*").alias("members")).where("low < high")
                   .select("centre", F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("members") / BLOCK_SETS)).cast("int").alias("blocks")))
    member = stored(clouds.join(open_clouds, "centre"), "open_clouds")
    sets = _shingles_of(docs, member.select("id").distinct())
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = member.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select("id", "centre", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).join(sets, "id")
    kind = dict(docs.dtypes)["id"]
    return spread.groupBy("centre", "x", "y").applyInArrow(_links_between, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least 75 % of their distinct five-word shingles.

    Texts with the same shingle set form one class, and only one row of a class goes
    on.  Each band of a class's signature puts it into a bucket.  In every bucket the
    members are compared with its smallest member first, which joins most copies of one
    text without listing their pairs.  Members around one centre that are then still in
    different components are compared with each other in blocks, so no link is missed.

    Returns one row for each input row: ``id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (the row with that id).  Documents
    without words are linked with nothing.  Rows without an id are only matched to
    rows with the same shingle set.  Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(docs.dtypes)["id"]
    signed = stored(docs.mapInArrow(_sign, f"id {kind}, n_shingles long, set_one long, set_two long, signature array<int>"), "signatures")

    same_set = ["n_shingles", "set_one", "set_two"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*same_set)
                     .agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "classes")

    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda b: F.xxhash64(b, F.slice("signature", b * ROWS + 1, ROWS)))
    banded = classes.where("id is not null").select("id", F.explode(keys).alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("members")).where("members > 1")
    buckets = banded.join(buckets.select("band", "centre"), "band")
    pairs = stored(buckets.where("id > centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "candidates")
    links = stored(_verified(pairs, classes, docs), "links")
    labels = connected_components(links)

    # Documents that met the same centre but are not all connected yet: compare them with each other.
    around = pairs.select(F.col("a").alias("centre"), F.col("b").alias("id")).join(classes.select("id", "n_shingles"), "id")
    clouds = around.join(labels, F.col("id") == F.col("node"), "left").select(
        "centre", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    labels = connected_components(links.union(stored(_links_across(clouds, docs), "links")))

    grouped = classes.join(labels, F.col("id") == F.col("node"), "left").select(
        *[F.col(c).alias(f"of_{c}") for c in same_set], F.coalesce("component", "id").alias("component"))
    match = [F.col(c) == F.col(f"of_{c}") for c in same_set]
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return signed.drop("signature").join(grouped, match, "left").select(
        "id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
