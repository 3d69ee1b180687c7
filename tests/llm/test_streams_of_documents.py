"""Mixing, sharding and packing: exact totals, order laws and round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from autolake.llm.frames import MembershipFilter, running_total, uniform
from autolake.llm.mixing import mix_sources
from autolake.llm.packing import pack_documents
from autolake.llm.sharding import communication_matrix, hypergeometric, shard_rows

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_running_total_of_uneven_groups(spark):
    rng = random.Random(1)
    rows = [(i, "hot" if i % 3 else f"g{i % 7}", rng.randrange(10)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "i long, g string, v long").withColumn("u", uniform("i"))
    got = running_total(frame, ["g"], "u", ["i"], "v", "before", 2000).collect()
    so_far = Counter()
    for r in sorted(got, key=lambda r: (r.u, r.i)):
        assert r.before == so_far[r.g]
        so_far[r.g] += r.v
    assert len(got) == 2000


def test_membership_filter_has_no_misses(spark):
    keys, rows = spark.range(0, 3000, 3), spark.range(3000)
    marked = MembershipFilter(keys, ["id"]).mark(rows, [F.col("id")], "hit").collect()
    assert all(r.hit for r in marked if r.id % 3 == 0) and sum(r.hit for r in marked) < 1100


def targets(sizes, weights):
    """Share by weight, hold sources at three times their size, and share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in [None] if s in sizes]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    held = {}
    while True:
        rest, free = sum(sizes.values()) - sum(held.values()), sum(w for s, w in weight.items() if s not in held)
        share = {s: rest * w / free for s, w in weight.items() if s not in held}
        above = {s: 3 * sizes[s] for s in share if share[s] > 3 * sizes[s]}
        if not above:
            return share | held
        held |= above


@pytest.mark.parametrize("block", [1024, 50])
def test_mix_meets_its_targets(spark, block):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "B", "é", None, "tiny"] + ["hot"] * 6), rng.choice([0, 1, 30, 400])) for i in range(900)]
    rows = [(i, s, 1 if s == "tiny" else n) for i, s, n in rows] + [(7, "a", 30), (7, "a", 30), (None, "b", 5)]
    docs, slices = mix_sources(spark.createDataFrame(rows, "id long, source string, size long"), [5, 2, 1], block_words=block)
    docs, slices = {r.row_no: r for r in docs.collect()}, slices.collect()
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    expected, taken, used = targets(sizes, [5, 2, 1]), Counter(), Counter()
    for x in slices:
        taken[x.row_no] += x.words
        used[docs[x.row_no].source] += x.words
        assert 0 <= x.start and x.start + x.words <= docs[x.row_no].size and x.words > 0
    assert len(docs) == len(rows)
    for r in docs.values():
        assert r.target == pytest.approx(expected[r.source]) and taken[r.row_no] <= 3 * r.size
    assert all(abs(used[s] - t) <= 1 for s, t in expected.items())
    per_slot = defaultdict(int)
    for x in slices:
        per_slot[x.slot] += x.words
    assert max(per_slot.values()) <= block and len({docs[x.row_no].source for x in slices if x.slot < 30}) > 1


def test_mix_of_nothing(spark):
    for rows in ([], [(1, "a", 0), (2, None, 0)]):
        docs, slices = mix_sources(spark.createDataFrame(rows, "id long, source string, size long"), [1])
        assert docs.count() == len(rows) and slices.count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = random.Random(5)
    for good, bad, draws in [(5, 5, 5), (300, 700, 200), (10 ** 10, 3 * 10 ** 10, 10 ** 6)]:
        sample = [hypergeometric(rng, good, bad, draws) for _ in range(4000)]
        share, total = good / (good + bad), good + bad
        spread = (draws * share * (1 - share) * (total - draws) / (total - 1)) ** 0.5
        assert abs(np.mean(sample) - draws * share) < 5 * spread / 4000 ** 0.5
        assert np.std(sample) == pytest.approx(spread, rel=0.06)
    matrix = communication_matrix([10, 0, 25, 7], [14, 14, 14], 1)
    assert [sum(x) for x in matrix] == [10, 0, 25, 7] and [sum(x) for x in zip(*matrix)] == [14, 14, 14]


def test_shards_are_even_gapless_and_random(spark):
    rows = spark.range(5003).select("id", F.lit("kept").alias("shard"), F.col("id").alias("row"))
    got = shard_rows(rows, ["id"], 24).collect()
    again = {r.id: (r.shard, r.slot) for r in shard_rows(rows.repartition(5), ["id"], 24).collect()}
    assert {r.id: (r.shard, r.slot) for r in got} == again and len(again) == 5003 and all(r.row == r.id for r in got)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append((r.slot, r.id))
    assert {len(s) for s in shards.values()} == {208, 209} and len(shards) == 24
    for s in shards.values():
        assert sorted(x for x, _ in s) == list(range(len(s)))
        assert abs(np.corrcoef([x for x, _ in s], [i for _, i in s])[0, 1]) < 0.3
        assert abs(np.mean([i for _, i in s]) - 2501) < 500
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (3, None), (3, None)], "id long, t string")
    assert sorted(r.shard for r in shard_rows(odd, ["id"], 3).collect()) == [0, 0, 1, 2]
    assert shard_rows(odd.limit(0), ["id"], 3).count() == 0


def test_packing_round_trip(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    extra = [(10 ** 6, "", None, None, 0), (10 ** 6 + 1, "  \n\n x  <|endoftext|> don't 12345 ñ😀 ", None, "new", 0), (10 ** 6 + 2, "word " * 30_000, None, "new", 0)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(docs, VOCABULARY, 512).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.id])
        pieces[r.id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in pieces.items()} == expected
    for number, s in sequences.items():
        at = 0
        for offset in sorted(s):
            assert offset == at
            at += s[offset]
        assert at == 512 or number == max(sequences)
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_every_window_holds_the_mixture(spark):
    rows = [(i, "a b c " * (3 if i % 4 else 9), "big" if i % 4 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {i: s for i, _, s in rows}
    for shares, least in ((None, 0.4), ({"big": 0.2, "small": 0.8}, 0.72)):
        seen, total = Counter(), Counter()
        for r in pack_documents(docs, VOCABULARY, 256, shares=shares).collect():
            total[source[r.id]] += r.length
            if r.sequence_id < 40:
                seen[r.sequence_id // 10, source[r.id]] += r.length
        share = total["small"] / sum(total.values()) if shares is None else 0.8
        for window in range(4):
            assert abs(seen[window, "small"] / 2560 - share) < 0.03


def test_copies_of_a_document_lie_apart(spark):
    docs = spark.createDataFrame([(i // 3, "a b c d e f g", "one") for i in range(3000)], "doc_id long, text string, source string")
    places = defaultdict(list)
    for r in pack_documents(docs, VOCABULARY, 64).where("start = 0").collect():
        places[r.id].append(r.sequence_id * 64 + r.offset)
    gaps = [b - a for p in places.values() for a, b in zip(sorted(p), sorted(p)[1:])]
    assert len(gaps) == 2000 and sum(g < 240 for g in gaps) < 0.1 * len(gaps)  # 240 tokens: 1 % of all


def test_checksum_job(spark, data_dir):
    from autolake.llm.jobs import packed_sequences
    folder = os.path.join(data_dir, "sf0.001")
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in packed_sequences(spark, folder).limit(50).collect():
        ids = (tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1])[r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_special_tokens_in_texts_keep_their_ids(spark, scratch):
    from autolake.llm.jobs import packed_sequences
    from corpus_pipeline import pack
    # Made-up texts with a marker that scraped pages can hold.
    texts = ["before <|endoftext|> after", "<|endoftext|><|endoftext|>  x \n", "a  <|endoftext|>", "<|endoftext", "don't"]
    spark.createDataFrame([(i, t, "web") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [1], "<u4").tobytes() for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.ids) for r in pack(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch).collect()} == expected
    assert {r.doc_id: r.ids_crc32 for r in packed_sequences(spark, scratch).collect()} == {i: zlib.crc32(x) for i, x in expected.items()}
