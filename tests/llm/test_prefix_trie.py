"""The trie of conversation beginnings and its subtree totals against plain Python versions."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from autolake.llm.frames import lookup
from autolake.llm.prefix_trie import number_turns, prefix_trie, subtree_totals


def plain_trie(conversations: dict) -> set:
    nodes, kids, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    for p in nodes:
        if p:
            kids[p[:-1]].append(p)
    out = set()
    for p in sorted(nodes, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        leaves[p] = sum(leaves[k] for k in kids[p]) or 1
        saved[p] = sum(saved[k] for k in kids[p]) + (len(nodes[p]) - 1) * words
        ends = ",".join(str(c) for c in sorted(nodes[p]) if len(conversations[c]) == len(p))
        out.add((min(nodes[p]), len(p), min(nodes[p[:-1]]) if p else None, len(nodes[p]), len(kids[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_of_odd_conversations(spark):
    # Made-up chat turns: repeated rows, missing values, ties, a long conversation and one that many share.
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["yes", "no thanks", " "])) for c in range(60) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", f"same {t}") for c in range(100, 400) for t in range(2)] + [(500, t, "user", f"turn {t}") for t in range(5000)]
    rows += [(600, None, None, None), (600, None, "user", None), (601, 3, "user", "a"), (601, 3, "user", "a"), (601, 1, "user", "b:c"), (-7, 1, "user:b", "c"), (None, 1, "user", "lost")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("words", F.lit("extra"))
    conversations = defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            conversations[c].append((t is not None, t or 0, role or "", text or ""))
    conversations = {c: [x[2:] for x in sorted(v)] for c, v in conversations.items()} | {700: []}
    got = prefix_trie(number_turns(frame), spark.createDataFrame([(700,), (None,), (0,)], "conv_id long")).collect()
    expected = plain_trie(conversations)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_trie_of_nothing(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(number_turns(empty)).count() == 0


def test_subtree_totals_of_random_trees(spark):
    rng, rows = random.Random(4), []
    depth, parent = {0: 0}, {0: None}
    for i in range(1, 1500):  # long chains, bushes and wide nodes
        parent[i] = i - 1 if i % 300 else rng.randrange(i) if rng.random() < 0.5 else 0
        if i > 900:
            parent[i] = rng.choice([0, 5, rng.randrange(i)])
        depth[i] = depth[parent[i]] + 1
    total = {i: i for i in parent}
    for i in sorted(parent, key=depth.get, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    rows = [((i, depth[i]), None if p is None else (p, depth[p]), i) for i, p in parent.items()]
    tree = spark.createDataFrame(rows, "node struct<id:long,depth:long>, parent struct<id:long,depth:long>, v long")
    assert {r.node.id: r.v for r in subtree_totals(tree, ["v"]).collect()} == total


def test_lookup_of_uneven_keys(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
    table = spark.range(0, 3000, 7).select(F.col("id").alias("k"), (-F.col("id")).alias("v"))
    got = {r.id: (r.k, r.v) for r in lookup(rows, table, ["k"]).collect()}
    assert len(got) == 3000 and all(v == (-k if k % 7 == 0 else None) for k, v in got.values())
