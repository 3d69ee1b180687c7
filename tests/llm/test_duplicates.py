"""Exact and near duplicates, repeated passages and components against brute force."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from autolake.llm.components import connected_components
from autolake.llm.exact_dedup import exact_duplicates
from autolake.llm.line_dedup import remove_repeated_passages
from autolake.llm.near_dedup import near_duplicates, shared_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id int, length string, removed_lines string"  # clashing extra columns


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_texts(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in rows}


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(sets):
    """Compare all pairs that share a shingle."""
    where, root = defaultdict(list), {i: i for i in sets}
    for i, s in sets.items():
        for x in s:
            where[x].append(i)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, s in sets.items():
        shared = defaultdict(int)
        for x in s:
            for j in where[x]:
                if j < i:
                    shared[j] += 1
        for j, n in shared.items():
            if 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def test_exact_duplicates_match_brute_force(spark, odd_texts):
    docs = spark.createDataFrame(list(odd_texts.items()), "doc_id long, text string")
    groups = defaultdict(list)
    for i, t in odd_texts.items():
        groups[t or ""].append(i)
    got = {r.id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_exact_duplicates_of_odd_rows(spark):
    long = "x" * 300_000
    texts = ["a", "b", "a", None, "", long + "1", long + "2", long + "1", "a ", "é", "ab"]
    got = {r.id: r.keep_id for r in exact_duplicates(frame(spark, texts)).collect()}
    assert got == {0: 2, 1: 1, 2: 2, 3: 4, 4: 4, 5: 7, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}
    assert exact_duplicates(frame(spark, [])).count() == 0
    repeated = spark.createDataFrame([(1, "q"), (1, "q"), (None, "q"), (None, "r")], "doc_id long, text string")
    assert sorted((r.id or 0, r.kept) for r in exact_duplicates(repeated).collect()) == [(0, False), (0, True), (1, True), (1, True)]


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    docs = spark.createDataFrame(list(odd_texts.items()), "doc_id long, text string")
    sets = {i: shingles(t) for i, t in odd_texts.items()}
    expected = components(sets)
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_near_duplicates_of_chains_and_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
    texts = []
    for step in range(25):  # each version changes a word of the one before, so only neighbours are alike
        words[step * 8 % 200] = f"n{step}"
        texts.append(" ".join(words))
    texts += ["One two", "one  TWO\n", "two one", "", None, " \t", "É a", "é a", " ".join(["same"] * 5000)]
    got = {r.id: r.component_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == components({i: shingles(t) for i, t in enumerate(texts)})
    assert near_duplicates(frame(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)] + [(7, 699), (9, 9), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(500, 700)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "\n".join(f"shared line number {i} of the passage" for i in range(12))
    texts = [f"own start {i}\n" * (i + 1) + f"more {i}\n{passage}\nown end {i}\nlast {i}" for i in range(6)]
    texts += ["alone\nwith two lines", "", None, "\n\n\n", "one line", "\n\n\n"]
    rows = {r.doc_id: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[0].text == texts[0]
    for i in range(1, 6):
        left = rows[i].text.split("\n")
        assert rows[i].removed_lines == texts[i].count("\n") + 1 - len(left) >= 6
        assert f"more {i}" in left and f"own end {i}" in left
    assert [rows[i].text for i in range(6, 12)] == texts[6:] and rows[7].removed_lines == 0
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_kept_passages_still_cover_every_line(spark, odd_texts):
    docs = spark.createDataFrame(list(odd_texts.items()), "doc_id long, text string")
    lines = lambda texts: {line for t in texts if t for line in re.split(r"(?<=\n)|(?<=[.!?,;:] )", t)} | {""}
    after = remove_repeated_passages(docs).collect()
    assert len(after) == len(odd_texts)
    assert lines(r.text for r in after) == lines(odd_texts.values())


def test_passages_in_running_text(spark):
    """A passage pasted between other sentences goes; a short line that many texts share stays."""
    rng = random.Random(4)

    def sentences(n):
        return [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(7)) + ". " for _ in range(n)]

    passage, common = "".join(sentences(9)), "All texts of this kind end with this one line.\n"
    texts = ["".join(sentences(3)) + f"own words {i} " + passage + f"more {i} " + "".join(sentences(2)) + common for i in range(8)]
    clean = ["".join(sentences(6)) + common for _ in range(8)]
    again = "".join(sentences(4)) * 6
    rows = {r.doc_id: r.text for r in remove_repeated_passages(frame(spark, texts + clean + [again])).collect()}
    assert [rows[i] for i in range(8, 16)] == clean and rows[0] == texts[0]
    for i in range(1, 8):
        assert len(texts[i]) - len(rows[i]) > len(passage) / 3
        assert rows[i].endswith(common) and f"own words {i} " in rows[i] and f"more {i} " in rows[i]
    assert again[:len(again) // 6] in rows[16] and len(rows[16]) < len(again) / 2


def test_digest_job(spark, data_dir):
    from autolake.llm.jobs import exact_duplicate_groups
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: r.text_sha256 for r in exact_duplicate_groups(spark, folder).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_shared_counts_of_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 300 if i % 2 else 10 ** 9, 200)) for i in range(150)]
    expected = [[len(np.intersect1d(x, y)) for y in sets] for x in sets]
    got = shared_counts(sets)
    np.fill_diagonal(got, [len(x) for x in sets])
    assert got.tolist() == expected


def test_near_duplicates_around_a_missing_original(spark):
    """Versions of one text, each changed elsewhere, that are alike only in part."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(150)]
    texts = []
    for _ in range(400):
        words = list(base)
        for k in rng.sample(range(150), rng.choice([1, 2, 3, 4, 6, 8])):
            words[k] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    got = {r.id: r.component_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == components({i: shingles(t) for i, t in enumerate(texts)})
