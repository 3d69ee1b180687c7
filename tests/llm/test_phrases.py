"""Phrases against a plain count of all word sequences."""

import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest

from autolake.llm.phrases import _frequent_part, _run_counter, mine_phrases


def plain_phrases(docs, least, most):
    runs, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    runs[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in runs.items():
        frequent = {p: n for p, n in f.items() if 2 <= len(p) and n >= least}
        inside = defaultdict(int)
        for p, n in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], n)
        rows = []
        for p, a in frequent.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most]):
            out.append((lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, most", [(5, 40), (30, 2000)])
def test_phrases_of_whole_tables(spark, data_dir, least, most):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    expected = plain_phrases([(r.lang, r.text) for r in docs.collect()], least, most)
    got = sorted(tuple(r)[:8] for r in mine_phrases(docs, least, most).collect())
    assert got == expected and len(got) > 50


def test_phrases_of_few_words(spark):
    # Made-up texts over few words: ties, runs of one word, ends of pieces, and an overfull bit set.
    rng = random.Random(2)
    rows = [(rng.choice(["en", None, "é"]), "".join(rng.choice(["a", "B", "b", "çà", "d"]) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "!"]) for _ in range(rng.randrange(60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("en", "a " * 30_000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r)[:8] for r in mine_phrases(docs, 30, 25, filter_bits=1 << 15).collect()) == plain_phrases(rows, 30, 25)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_sequences_of_one_passage_share_its_number(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = spark.createDataFrame([("en", f"x{i} {passage} y{i}") for i in range(40)], "lang string, text string")
    rows = mine_phrases(docs).collect()
    assert len(rows) == 9 and len({r.passage for r in rows}) == 1 and {r.passage_words for r in rows} == {12}


def test_runs_are_counted_with_one_row_a_part():
    """The rows that Spark deals do not grow with the number of different runs."""
    count = _run_counter(SimpleNamespace(value=bytes(1 << 12)), 0, (1, 2), 3)
    text = " ".join(f"w{i}" for i in range(5000)) + ". again. again. again"
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    rows = pa.Table.from_batches(count(iter([batch])))
    assert len(rows) == 1 and len(rows["runs"][0].as_py()) == 4 * (5000 + 4999 + 1)
    found = _frequent_part(3)(rows)["bitmap"][0].as_py()
    assert sum(byte.bit_count() for byte in found) == 1
