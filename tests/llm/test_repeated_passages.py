"""Passages of 50 words that documents share are found, against a search of every window of words."""

import os
import re

from pyspark.sql import functions as F

from autolake.llm.jobs import documents_without_repeated_passages
from autolake.llm.line_dedup import remove_repeated_passages, split_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def holders_of_shared_windows(texts, n=50, least_distinct=13):
    """Documents holding ``n`` words in a row that a document before them holds; monotonous runs of few words aside."""
    seen, found = {}, set()
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        for j in range(len(words) - n + 1):
            window = tuple(words[j:j + n])
            if seen.setdefault(hash(window), i) != i and len(set(window)) >= least_distinct:
                found.add(i)
    return found


def test_nine_in_ten_documents_lose_what_they_share(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    after = {r.doc_id: r.text for r in documents_without_repeated_passages(spark, folder).collect()}
    assert after.keys() == before.keys()
    assert len(holders_of_shared_windows(after)) <= 0.1 * len(holders_of_shared_windows(before))


def test_least_passage_is_a_parameter(spark):
    texts = ["one two.\nthree four.\nfive six.\n", "other words.\none two.\nthree four.\nfive six.\n", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("hash", F.lit(1))
    assert all(r.removed_lines == 0 for r in remove_repeated_passages(docs).collect())
    left = {r.doc_id: r.text for r in remove_repeated_passages(docs, least_passage=0).collect()}
    assert left[0] == texts[0] and left[2] is None and left[3] == "" and len(left[1]) < len(texts[1]) and left[1].startswith("other words.\n")


def test_lines_keep_their_ends_and_every_character(spark):
    texts = ["a. b", "a. ", "a.b, c;\n\n d: ", "\n", "...  x", "no end", ". ", "è\U0001f600! \r\n?", "3.5, 4:5", "a.b" * 20_000 + "! z"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", split_lines("text").alias("lines")).collect()
    for r in rows:
        assert r.lines == re.split(r"(?<=\n)|(?<=[.!?,;:]\x20)", r.text)
