"""Remove passages of several lines that occur more than once in a collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autolake.llm.frames import MembershipFilter, stored

#: Where a line ends: at a line break, and after a punctuation mark, since passages are also pasted into running text.
LINE_END = r"\n|[.!?,;:]\x20"
#: One line with its end; a text that closes with a line end has an empty line after it.
LINE = rf"(?:[^\n.!?,;:]++|[.!?,;:](?!\x20))++(?:{LINE_END})?|{LINE_END}|(?<={LINE_END})\z"
LEAST_PASSAGE = 150   # bytes
CUT_MOST = 8          # a cut comes before all but one in so many lines


def split_lines(text: Column | str) -> Column:
    """The lines of a text, each with its end, so that joined they give the text again.

    Taking lines whole lets the search pass over plain characters at once; a split would test every place for a line end.
    """
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def _cuts(hashes: Column) -> Column:
    """Cut before most lines, and at both ends, chosen by a rolling hash over the hashes of two lines.

    A cut depends only on the two lines after it, so a passage is cut at the same places
    wherever it stands.  Chunks span two gaps between cuts: each has at least two lines
    and overlaps the next one.
    """
    def rolling(h: Column, i: Column) -> Column:
        return h.bitwiseXOR(F.shiftleft(F.coalesce(F.get(hashes, i + 1), F.lit(0)), 1))

    cuts = F.filter(F.transform(hashes, lambda h, i: F.when((i == 0) | (F.pmod(rolling(h, i), F.lit(CUT_MOST)) != 0), i)), lambda i: i.isNotNull())
    return F.concat(cuts, F.array(F.size(hashes)))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_passage: int = LEAST_PASSAGE) -> DataFrame:
    """Remove every chunk of two or more lines that an earlier place already holds.

    Lines end at line breaks and after punctuation marks.  Chunks are counted by hash
    first.  Only chunks whose hash occurs again are compared by their bytes; of equal
    ones the first stays, by id and then by place, so every removed line is still there
    at an earlier place.  Neighbouring chunks that come to fewer than ``least_passage`` bytes
    stay, since many texts share single lines; 0 removes every repeated chunk.

    Returns all input columns with the remaining text, and ``removed_lines``, which
    replaces a column of that name.  Missing texts stay missing.  Rows that repeat an id
    with the same text are one document and keep the same lines.
    """
    text = F.col(text_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    lines = split_lines("text")
    cut = rows.where(F.octet_length("text") >= least_passage).select("id", "text_hash", lines.alias("lines"))
    cut = cut.withColumn("hashes", F.transform("lines", lambda x: F.xxhash64(x))).withColumn("cuts", _cuts(F.col("hashes")))
    ends = F.slice("cuts", F.lit(3), F.size("cuts"))
    chunks = F.filter(F.zip_with("cuts", ends, lambda a, b: F.struct(a.alias("first"), b.alias("end"))), lambda c: c["end"].isNotNull())

    def part(of: str, c: Column) -> Column:
        return F.slice(of, c["first"] + 1, c["end"] - c["first"])

    repeated = cut.select(F.explode(F.transform(chunks, lambda c: F.xxhash64(part("hashes", c)))).alias("hash")).groupBy("hash").count().where("count > 1")
    passages = F.transform(chunks, lambda c: F.struct(
        c["first"].alias("first"), c["end"].alias("end"), F.xxhash64(part("hashes", c)).alias("hash"), F.array_join(part("lines", c), "").alias("passage")))
    cut = cut.select("id", "text_hash", F.inline(passages))
    likely = MembershipFilter(repeated, ["hash"]).mark(cut, [F.col("hash")], "again").where("again").drop("again", "hash")
    likely = stored(likely, "passages")
    place = F.struct("id", "text_hash", "first", "end")
    origin = likely.groupBy(F.col("passage").alias("same")).agg(F.min(place).alias("origin"), F.count("*").alias("places")).where("places > 1")
    # A chunk that overlaps the one that stays, as in a text that repeats itself, stays with it.
    origin_too = (F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("text_hash") == F.col("origin.text_hash"))
                  & (F.col("first") < F.col("origin.end")))
    later = likely.join(origin, F.col("passage") == F.col("same")).where(~origin_too)
    # Chunks that overlap or touch make up one passage.
    in_text = Window.partitionBy("id", "text_hash").orderBy("first", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    later = later.select("id", "text_hash", "first", "end", F.when(F.col("first") <= reached, 0).otherwise(1).alias("new"))
    runs = later.withColumn("run", F.sum("new").over(in_text)).groupBy("id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    later = stored(runs.groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash"))
                   .agg(F.collect_list(F.struct("first", "end")).alias("removed")), "removed_passages")

    marked = MembershipFilter(later, ["of_id", "of_hash"]).mark(rows, [F.col("id"), F.col("text_hash")], "changed")
    changed = marked.where("changed").join(later, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
    changed = changed.select("row", "text", "removed", lines.alias("lines"))
    long = F.filter("removed", lambda c: F.octet_length(F.array_join(F.slice("lines", c["first"] + 1, c["end"] - c["first"]), "")) >= least_passage)
    changed = changed.withColumn("gone", F.flatten(F.transform(long, lambda c: F.sequence(c["first"], c["end"] - 1))))
    changed = changed.withColumn("left", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"))
    remaining = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "")
    changed = changed.select("row", F.when(F.col("removed").isNotNull(), remaining).otherwise(F.col("text")).alias("left_text"),
                             F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("n_gone"))
    whole = marked.where("not changed").select("row", F.col("text").alias("left_text"), F.lit(0).alias("n_gone"))
    both = changed.union(whole)
    columns = [F.col("left_text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return both.select(*columns, F.col("n_gone").cast("long").alias("removed_lines"))
