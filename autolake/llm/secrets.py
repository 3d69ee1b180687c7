"""Find secrets in texts, and weak candidates that only count when complementary parts lie close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolake.llm.frames import stored

#: Kinds of spans that stand on their own: pattern, group whose length counts, least length.
BASE = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Kinds that are too common to report alone, with the part of a credential that they may be.
WEAK = {
    "account": (r"""(?i:access_?key_?id|client_?id|user_?name|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", "identifier"),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", "secret"),
    "endpoint": (r"""(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|amqp|mongodb|s3)://[^\x20\x09-\x0D"'<>]+""", "endpoint"),
}
BASE_PARTS = {"assign": "secret", "access": "identifier", "hex": "secret"}
SCOPE = 200  # characters between two parts of one credential
KINDS = [*BASE, *WEAK]

_SPAN = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Start and end (exclusive, in characters) of the non-overlapping matches from left to right.

    The pieces between the matches and the matches themselves make up the text, so
    their lengths give every position.
    """
    none = F.array().cast(_SPAN)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    lengths = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                           F.transform(hits, F.length).alias("hit"), F.transform(counted, F.length).alias("size"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["hit"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["size"] >= least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def _linked(found: DataFrame) -> DataFrame:
    """The weak spans of each text that have complementary parts within their scope.

    Parts are put into all bins of one scope's length that they touch, however long they
    are, so each meets only its neighbours: spans of a kind never overlap, which bounds how
    many lie within a scope.
    """
    parts = F.array(*[F.lit({**BASE_PARTS, **{k: v[1] for k, v in WEAK.items()}}[k]) for k in KINDS])
    every = found.select("id", "text_hash", F.explode(F.concat("base", "weak")).alias("span")).distinct()
    every = every.select("id", "text_hash", "span", parts[F.col("span.rank")].alias("part"))
    bins = lambda start, end: F.explode(F.sequence(F.floor(start / SCOPE), F.floor(end / SCOPE)))
    weak = every.where(F.col("span.rank") >= len(BASE)).withColumn("bin", bins(F.col("span.start"), F.col("span.end")))
    near = every.select(
        F.col("id").alias("other_id"), F.col("text_hash").alias("other_hash"), F.col("span").alias("other"), F.col("part").alias("other_part"),
        bins(F.col("span.start") - SCOPE, F.col("span.end") + SCOPE).alias("other_bin"))
    close = ((F.col("other.start") <= F.col("span.end") + SCOPE) & (F.col("other.end") >= F.col("span.start") - SCOPE))
    overlap = (F.col("other.rank") < len(BASE)) & (F.col("other.start") < F.col("span.end")) & (F.col("other.end") > F.col("span.start"))
    has = lambda part: F.max((F.col("other_part") == part) & (F.col("other") != F.col("span"))).alias(f"has_{part}")
    scoped = (weak.join(near, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash")) & (F.col("bin") == F.col("other_bin")))
              .where(close).groupBy("id", "text_hash", "span", "part")
              .agg(has("identifier"), has("secret"), has("endpoint"), F.max(overlap).alias("known")))
    complete = F.expr("""CASE part WHEN 'identifier' THEN has_secret
                                   WHEN 'secret' THEN has_identifier OR has_endpoint
                                   ELSE has_identifier AND has_secret END""")
    return scoped.where(complete & ~F.col("known")).groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(F.collect_list("span").alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the secrets of every text.

    Passwords and keys that are assigned, access keys and long hexadecimal numbers
    count by themselves.  Account names, opaque tokens and endpoints are reported only
    next to the parts that complete a credential: a name near a secret, a token near a
    name or an endpoint, an endpoint near both.

    Returns one row for each input row: ``id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base`` (the spans of those three kinds) and ``spans`` (all), both as text such as
    ``assign:12:40,hex:90:122`` with positions in characters.  A missing text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    base = F.concat(*[_spans(F.col("text"), kind, *rule) for kind, rule in BASE.items()])
    weak = F.concat(*[_spans(F.col("text"), kind, rule[0]) for kind, rule in WEAK.items()])
    found = stored(rows.select("id", F.xxhash64("text").alias("text_hash"), base.alias("base"), weak.alias("weak")), "spans")
    linked = _linked(found.where((F.size("weak") > 0) & (F.size("weak") + F.size("base") > 1)))
    both = found.join(linked, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
    number = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    spans = F.concat("base", F.coalesce("linked", F.array().cast(_SPAN)))
    return both.select("id", *[number(k) for k in BASE], _listed(F.col("base")).alias("base"), _listed(spans).alias("spans"))
