"""Uniform shuffle into shards of exact size through a hypergeometric communication matrix."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolake.llm.frames import running_total, stored, uniform

ROWS_PER_PART = 200_000
LEAST_PARTS = 256


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls, taken without return, are good; exact for any population.

    Ratio-of-uniforms rejection below the distribution's peak, which needs about two
    tries however large the numbers are.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad

    def log_weight(k: int) -> float:
        return -sum(math.lgamma(x + 1) for x in (k, good - k, draws - k, bad - draws + k))

    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    top = log_weight(mode)
    centre = draws * good / total + 0.5
    spread = draws * good * bad * (total - draws) / (total * total * max(1, total - 1))
    width = 2 * math.sqrt(2 / math.e) * math.sqrt(spread + 0.5) + 3 - 2 * math.sqrt(3 / math.e)
    while True:
        u = 1 - rng.random()
        k = math.floor(centre + width * (rng.random() - 0.5) / u)
        if low <= k <= high and 2 * math.log(u) <= log_weight(k) - top:
            return k


def communication_matrix(part_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Draw how many rows each part sends to each shard, as a uniform permutation of all rows would."""
    rng, room, matrix = random.Random(seed), list(shard_rows), []
    for rows in part_rows:
        free, line = sum(room), []
        for shard, space in enumerate(room):
            taken = hypergeometric(rng, space, free - space, rows)
            free, rows = free - space, rows - taken
            room[shard] -= taken
            line.append(taken)
        matrix.append(line)
    return matrix


def shard_rows(rows: DataFrame, key: list[str], n_shards: int, seed: int = 11) -> DataFrame:
    """Deal all rows to ``n_shards`` shards in uniformly random order, with sizes at most one apart.

    Rows are first spread over parts by a hash of ``key`` and permuted inside each
    part.  The communication matrix fixes how many rows each part sends to each shard,
    so shard sizes are exact without any shard being counted afterwards.  Rows are
    permuted again inside their shard.

    Returns the input columns with ``shard`` (from 0) and ``slot`` (position in the
    shard, from 0 without gaps), which replace input columns of those names.  Missing
    keys and repeated rows are dealt like any others.  The same rows give the same shards.
    """
    spark = rows.sparkSession
    rows = rows.select(F.struct("*").alias("row"), *[F.col(k).alias(f"key_{i}") for i, k in enumerate(key)])
    keys = [c for c in rows.columns if c != "row"]
    rows = stored(rows.withColumn("row_no", F.monotonically_increasing_id()), "shard_rows")
    n_rows = rows.count()
    n_parts = max(LEAST_PARTS, n_rows // ROWS_PER_PART)
    own = [*keys, F.when(F.col(keys[0]).isNull(), F.col("row_no"))]
    rows = rows.select("row", "row_no", F.pmod(F.xxhash64(F.lit(seed), *own), F.lit(n_parts)).cast("int").alias("part"),
                       uniform(F.lit(seed + 1), *own).alias("spread"), F.lit(1).alias("one"))

    counted = {r["part"]: r["count"] for r in rows.groupBy("part").count().toLocalIterator()}
    part_rows = [counted.get(p, 0) for p in range(n_parts)]
    sizes = [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]
    matrix = json.dumps(communication_matrix(part_rows, sizes, seed))
    lines = spark.range(1).select(F.posexplode(F.from_json(F.lit(matrix), "array<array<bigint>>")).alias("part", "sent"))

    order = running_total(rows, ["part"], "spread", ["row_no"], "one", "rank", max(1, n_rows // n_parts))
    total = F.aggregate("sent", F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).alias("shard")),
                        lambda x, n: F.struct((x["end"] + n).alias("end"),
                                              (x["shard"] + (x["end"] + n <= F.col("rank")).cast("int")).alias("shard")))
    dealt = stored(order.join(lines, "part").select("row", "row_no", "one", total["shard"].alias("shard"),
                                                    uniform(F.lit(seed + 2), "spread").alias("spread")), "dealt_rows")
    slots = running_total(dealt, ["shard"], "spread", ["row_no"], "one", "slot", n_rows)
    kept = [F.col("row")[c].alias(c) for c in dict.fromkeys(slots.schema["row"].dataType.names) if c not in ("shard", "slot")]
    return slots.select(*kept, "shard", "slot")
