"""The trie of conversation beginnings: which turns many conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autolake.llm.frames import WORD, lookup, stored

BLOCK_TURNS = 4096     # turns of one conversation that are summed together
BLOCK_BYTES = 1 << 16  # member lists are hashed in parts of about this size
_BEFORE = (Window.unboundedPreceding, -1)


def number_turns(conversations: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Number each conversation's turns from 0 and replace their texts by a digest and a word count.

    Turns are ordered by ``order_col``, missing first; ties by role, then text.  Missing roles
    and texts are empty.  Rows without a conversation id are left out.  The rows are
    sorted in ranges, so a conversation of any length is spread over tasks.

    Returns ``conv_id``, ``turn_no``, ``content`` (digest of role and text) and ``words``.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.sha2(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"), 256)
    rows = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.col(order_col).alias("at"), role.alias("role"), F.substring(text, 1, 64).alias("begin"),
        content.alias("content"), F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).cast("long").alias("words"))
    order = ["conv_id", F.col("at").asc_nulls_first(), "role", "begin", "content"]
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "content", "words", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row_no")), "turns")
    starts = ranged.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(*_BEFORE)), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("row_no"))
    return ranged.join(starts, ["conv_id", "part"]).select("conv_id", (F.col("start") + within - 1).cast("long").alias("turn_no"), "content", "words")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the key of its conversation's beginning up to it, and up to the turn before.

    A beginning is the set of its turns with their places, so its key is a sum of hashes,
    which blocks of a conversation can add up separately.
    """
    digest = F.sha2(F.concat_ws(":", "turn_no", "content").cast("binary"), 256)
    number = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(38,0)")
    rows = turns.select("conv_id", "turn_no", "words", F.floor(F.col("turn_no") / BLOCK_TURNS).alias("block"), number(1).alias("x"), number(17).alias("y"))
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("x").alias("x"), F.sum("y").alias("y"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(*_BEFORE)
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in "xy"])
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("turn_no") + 1).alias("depth"), "words", "x", "y", *[(F.col(f"{c}_start") + F.sum(c).over(so_far)).alias(f"{c}_sum") for c in "xy"])
    return sums.select("conv_id", "depth", "words", F.concat_ws(":", "x_sum", "y_sum").alias("key"),
                       F.concat_ws(":", F.col("x_sum") - F.col("x"), F.col("y_sum") - F.col("y")).alias("parent_key"))


def _blocks_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of neighbouring rows of one key, a bounded number of bytes at a time."""
    key, first, parts, size = None, None, [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [key], "first": pa.array([first], pa.int64()), "ids": [",".join(parts)]})
    for batch in batches:
        for k, i in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if parts and (k != key or size > BLOCK_BYTES):
                yield block()
                parts, size = [], 0
            if not parts:
                key, first = k, i
            parts.append(str(i))
            size += len(parts[-1]) + 1
    if parts:
        yield block()


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state = None, None
    for batch in batches:
        keys, digests = [], []
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k != key:
                if state:
                    keys.append(key)
                    digests.append(state.hexdigest())
                key, state = k, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "ends_sha256": pa.array(digests, pa.string())})
    if state:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})


def _hash_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of each key's ascending ids, comma-joined: lists are joined in ranges and their parts hashed in order."""
    ranged = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    blocks = ranged.mapInArrow(_blocks_of_ids, "key string, first long, ids string")
    return blocks.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hash_blocks, "key string, ends_sha256 string")


def _priority(node: Column) -> Column:
    """Of neighbours in a chain, the one whose depth is a multiple of the smaller power of two goes first; ties by hash."""
    zeros = F.when(node["depth"] == 0, 63).otherwise(F.length(F.regexp_extract(F.bin(node["depth"]), "0*$", 0)))
    return F.shiftleft(zeros.cast("long"), 50) + F.shiftrightunsigned(F.xxhash64(node), 14)


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node, the node included, by contracting the tree.

    ``tree`` has ``node`` and ``parent`` (structs with a field ``depth``; null for roots) and
    the values (long).  Each round rakes all leaves into their parents and takes every
    second node or so out of each chain of only children, so the rounds grow with
    the logarithm of the number of nodes however deep the tree is.  Then the nodes taken out
    get their totals from the child below them, latest first.  All joins are on
    unique keys, so a node with very many children costs no more than they do.
    """
    total = [F.col(f"{v}_sum") for v in values]
    # <v>_sum: what a node holds so far; <v>_way: what chain nodes taken out above it pass on to its parent.
    rest = tree.select("node", "parent", _priority(F.col("node")).alias("rank"), _priority(F.col("parent")).alias("parent_rank"),
                       *[F.col(v).alias(f"{v}_sum") for v in values], *[F.lit(0).cast("long").alias(f"{v}_way") for v in values])
    counts = tree.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("children"))
    rest = stored(rest.join(counts, F.col("node") == F.col("of"), "left").drop("of").withColumn("children", F.coalesce("children", F.lit(0))), "tree")
    done, taken = [], []
    while not rest.isEmpty():
        leaf = F.col("children") == 0
        done.append(rest.where(leaf).select("node", *total))
        up = rest.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(
            F.count_if(leaf).alias("leaves"), F.min(F.when(~leaf, F.col("rank"))).alias("child_rank"), F.min(F.when(~leaf, F.col("node"))).alias("child"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(f"{v}_sum") + F.col(f"{v}_way"))), F.lit(0)).alias(f"{v}_leaves") for v in values])
        raked = rest.where(~leaf).join(up, F.col("node") == F.col("of"), "left").withColumns(
            {"children": F.col("children") - F.col("leaves"), **{f"{v}_sum": F.col(f"{v}_sum") + F.col(f"{v}_leaves") for v in values}})
        out = (F.col("children") == 1) & F.col("parent").isNotNull() & (F.col("rank") < F.col("parent_rank")) & (F.col("rank") < F.col("child_rank"))
        raked = stored(raked.withColumn("out", out).select(*rest.columns, "child", "out"), "raked")
        above = raked.where("out").select(F.col("child").alias("below"), F.col("parent").alias("new_parent"), F.col("parent_rank").alias("new_rank"), F.col("node").alias("gone"),
                                          *[F.col(f"{v}_sum").alias(f"{v}_gone") for v in values], *[F.col(f"{v}_way").alias(f"{v}_on") for v in values])
        joined = raked.where("not out").join(above, F.col("node") == F.col("below"), "left")
        moved = F.col("gone").isNotNull()
        way = {v: F.when(moved, F.col(f"{v}_way") + F.col(f"{v}_gone") + F.col(f"{v}_on")).otherwise(F.col(f"{v}_way")) for v in values}
        joined = stored(joined.select(
            "node", F.when(moved, F.col("new_parent")).otherwise(F.col("parent")).alias("parent"), "rank",
            F.when(moved, F.col("new_rank")).otherwise(F.col("parent_rank")).alias("parent_rank"), *total, *[way[v].alias(f"{v}_way") for v in values], "children",
            "gone", *[(F.col(f"{v}_way") + F.col(f"{v}_gone")).alias(f"{v}_add") for v in values]), "tree")
        taken.append(joined.where("gone is not null").select("gone", "node", *[f"{v}_add" for v in values]))
        rest = joined.select(*rest.columns)
    totals = done[0] if done else rest.select("node", *total)
    for frame in done[1:]:
        totals = totals.union(frame)
    for frame in reversed(taken):
        if not frame.isEmpty():
            again = stored(frame.join(totals, "node").select(F.col("gone").alias("node"), *[(F.col(f"{v}_sum") + F.col(f"{v}_add")).alias(f"{v}_sum") for v in values]), "totals")
            totals = totals.union(again)
    return totals.select("node", *[F.col(f"{v}_sum").alias(v) for v in values])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Build the trie of all conversation beginnings and total every subtree.

    ``turns`` is what :func:`number_turns` returns, or rows like it with ``turn_no`` from 0
    without gaps; ``conversations`` (``conv_id``) adds conversations without turns.  Conversations that begin with
    the same turns share the nodes of these turns; the root stands for no turn at all.

    Returns one row for each node: ``conv_id`` (smallest conversation that begins with
    it), ``depth`` (its turns), ``parent_conv_id``, ``n_convs`` (conversations that begin
    with it), ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_tokens`` (words that need not be stored again, over its subtree) and
    ``ends_sha256`` (hash of the ids of the conversations that end there, ascending,
    comma-joined).  Without conversations there is no node.
    """
    rows = stored(_prefixes(turns), "prefixes")
    everyone = rows.where("depth = 1").select("conv_id")
    everyone = everyone if conversations is None else everyone.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    roots = everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), F.lit("0:0").alias("key"), F.lit(None).cast("string").alias("parent_key"))
    rows = rows.union(roots)

    nodes = stored(rows.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.min("parent_key").alias("parent_key")), "nodes")
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below_root = lookup(nodes.where("depth > 0"), parents, ["parent_key"])
    columns = ["key", "conv_id", "depth", "n_convs", "words", "parent_conv_id"]
    nodes = stored(below_root.select(*columns).union(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)), "nodes")

    node = F.struct("conv_id", "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    tree = nodes.select("key", node.alias("node"), parent.alias("parent"), "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = stored(tree.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "trie")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])

    last = rows.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(_hash_members(last.select("key", "conv_id")), "key", "left")
            .select("node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", none).alias("ends_sha256")))
