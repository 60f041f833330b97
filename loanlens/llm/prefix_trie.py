"""A prefix trie over conversations: which beginnings are shared, by how many, and what sharing saves.

Conversations are first grouped by whole blocks of turns: at the end of each block, a digest stands for
everything up to there. Turns inside a block matter only where conversations that were alike before it
go on differently; a block that all of them share is a plain chain of nodes. One conversation stands for
each distinct block, so this costs as many rows as there are different blocks, not members.

What a node tells of its whole subtree are sums over its members, never walks down the trie: a node belongs
to its smallest member, and a conversation brings along the length and the leaves of the nodes it owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored
from loanlens.operators.ranking import KEYS_PER_RANGE, pack_groups, prefix_totals
from loanlens.session import ensure_checkpoint_dir

BLOCK_TURNS = 4
_IDS_PER_CHUNK = 256
_HASHES = ["h0", "h1", "h2", "h3"]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _mark(*sums: Column) -> Column:
    """Name for a sequence of turns, by the sums of its turns' hashes."""
    return F.md5(F.concat_ws(",", *sums).cast("binary"))


_ROOT = hashlib.md5(b"0,0,0,0").hexdigest()       # the mark of no turns


def _marked_turns(turns: DataFrame, rows_per_range: int) -> DataFrame:
    """Every turn with its ``place``, its length, that of all text before it, and the marks up to and before it."""
    one = F.lit(1).cast("long")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # Only turns with the same number are told apart by their text, so that no other text has to travel.
    unclear = turns.groupBy("conv_id", "turn").count().where("count > 1").select(
        F.col("conv_id").alias("_conv_id"), F.col("turn").alias("_turn"))
    same = (F.col("conv_id") == F.col("_conv_id")) & F.col("turn").eqNullSafe(F.col("_turn"))
    turns = turns.join(unclear, same, "left").select(
        "conv_id", "turn", F.when(F.col("_conv_id").isNotNull(), F.struct("role", "text")).alias("said"),
        F.xxhash64("role", "text").alias("x"), F.xxhash64(one, "text", "role").alias("y"),
        F.char_length("text").cast("long").alias("chars"), one.alias("place"))
    placed = prefix_totals(pack_groups(turns, "conv_id"), ["turn", "said", "x", "y"], "place", rows_per_range)
    a, b = F.xxhash64("place_before", "x", "y"), F.xxhash64("y", "x", "place_before")
    halves = [f(h) for h in (a, b) for f in (lambda h: h.bitwiseAND(0xFFFFFFFF), lambda h: F.shiftrightunsigned(h, 32))]
    hashed = placed.select("conv_id", F.col("place_before").alias("place"), "chars", *(h.alias(n) for n, h in zip(_HASHES, halves)))
    sums = prefix_totals(pack_groups(hashed, "conv_id"), "place", [*_HASHES, "chars"], rows_per_range)
    return sums.select("conv_id", "place", "chars", F.col("chars_before").alias("before"),
                       _mark(*(F.col(f"{h}_before") for h in _HASHES)).alias("parent"),
                       _mark(*(F.col(f"{h}_before") + F.col(h) for h in _HASHES)).alias("mark"))


def _group_members(blocks: DataFrame, member: Column, sums: list[str]) -> DataFrame:
    """The trie's nodes with their least ``member`` and the ``sums`` over all their members."""
    totals = [F.sum(c).alias(c) for c in sums]
    distinct = stored(blocks.groupBy("mark").agg(F.min(member).alias("member"), F.any_value("parent").alias("parent"),
                                                 F.any_value("turns").alias("turns"), *totals), "turn-blocks")
    alone = (distinct.groupBy("parent").agg(F.count(F.lit(1)).alias("n"), F.min("mark").alias("mark"))
             .where("n = 1").select("mark", F.lit(True).alias("alone")))
    turns = distinct.drop("parent").join(alone, "mark", "left").drop("mark").select("member", "alone", *sums, F.inline("turns"))
    keys = ["place", "mark", "parent", "chars", "before"]
    chains = turns.where("alone").select(*keys, "member", *sums)
    branches = turns.where("alone IS NULL").groupBy(*keys).agg(F.min("member").alias("member"), *totals)
    return stored(chains.unionByName(branches), "trie-nodes")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per ``mark`` of its ``conv_id`` values in order, set side by side with commas.

    The ids are joined to chunks first. Chunks pass by in order, so a mark may have any number of them.
    """
    chunks = (ends.groupBy("mark", F.expr(f"conv_id div {_IDS_PER_CHUNK}").alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None

        def finished(done: list[tuple[str, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], pa.string()) for k in (0, 1)], names=["mark", "ends_sha256"])

        for batch in batches:
            done = []
            for mark, ids in zip(batch.column("mark").to_pylist(), batch.column("ids").to_pylist()):
                if mark == current:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((current, running.hexdigest()))
                current, running = mark, hashlib.sha256(ids.encode())
            yield finished(done)
        if running:
            yield finished([(current, running.hexdigest())])

    return (chunks.repartition("mark").sortWithinPartitions("mark", "chunk").select("mark", "ids")
            .mapInArrow(digest, "mark string, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS,
               rows_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by number, null first, and equal
    ones by role and text; repeated rows are turns of their own; null roles and texts are empty. Rows without
    ``conv_id`` are left out. ``conversations`` may list further ids, which have no turns. Without any id
    the trie is empty.

    A node is known by its ``depth`` in turns and the smallest ``conv_id`` that begins with it. ``n_convs`` begin
    with it, ``n_children`` nodes come right after it, and its subtree has ``n_leaves`` nodes without children.
    ``saved_tokens`` is what its subtree saves if each node's last text is kept once instead of once for every
    member, in code points. ``ends_sha256`` is the digest of the ids, in order and comma-joined, that end here.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    ids = ids.union(conversations.select(F.col("conv_id").cast("long"))) if conversations is not None else ids
    turns = stored(_marked_turns(turns.withColumn("conv_id", F.col("conv_id").cast("long")), rows_per_range), "marked-turns")
    blocks = turns.groupBy("conv_id", F.expr(f"place div {block_turns}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "mark", "parent", "chars", "before"))).alias("turns"))
    blocks = stored(blocks.select("conv_id", F.col("turns")[0]["parent"].alias("parent"), F.element_at("turns", -1)["mark"].alias("mark"),
                                  "turns", F.lit(1).cast("long").alias("n_convs")), "turn-blocks")

    nodes = _group_members(blocks, F.struct("conv_id"), ["n_convs"])
    children = stored(nodes.groupBy(F.col("parent").alias("mark")).agg(F.count(F.lit(1)).alias("n_children")), "trie-children")
    owned = (nodes.join(children, "mark", "left").groupBy("member.conv_id")
             .agg(F.sum("chars").alias("own"), F.count(F.when(F.col("n_children").isNull(), 1)).alias("n_leaves")))
    ends = turns.groupBy("conv_id").agg(F.max_by("mark", "place").alias("mark"), F.sum("chars").alias("total"))
    members = stored(ids.where("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left").join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("mark", F.lit(_ROOT)).alias("mark"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "own", "n_leaves"))),
        "trie-members")

    sums = ["n_convs", "total", "own", "n_leaves"]
    least = F.struct("conv_id", F.col("total").alias("total"), F.col("own").alias("own"))
    nodes = _group_members(blocks.join(members.drop("mark"), "conv_id"), least, sums)
    root = (members.agg(F.min(least).alias("member"), F.count(F.lit(1)).alias("n_convs"), F.sum("total").alias("total"),
                        F.sum("own").alias("own"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"))
            .where("n_convs > 0").withColumns({"place": F.lit(-1), "mark": F.lit(_ROOT), "before": F.lit(0)}))
    top = members.agg(F.min("conv_id")).first()[0]
    # First turns look themselves up instead of the root, which would be the parent of them all.
    first = F.col("place") == 0
    parents = nodes.select(F.col("mark").alias("of"), F.col("member.conv_id").alias("parent_conv_id"))
    nodes = (nodes.withColumn("of", F.when(first, F.col("mark")).otherwise(F.col("parent"))).join(parents, "of")
             .withColumn("parent_conv_id", F.when(first, F.lit(top)).otherwise(F.col("parent_conv_id"))))
    nodes = (nodes.unionByName(root, allowMissingColumns=True).join(children, "mark", "left")
             .join(_end_digests(members.select("mark", "conv_id")), "mark", "left"))
    # Every member has all text from here on; kept once are the nodes that other members own, and the least one's.
    every = F.col("total") - F.col("n_convs") * F.col("before")
    once = F.col("own") - F.col("member.own") + F.col("member.total") - F.col("before")
    return nodes.select(
        F.col("member.conv_id").alias("conv_id"), (F.col("place") + 1).cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", (every - once).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
