"""A manifest that proves for every row, on its own, that it is still as it was recorded.

Rows are the leaves of a hash tree for each group, and the groups' roots are the leaves of one more
tree. Leaves lie in aligned blocks, each small enough for a task to hash alone. Above the blocks there
is no way down again: in every round, blocks at the same place in neighbouring subtrees swap these
subtrees' roots, and all of them work out the parent. So when the root is known, each block already
holds all the siblings on its way there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.scratch import stored
from loanlens.operators.ranking import KEYS_PER_RANGE, pack_groups, prefix_totals
from loanlens.session import ensure_checkpoint_dir

FANOUT = 2
BLOCK_LEVELS = 12                # levels that one task hashes, so 4096 leaves a block
_PATH = "array<struct<left:string,right:string>>"


def sha256(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts set side by side."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: for each value its size in bytes, a colon and the value as text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return sha256(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded_root(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda below, level: sha256(level["left"], below, level["right"]))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "").cast("binary"), 256)


def _hash_levels(digests: list[str], first: bool, fanout: int, levels: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The root of a block and, for each level, what lies left and right of every node in its run.

    A first block with a single node left is a whole tree; any other goes on up to the blocks' level.
    """
    sides = []
    for _ in range(levels):
        if first and len(digests) == 1:
            break
        runs = [digests[i:i + fanout] for i in range(0, len(digests), fanout)]
        sides.append((["".join(run[:k]) for run in runs for k in range(len(run))],
                      ["".join(run[k + 1:]) for run in runs for k in range(len(run))]))
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return digests[0], sides


def _swap_roots(blocks: DataFrame, last: DataFrame, step: int, fanout: int) -> DataFrame:
    """One round: blocks learn the roots of the other subtrees in their run and hash the parent.

    Each subtree holds ``step`` blocks, all of which know its root. A block asks the one at its own
    place in the other subtree, or the last block if the table ends before that place.
    """
    node, end = F.expr(f"block div {step}"), F.expr(f"last div {step}")
    begin = node - node % fanout
    asked = blocks.join(last, "tree").select(
        "*", node.alias("node"), end.alias("end"), F.explode(F.sequence(begin, F.least(begin + fanout - 1, end))).alias("child"))
    asked = asked.withColumn("partner", F.least(F.col("child") * step + F.col("block") % step, "last")).drop("root")
    answers = blocks.select("tree", F.col("block").alias("partner"), "root")
    run = (asked.join(answers, ["tree", "partner"]).groupBy("tree", "block", "node", "end", "path")
           .agg(F.sort_array(F.collect_list(F.struct("child", "root"))).alias("run")))

    def roots(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", lambda x: keep(x["child"])), lambda x: x["root"]), "")

    level = F.struct(roots(lambda c: c < F.col("node")).alias("left"), roots(lambda c: c > F.col("node")).alias("right"))
    done = F.col("end") == 0         # the tree's root is known already
    return run.select("tree", "block", F.when(done, F.col("run")[0]["root"]).otherwise(sha256(roots(lambda c: F.lit(True)))).alias("root"),
                      F.when(done, F.col("path")).otherwise(F.array_append("path", level)).alias("path"))


def _hash_trees(nodes: DataFrame, order: list[str], fanout: int, levels: int, rows_per_range: int
                ) -> tuple[DataFrame, DataFrame]:
    """Place the nodes of each ``tree`` in blocks; return them, and for every block its tree's root and path there."""
    one = F.lit(1).cast("long")
    placed = prefix_totals(pack_groups(nodes, "tree").withColumn("place", one), order, "place", rows_per_range)
    placed = stored(placed.select(*nodes.columns, F.col("place_before").alias("place"),
                                  F.expr(f"place_before div {fanout ** levels}").alias("block")), "tree-leaves")

    def hash_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        root, _ = _hash_levels(rows["digest"].to_pylist(), rows["block"][0].as_py() == 0, fanout, levels)
        return rows.select(["tree", "block"]).slice(0, 1).append_column("root", pa.array([root]))

    blocks = placed.select("tree", "block", "place", "digest").groupBy("tree", "block").applyInArrow(
        hash_block, "tree string, block long, root string")
    blocks = stored(blocks.withColumn("path", F.expr(f"CAST(array() AS {_PATH})")), "tree-blocks")
    last = stored(blocks.groupBy("tree").agg(F.max("block").alias("last")), "tree-sizes")
    most, step = last.agg(F.max("last")).first()[0] or 0, 1
    while most // step:
        blocks = stored(_swap_roots(blocks, last, step, fanout), "tree-blocks")
        step *= fanout
    return placed, blocks


def _with_paths(placed: DataFrame, blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Hash each block once more, now noting every leaf's siblings, and add what the block knows of the way up."""
    own = [f for f in placed.schema if f.name not in ("place", "block")]
    more = [f for f in blocks.schema if f.name not in ("tree", "block", "path")]
    schema = T.StructType([*own, *more, T.StructField("path", T._parse_datatype_string(_PATH))])

    def note_paths(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        _, sides = _hash_levels(rows["digest"].to_pylist(), rows["block"][0].as_py() == 0, fanout, levels)
        above = known["path"][0].as_py()
        lefts, rights, which = [], [], []
        for k, (left, right) in enumerate(sides):
            which.append(len(lefts) + np.arange(len(rows)) // fanout ** k)
            lefts += left
            rights += right
        for level in above:
            which.append(np.full(len(rows), len(lefts)))
            lefts.append(level["left"])
            rights.append(level["right"])
        take = pa.array(np.stack(which, axis=1).ravel() if which else np.zeros(0, np.int64))
        siblings = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(take) for x in (lefts, rights)], ["left", "right"])
        out = rows.select([f.name for f in own])
        for f in more:
            out = out.append_column(f.name, pa.array([known[f.name][0].as_py()] * len(rows), known[f.name].type))
        starts = pa.array(np.arange(len(rows) + 1) * len(which), pa.int32())
        return out.append_column("path", pa.ListArray.from_arrays(starts, siblings))

    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(note_paths, schema)


def build_manifest(rows: DataFrame, digest: Column, group: str = "lang", order: str = "doc_id", keep: tuple[str, ...] = (),
                   fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS, rows_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """For every row its ``leaf`` digest, its group's ``subroot``, the ``root``, and the ``path`` of siblings up to it.

    ``digest`` is the leaf, such as a :func:`row_digest`. Leaves of a ``group`` ascend by ``order``, groups by
    name in UTF-8 bytes, and nulls come first in both. Runs of ``fanout`` nodes have one parent; the last run
    may be shorter. A row is genuine if ``folded_root(leaf, path)`` gives the known root. Rows with equal
    ``order`` go by digest, and repeated ones are leaves of their own. The columns ``order``, ``group`` and
    those in ``keep`` are returned too; an empty table gives an empty manifest.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))      # null before all others
    leaves = rows.select(tree.alias("tree"), F.struct(order, group, *keep).alias("row"), F.col(order).alias("at"), digest.alias("digest"))
    leaves, blocks = _hash_trees(leaves, ["at", "digest", "row"], fanout, block_levels, rows_per_range)
    groups = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    groups = _with_paths(*_hash_trees(groups, ["of"], fanout, block_levels, rows_per_range), fanout, block_levels)
    groups = groups.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("above"))
    blocks = blocks.drop("root").join(groups, "tree").select("tree", "block", "subroot", "root", F.concat("path", "above").alias("path"))
    proved = _with_paths(leaves, blocks, fanout, block_levels)
    return proved.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
