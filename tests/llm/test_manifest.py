"""The manifest's hash trees against trees built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from loanlens.llm.manifest import build_manifest, folded_root, path_digest, row_digest

SCHEMA = "doc_id long, lang string, text string, tree string, place long, root int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    below, siblings = [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(leaves) > 1:
        runs = [range(i, min(i + fanout, len(leaves))) for i in range(0, len(leaves), fanout)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    siblings[leaf] += [leaves[k] for k in run if k != node]
        leaves, below = [sha(*(leaves[k] for k in run)) for run in runs], [[x for k in run for x in below[k]] for run in runs]
    return leaves[0], siblings


@pytest.mark.parametrize("fanout, block_levels, rows_per_range", [(2, 1, 7), (2, 3, 500), (3, 1, 20), (2, 12, 500)])
def test_manifest_equals_plain_trees(spark, fanout, block_levels, rows_per_range):
    sizes = {None: 1, "": 2, "de": 33, "en": 64, "é": 37, "z": 5}       # made-up languages of odd and even sizes
    rows = [(1000 * k + 3 * i, lang, None if i % 9 == 4 else f"é {i}", "x", i, i)
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[5], rows[5], (None, "de", "no id", "x", 0, 0)]
    table = spark.createDataFrame(rows[::-1], SCHEMA)
    digest = row_digest(F.col("doc_id"), F.col("text"))
    got = build_manifest(table, digest, keep=("place",), fanout=fanout, block_levels=block_levels, rows_per_range=rows_per_range)
    got = got.select("doc_id", "lang", "place", "leaf", "subroot", "root", path_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path")))

    def leaf(doc_id, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(r[1], []).append(r)
    trees = [hash_tree([leaf(r[0], r[2]) for r in g], fanout) for g in groups.values()]
    root, above = hash_tree([t[0] for t in trees], fanout)
    expected = [(r[0], r[1], r[4], leaf(r[0], r[2]), subroot, root, sha(*path, *top), root)
                for g, (subroot, paths), top in zip(groups.values(), trees, above) for r, path in zip(g, paths)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_changed_row_misses_the_root_and_empty_tables_have_no_leaves(spark):
    table = spark.createDataFrame([(i, "en", str(i), "", 0, 0) for i in range(9)], SCHEMA)
    manifest = build_manifest(table, row_digest(F.col("text")), block_levels=1)
    forged = folded_root(row_digest(F.when(F.col("doc_id") == 4, "5").otherwise(F.col("doc_id").cast("string"))), F.col("path"))
    assert [r[0] for r in manifest.where(forged != F.col("root")).select("doc_id").collect()] == [4]
    assert build_manifest(table.limit(0), row_digest(F.col("text"))).count() == 0
