"""The whole pipeline on a few made-up documents, by what each stage drops."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, letters: str, n: int = 150) -> str:
    pick = random.Random(seed)
    stock = ["".join(random.Random(f"{letters}{k}").choice(letters) for _ in range(2 + k % 7)) for k in range(300)]
    return " ".join(pick.choice(stock) for _ in range(n))


def documents(spark, labelled: bool = True):
    rows = [(i, prose(i, "etaoinshrdlu"), "en") for i in range(30)]
    rows += [(100 + i, prose(i, "kvzojabcpmyg"), "xx") for i in range(30)]      # no language that is wanted
    rows += [(200, rows[3][1] + " more", "en"), (201, "too short", "en"), (202, "again " * 200, "en"), (203, None, "en"), (204, "", None), rows[5], rows[5]]
    return spark.createDataFrame([(i, t, lang if labelled else None, "s", 1) for i, t, lang in rows], SCHEMA)


def run(spark, folder: str, table):
    table.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).toPandas()


def test_each_stage_drops_what_it_should(spark, scratch_dir):
    packed = run(spark, scratch_dir, documents(spark))
    assert sorted(packed["doc_id"]) == list(range(30))


def test_unlabelled_and_empty_tables(spark, scratch_dir):
    packed = run(spark, f"{scratch_dir}/plain", documents(spark, labelled=False))
    assert sorted(packed["doc_id"]) == [*range(30), *range(100, 130)]
    assert run(spark, f"{scratch_dir}/none", documents(spark).limit(0)).empty
