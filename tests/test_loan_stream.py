"""Loan states from arriving files against versions ordered with plain Python, with restarts and late files."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from loanlens.operators.dedup import latest_snapshot
from loanlens.sources.tables import TableStore
from loanlens.streaming import loans as L
from tests.conftest import sf_dir

MONTHS = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), 1)}


def plain_changes(rows) -> list[tuple]:
    versions = defaultdict(set)
    for r in rows:
        if r.loan_amnt is not None and r.id is not None:
            month = r.last_pymnt_d and (int(r.last_pymnt_d[4:]), MONTHS[r.last_pymnt_d[:3]])
            versions[r.id].add((month or (0, 0), r.loan_status in ("Fully Paid", "Charged Off"), r.loan_status or ""))
    changes = []
    for loan, found in versions.items():
        found = sorted(found)
        changes += [(loan, f"{m[0]}-{m[1]:02}-01" if m[0] else None, old, new)
                    for (_, _, old), (m, _, new) in zip(found, found[1:]) if old != new]
    return sorted(changes, key=repr)


def test_changes_survive_restarts_and_late_files(spark, scratch_dir):
    given = spark.read.parquet(os.path.join(sf_dir(), "accepted_loans.parquet"))
    wanted = ["id", "loan_amnt", "loan_status", "last_pymnt_d", "term"]
    # Made up: two loans that go through several statuses, one in files that arrive in the wrong order.
    more = spark.createDataFrame([
        ("x1", 5.0, "Current", "Mar-2015", "a"), ("x1", 5.0, "Late (16-30 days)", "Mar-2015", "a"), ("x1", 5.0, "Charged Off", "Mar-2015", "a"),
        ("x1", 5.0, "Current", "Jan-2015", "a"), ("x2", 5.0, None, None, "b"), ("x2", 5.0, "Fully Paid", "Feb-2015", "b"),
        ("x2", None, "Current", "Dec-2015", "b"), (None, 5.0, "Current", "Dec-2015", "b")], given.select(wanted).schema)
    rows = given.select(wanted).unionByName(more).withColumn("part", F.pmod(F.xxhash64("loan_status", "last_pymnt_d"), F.lit(3))).cache()
    source, store = f"{scratch_dir}/in", TableStore(spark, f"{scratch_dir}/tables")
    for part in range(3):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        path = L.follow_loans(spark, source, store, given.select(wanted).schema, max_files_per_trigger=1)
    path = L.follow_loans(spark, source, store, given.select(wanted).schema)
    loans = L.current_versions(spark, path)
    got = sorted(((r.id, r.payment_month and str(r.payment_month), r.old_status or "", r.new_status or "")
                  for r in L.status_changes(loans).collect()), key=repr)
    expected = plain_changes(rows.collect())
    assert got == expected and len(expected) > 5
    snapshot = latest_snapshot(rows.drop("part").where("loan_amnt IS NOT NULL"))[0]
    current = L.current_loans(spark, path)
    assert current.exceptAll(snapshot).isEmpty() and current.count() == snapshot.count()
