"""Checks, profiles and loaders on small inputs built by the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from loanlens.operators import checks as K
from loanlens.operators import profile as P
from loanlens.sources import loaders
from loanlens.sources.tables import TableStore

LIST_COLS = "list_name string, position int, column_name string"
CATALOG_COLS = "column_name string, classification string, keep string"


def test_leakage_check_flags_leaky_and_unknown(spark):
    lists = spark.createDataFrame([("model_a", 1, "dti"), ("model_a", 2, "recoveries"),
                                   ("model_a", 3, "tot_coll_amnt"), ("leaky", 1, "recoveries")], LIST_COLS)
    catalog = spark.createDataFrame([("dti", "Origination-time", "Yes"),
                                     ("recoveries", "Post-origination", "No")], CATALOG_COLS)
    rows = {r.column_name: r for r in K.check_no_leakage(lists, catalog).collect()}
    assert rows["recoveries"].is_leaky and not rows["dti"].is_leaky
    assert not rows["tot_coll_amnt"].in_catalog
    assert not any(r.passed for r in rows.values())


def test_status_and_window_checks_fail_on_bad_input(spark):
    import datetime as dt

    only_paid = spark.createDataFrame([("Fully Paid",)], "loan_status string")
    res = K.check_terminal_statuses(only_paid).collect()
    assert {r.loan_status for r in res} == {"Fully Paid", "Charged Off"} and not res[0].passed
    late = spark.createDataFrame([(dt.datetime(2015, 10, 1),)], "issue_date timestamp_ntz")
    assert not K.check_issue_window(late).first().passed
    empty = spark.createDataFrame([], "issue_date timestamp_ntz")
    assert not K.check_issue_window(empty).first().passed
    edge = spark.createDataFrame([(dt.datetime(2015, 9, 30, 12),)], "issue_date timestamp_ntz")
    assert K.check_issue_window(edge).first().passed


def test_validation_suite_reports_then_fails(spark):
    import datetime as dt

    lists = spark.createDataFrame([("model_a", 1, "dti"), ("leaky", 1, "recoveries")], LIST_COLS)
    rows = [("1", " 36 months", "Fully Paid", dt.datetime(2013, 1, 1)),
            ("1", " 36 months", "Charged Off", dt.datetime(2013, 1, 1))]
    cohort = spark.createDataFrame(rows, "id string, term string, loan_status string, issue_date timestamp_ntz")
    report = {r.check_name: r for r in K.validation_suite(cohort, lists).collect()}
    assert report["unique_id"].n_violations == 1 and not report["unique_id"].passed
    assert all(report[c].passed for c in ["no_leakage", "terminal_statuses", "issue_window", "term"])
    with pytest.raises(K.CheckFailed):
        K.require_all_passed(K.validation_suite(cohort, lists))
    empty = cohort.limit(0)
    report = {r.check_name: r.passed for r in K.validation_suite(empty, lists).collect()}
    assert report == {"no_leakage": True, "terminal_statuses": False, "issue_window": False,
                      "term": False, "unique_id": False}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    out = [(r.bin, r.lower, r.upper, r.n) for r in P.histogram(df, ["v"], 2).collect()]
    assert out == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    out = P.histogram(const, ["v"], 2).collect()
    assert [(r.lower, r.upper, r.n) for r in out] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    nulls = spark.createDataFrame([(None,)], "v double")
    assert P.histogram(nulls, ["v"], 2).count() == 0


def test_key_uniqueness_counts_null_repeats(spark):
    one = spark.createDataFrame([("a",), (None,)], "id string")
    assert P.key_uniqueness(one).first().is_unique
    two = spark.createDataFrame([("a",), (None,), (None,)], "id string")
    r = P.key_uniqueness(two).first()
    assert not r.is_unique and r.n_repeated_ids == 1 and r.n_distinct_ids == 2


def test_count_above_and_top_rows(spark):
    df = spark.createDataFrame([(120.0,), (120.5,), (None,), (float("nan"),)], "revol_util double")
    assert P.count_above(df, "revol_util", 120).first().n_above == 1
    rows = spark.createDataFrame([("b", 9.0), ("a", 9.0), ("c", None)], "id string, annual_inc double")
    assert [r.id for r in P.top_rows(rows, "annual_inc", ["id"], 1).collect()] == ["a"]


def test_column_summary_exact(spark):
    df = spark.createDataFrame([(1.0, "x"), (2.0, "y"), (4.0, "x"), (None, None)], "a double, b string")
    rows = {r.column_name: r for r in P.column_summary(df).collect()}
    a, b = rows["a"], rows["b"]
    assert (a.column_type, a.min, a.max, a.approx_unique, a["count"]) == ("double", "1.0", "4.0", 3, 4)
    assert a.q25 == 1.5 and a.q50 == 2.0 and a.q75 == 3.0 and a.null_percentage == 25.0
    assert (b.column_type, b.min, b.max, b.approx_unique, b.avg, b.q50) == ("string", "x", "y", 2, None, None)


# Made-up export lines for the test: quoted text with doubled quotes and a
# line break, a blank line, two summary lines, a row without an amount, and
# an id with leading zeros.
DIRTY_EXPORT = (
    'id,loan_amnt,desc\n'
    '1,100.0,"a ""q"", b"\n'
    '2,200.0,"two\nlines"\n'
    '\n'
    'Total amount funded in policy code 1: 300\n'
    'Total amount funded in policy code 2: 0\n'
    '3,,x\n'
    '007,50.0,\n'
)


def _write_gz(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_dirty_export_loads_and_counts_drops(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export", "accepted.csv.gz")
    _write_gz(path, DIRTY_EXPORT)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    _, report = loaders.load_accepted(spark, path, store)
    table = store.load("raw_accepted")
    got = sorted((r.id, r.loan_amnt, r.desc) for r in table.collect())
    assert got == [("007", 50.0, None), ("1", 100.0, 'a "q", b'), ("2", 200.0, "two\nlines")]
    assert report.n_rows_dropped == 3 and report.n_rows_kept == 3
    # A rerun replaces the table with an identical one.
    loaders.load_accepted(spark, path, store)
    assert sorted(tuple(r) for r in store.load("raw_accepted").collect()) == \
        sorted(tuple(r) for r in table.collect())


def test_bad_number_fails_the_load(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad", "accepted.csv.gz")
    # A made-up export with a deliberately unreadable amount.
    _write_gz(path, "id,loan_amnt\n1,100.0\n2,oops\n")
    store = TableStore(spark, os.path.join(scratch_dir, "tables2"))
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("loan_amnt", T.DoubleType())])
    with pytest.raises(Exception):
        loaders.load_accepted(spark, path, store, schema=schema)
    assert store.current_version("raw_accepted") is None


def test_refresh_publishes_all_tables_together(spark, scratch_dir):
    acc = os.path.join(scratch_dir, "acc", "a.csv.gz")
    rej = os.path.join(scratch_dir, "rej", "r.csv.gz")
    _write_gz(acc, "id,loan_amnt,term,loan_status,issue_d\n"
                   "1,10.0, 36 months,Fully Paid,Mar-2013\n2,20.0, 60 months,Current,Mar-2013\n")
    _write_gz(rej, "application_date,amount_requested\n2013-01-02,5.0\n2013-01-02,5.0\n")
    store = TableStore(spark, os.path.join(scratch_dir, "tables3"))
    out = {r.table_name: r.n_rows for r in loaders.refresh_tables(spark, acc, rej, store).collect()}
    assert out == {"raw_accepted": 2, "raw_rejected": 2, "cohort": 1}
    assert store.load("cohort").first().default_flag == 0
    assert store.load("raw_rejected").schema["application_date"].dataType.simpleString() == "string"


def test_latest_snapshot_prefers_latest_payment_then_terminal(spark):
    from loanlens.operators.dedup import latest_snapshot

    rows = [("1", "Current", "Jan-2018"), ("1", "Fully Paid", "Mar-2018"), ("1", "Current", None),
            ("2", "Current", "May-2017"), ("2", "Charged Off", "May-2017"), ("2", "Charged Off", "May-2017"),
            ("3", "Current", None), (None, "Current", "Jan-2019")]
    df = spark.createDataFrame(rows, "id string, loan_status string, last_pymnt_d string")
    table, obs = latest_snapshot(df)
    got = {r.id: (r.loan_status, r.last_pymnt_d) for r in table.collect()}
    assert got == {"1": ("Fully Paid", "Mar-2018"), "2": ("Charged Off", "May-2017"), "3": ("Current", None)}
    assert obs.get["n_rows_in"] == 7 and obs.get["n_rows_out"] == 3
