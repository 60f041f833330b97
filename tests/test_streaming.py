"""Streaming jobs over export files that arrive in two steps, with a restart between."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loanlens.operators import aggregates as agg
from loanlens.operators.cohort import build_cohort, data_rows
from loanlens.plans import streaming as jobs
from loanlens.sources.tables import TableStore
from loanlens.streaming import accepted as S
from tests.conftest import sf_dir


def _arrivals(spark, folder):
    full = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "accepted_loans.parquet"))
    first = full.where(F.col("issue_d").isNull() | (F.substring("issue_d", 5, 4) < "2014"))
    second = full.subtract(first.distinct())
    return full, first, second


def test_stream_load_and_aggregates_survive_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    full, first, second = _arrivals(spark, src)
    schema = full.schema
    first.write.parquet(os.path.join(src, "part1"))
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    source = os.path.join(src, "*")
    S.stream_load_accepted(spark, source, store, schema)
    S.stream_status_counts(spark, source, store, schema)
    S.stream_vintage_default_rates(spark, source, store, schema)
    # The job stops; a second export file arrives; the job is started again.
    second.write.parquet(os.path.join(src, "part2"))
    table, drops = S.stream_load_accepted(spark, source, store, schema)
    counts_name = S.stream_status_counts(spark, source, store, schema)
    vint_name = S.stream_vintage_default_rates(spark, source, store, schema)
    # A third start with nothing new changes nothing.
    S.stream_load_accepted(spark, source, store, schema)

    arrived = first.unionByName(second)
    want_rows = sorted(tuple(r) for r in data_rows(arrived).collect())
    got_rows = sorted(tuple(r) for r in spark.read.parquet(table).select(*schema.names).collect())
    assert got_rows == want_rows
    assert store.load("raw_accepted").count() == len(want_rows)
    per_file = S.dropped_per_file(spark, drops).collect()
    assert sum(r.n_dropped for r in per_file) == arrived.where(F.col("loan_amnt").isNull()).count()
    n_dropped = spark.read.parquet(drops).count()
    assert n_dropped == arrived.where(F.col("loan_amnt").isNull()).count()

    want_counts = {r.loan_status: r.n for r in agg.status_counts(data_rows(arrived)).collect()}
    got_counts = {r.loan_status: r.n for r in store.load(counts_name).collect()}
    assert got_counts == want_counts

    want_v = [tuple(r) for r in agg.vintage_default_rates(build_cohort(arrived)).collect()]
    got_v = [tuple(r) for r in S.vintage_rates_from_counts(store.load(vint_name)).collect()]
    assert got_v == want_v


LOAD_IN_A_NEW_PROCESS = """
import sys
from loanlens.session import build_session
from loanlens.sources.tables import TableStore
from loanlens.streaming import accepted

shared, source = sys.argv[1:]
spark = build_session("local[2]", 2, extra={"spark.checkpoint.dir": shared + "/checkpoints"})
accepted.stream_load_accepted(spark, source + "/*", TableStore(spark, shared + "/tables"),
                              spark.read.parquet(source + "/*").schema)
"""


def test_another_process_loads_only_what_is_new(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    loans = "id string, loan_amnt double"
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    for part, rows in enumerate([[("1", 5.0), ("2", 6.0), ("Total", None)], [("3", 7.0)]]):
        spark.createDataFrame(rows, loans).coalesce(1).write.parquet(os.path.join(source, f"part{part}"))
        subprocess.run([sys.executable, "-c", LOAD_IN_A_NEW_PROCESS, scratch_dir, source],
                       cwd=Path(__file__).parents[1], check=True)
        assert "".join(sorted(r.id for r in store.load("raw_accepted").collect())) == ("12", "123")[part]


@pytest.mark.parametrize("job", [jobs.stream_load_accepted, jobs.stream_status_counts, jobs.stream_vintage_default_rates,
                                 jobs.stream_loan_status_changes])
def test_exports_are_followed_as_a_file_and_as_a_folder(spark, scratch_dir, job):
    given = os.path.join(sf_dir("sf0.001"), "accepted_loans.parquet")
    changed = (spark.read.parquet(given).where("loan_amnt IS NOT NULL").limit(1)
               .withColumns({"loan_status": F.lit("Made up"), "last_pymnt_d": F.lit("Dec-2030")}))
    spark.read.parquet(given).unionByName(changed).repartition(3).write.parquet(f"{scratch_dir}/folder/accepted_loans.parquet")
    parts = spark.read.parquet(f"{scratch_dir}/folder/accepted_loans.parquet")
    os.mkdir(f"{scratch_dir}/file")
    parts.toPandas().to_parquet(f"{scratch_dir}/file/accepted_loans.parquet")
    as_folder, as_file = (sorted(map(str, job(spark, f"{scratch_dir}/{kind}").collect())) for kind in ("folder", "file"))
    assert as_folder == as_file != []


def test_bad_number_in_a_csv_export_stops_the_load(spark, scratch_dir):
    source = Path(scratch_dir, "incoming")
    source.mkdir()
    source.joinpath("loans.csv").write_text("id,loan_amnt\n1,5.0\n2,much\n")     # made up for the test
    schema = spark.createDataFrame([], "id string, loan_amnt double").schema
    with pytest.raises(StreamingQueryException, match="CAST_INVALID_INPUT"):
        S.stream_load_accepted(spark, str(source), TableStore(spark, os.path.join(scratch_dir, "tables")), schema, "csv")
