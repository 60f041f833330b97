"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from loanlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loanlens-test-")
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="loanlens-case-")


def expected_cohort(folder: str):
    """The matured 36-month loans of 2012 to September 2015, picked with pandas."""
    import pandas as pd

    loans = pd.read_parquet(os.path.join(folder, "accepted_loans.parquet"))
    month = pd.to_datetime(loans["issue_d"], format="%b-%Y")
    wanted = (loans["loan_amnt"].notna() & loans["term"].str.strip().eq("36 months")
              & loans["loan_status"].isin(["Fully Paid", "Charged Off"])
              & month.ge("2012-01-01") & month.lt("2015-10-01"))
    flag = loans["loan_status"].eq("Charged Off").astype("int32")
    return loans.assign(default_flag=flag, issue_date=month)[wanted]


def _duck_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in ["accepted_loans", "rejected_applications", "column_catalog", "feature_lists"]:
        path = os.path.join(folder, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.register("expected_cohort", expected_cohort(folder))
    con.sql("CREATE TABLE cohort AS SELECT * FROM expected_cohort")
    return con


@pytest.fixture(scope="session")
def duck():
    """DuckDB connection with the sf0.01 tables registered as views, and the expected cohort."""
    return _duck_over(sf_dir())


@pytest.fixture(scope="session")
def duck_odd():
    """DuckDB connection over the small tables with nulls, repeated rows and repeated keys."""
    folder = sf_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    return _duck_over(folder)
