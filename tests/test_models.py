"""Model controls: leaky inputs separate defaults almost perfectly, honest ones do not.

The controls use 20 trees to keep the test short; the jobs' default is 200.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.modeling import gbt
from loanlens.modeling.attributions import _attribute, _tree_arrays
from loanlens.plans import models as M
from loanlens.plans.features import split_cohort
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def split(spark):
    return split_cohort(spark, sf_dir()).checkpoint()


def test_out_of_time_calibration_covers_later_quarters(spark):
    from loanlens.functions.dates import quarter_start
    from loanlens.plans.inputs import cohort

    later = (cohort(spark, sf_dir()).where(F.col("issue_date") >= F.lit(M.OOT_CUTOFF).cast("timestamp_ntz"))
             .groupBy(quarter_start("issue_date").alias("vintage"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("default_flag").alias("rate")).collect())
    want = {r.vintage: r for r in later}
    M.out_of_time_validation(spark, sf_dir(), n_trees=20).collect()
    got = M.out_of_time_calibration_by_vintage(spark, sf_dir(), n_trees=20).collect()
    assert {r.vintage for r in got} == set(want)
    for r in got:
        assert r.n_loans == want[r.vintage].n
        assert r.default_rate == pytest.approx(want[r.vintage].rate)
        assert 0 < r.mean_pd < 1 and r.calibration_gap == pytest.approx(r.mean_pd - r.default_rate)


def test_out_of_time_recalibration_scores_quarters_after_the_first(spark):
    got = M.out_of_time_recalibration(spark, sf_dir(), n_trees=20).collect()
    plain = {r.vintage: r for r in M.out_of_time_calibration_by_vintage(spark, sf_dir(), n_trees=20).collect()}
    first = min(plain)
    assert {r.vintage for r in got} == set(plain) - {first}
    for r in got:
        p = plain[r.vintage]
        assert (r.n_loans, r.default_rate) == (p.n_loans, pytest.approx(p.default_rate))
        assert r.mean_pd == pytest.approx(p.mean_pd)
        assert 0 < r.mean_pd_recalibrated < 1 and r.brier_recalibrated > 0


def test_training_rows_are_spread_evenly_over_the_cores(spark):
    rows = spark.range(8_000, numPartitions=5).where("id < 3000")
    sizes = gbt.spread_evenly(rows).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) % spark.sparkContext.defaultParallelism == 0
    assert sum(sizes) == 3_000 and max(sizes) - min(sizes) <= 5


def test_a_loan_is_attributed_to_the_splits_on_its_path():
    nodes = pd.DataFrame([(0, 0, 1.0, 1, 2, 0, [5.0], -1), (0, 1, 3.0, -1, -1, -1, None, -1), (0, 2, 0.0, 3, 4, 1, [0.0, 2.0], 3),
                          (0, 3, -1.0, -1, -1, -1, None, -1), (0, 4, 4.0, -1, -1, -1, None, -1)],
                         columns=["tree", "node", "prediction", "left", "right", "feature", "thresholds", "num_categories"])
    amount, purpose = np.array([5.0, 6.0, 7.0]), np.array([1.0, 2.0, 1.0])
    found = _attribute([amount, purpose], _tree_arrays(nodes), np.array([0.5]), 2)
    assert found.tolist() == [[2.0, 0.0, 1.0], [-1.0, -1.0, 1.0], [-1.0, 4.0, 1.0]]
