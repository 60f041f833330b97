"""Model-ready features: derived columns, split, caps and state groups.

Fitted state (income caps, state levels) always comes from training rows
only, so the held-out rows never influence their own transformation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.features import loan_to_income
from loanlens.operators import features as FT
from loanlens.operators.split import TRAIN, stratified_split
from loanlens.plans.inputs import cohort
from loanlens.sources.tables import TableStore

ENGINEERED_OUTPUT = ["id", "member_id", "loan_amnt", "funded_amnt", "term", "int_rate", "installment",
                     "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc",
                     "verification_status", "issue_d", "loan_status", "purpose", "title", "addr_state",
                     "dti", "earliest_cr_line", "fico_range_low", "fico_range_high", "revol_bal",
                     "revol_util", "last_pymnt_d", "default_flag", "issue_date"] + FT.DERIVED_COLUMNS



# The 80/20 split: per class, rows ordered by md5(id) then id; the first q_c are test.
SPLIT_SQL = f"""
WITH
n AS (SELECT default_flag, count(*) AS n_c FROM cohort GROUP BY 1),
t AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS total FROM n),
e AS (SELECT default_flag, (total * n_c) // n AS fl, (total * n_c) % n AS rem FROM n, t),
q AS (SELECT default_flag,
             fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, default_flag)
                            <= (SELECT total FROM t) - (SELECT sum(fl) FROM e) THEN 1 ELSE 0 END AS q_c
      FROM e),
ranked AS (SELECT *, row_number() OVER (PARTITION BY default_flag ORDER BY md5(id), id) AS rn FROM cohort)
SELECT ranked.*, CASE WHEN rn <= q_c THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN q USING (default_flag)
"""

# (id, default_flag, split) for every cohort row.
STRATIFIED_SPLIT_SQL = f"""
WITH s AS ({SPLIT_SQL}) SELECT id, default_flag, split FROM s
"""

# Income bounds at interpolated training quantiles; fixed utilisation bounds.
INCOME_CAPS_SQL = f"""
WITH s AS ({SPLIT_SQL})
SELECT 'annual_inc' AS column_name, quantile_cont(annual_inc, 0.005) AS lower,
       quantile_cont(annual_inc, 0.995) AS upper
FROM s WHERE split = 'train'
UNION ALL SELECT 'revol_util', 0.0, 120.0
ORDER BY 1
"""

# Income and utilisation clipped to the training bounds; ratio from raw income.
CAPPED_FEATURES_SQL = f"""
WITH s AS ({SPLIT_SQL}),
b AS (SELECT quantile_cont(annual_inc, 0.005) AS lo, quantile_cont(annual_inc, 0.995) AS hi
      FROM s WHERE split = 'train')
SELECT id, split,
       CASE WHEN annual_inc < lo THEN lo WHEN annual_inc > hi THEN hi ELSE annual_inc END AS annual_inc,
       CASE WHEN revol_util < 0 THEN 0.0 WHEN revol_util > 120 THEN 120.0 ELSE revol_util END AS revol_util,
       loan_amnt / NULLIF(annual_inc, 0) AS loan_to_income
FROM s, b
"""

# The seven derived features appended to every cohort row (listed columns).
ENGINEERED_FEATURES_SQL = f"""
WITH
f AS (SELECT *, CAST(CASE emp_length WHEN '< 1 year' THEN 0 WHEN '1 year' THEN 1 WHEN '2 years' THEN 2
            WHEN '3 years' THEN 3 WHEN '4 years' THEN 4 WHEN '5 years' THEN 5 WHEN '6 years' THEN 6
            WHEN '7 years' THEN 7 WHEN '8 years' THEN 8 WHEN '9 years' THEN 9 WHEN '10+ years' THEN 10
            END AS INTEGER) AS emp_length_yrs FROM cohort)
SELECT id, member_id, loan_amnt, funded_amnt, term, int_rate, installment, grade, sub_grade, emp_title,
       emp_length, home_ownership, annual_inc, verification_status, issue_d, loan_status, purpose, title,
       addr_state, dti, earliest_cr_line, fico_range_low, fico_range_high, revol_bal, revol_util,
       last_pymnt_d, default_flag, issue_date, emp_length_yrs,
       CAST(emp_length_yrs IS NULL AS BIGINT) AS emp_length_missing,
       (fico_range_low + fico_range_high) / 2 AS fico_mid,
       loan_amnt / NULLIF(annual_inc, 0) AS loan_to_income,
       installment * 12 / NULLIF(annual_inc, 0) AS installment_burden,
       revol_bal / NULLIF(annual_inc, 0) AS revol_bal_to_income,
       date_diff('day', try_strptime(earliest_cr_line, '%b-%Y'), issue_date) / 365.25 AS credit_hist_yrs
FROM f
"""

# States grouped into the ten most frequent (ties by value) plus Other.
STATE_GROUPS_SQL = f"""
WITH
top AS (SELECT addr_state FROM cohort WHERE addr_state IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, addr_state LIMIT 10)
SELECT id, addr_state,
       CASE WHEN addr_state IN (SELECT addr_state FROM top) THEN addr_state ELSE 'Other' END AS state_group
FROM cohort
"""


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def engineered_features(spark: SparkSession, root: str) -> DataFrame:
    """Every cohort row with the seven derived features appended."""
    out = FT.engineer_features(cohort(spark, root))
    return out.select(*_present(out, ENGINEERED_OUTPUT))


def split_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The cohort with its reproducible 80/20 ``split`` column."""
    return stratified_split(cohort(spark, root), "default_flag", "id", 0.2)


def stratified_split_report(spark: SparkSession, root: str) -> DataFrame:
    """``(id, default_flag, split)`` for every cohort row."""
    return split_cohort(spark, root).select("id", "default_flag", "split")


def income_caps(spark: SparkSession, root: str) -> DataFrame:
    """Winsorisation bounds fitted on the training rows."""
    train = split_cohort(spark, root).where(F.col("split") == TRAIN).select("annual_inc").checkpoint()
    return FT.fit_caps(train).orderBy("column_name")


def capped_features(spark: SparkSession, root: str) -> DataFrame:
    """Income and utilisation clipped to training bounds; ratios from raw income."""
    split = split_cohort(spark, root).select("id", "split", "loan_amnt", "annual_inc", "revol_util").checkpoint()
    caps = FT.collect_caps(FT.fit_caps(split.where(F.col("split") == TRAIN)))
    out = split.withColumn("loan_to_income", loan_to_income("loan_amnt", "annual_inc"))
    return FT.apply_caps(out, caps).select("id", "split", "annual_inc", "revol_util", "loan_to_income")


def state_groups(spark: SparkSession, root: str) -> DataFrame:
    """Borrower states grouped into the ten most frequent plus Other."""
    c = cohort(spark, root)
    return FT.state_groups(c, None).select("id", "addr_state", "state_group")


def state_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """The wide form of the state groups: one boolean ``state_<group>`` column each."""
    c = cohort(spark, root).select("id", "addr_state")
    return FT.encode_state(c, 10)


def build_train_features(split: DataFrame) -> tuple[DataFrame, dict, list]:
    """Derived features, caps and state groups, fitted on the training rows of ``split``.

    Returns the feature table, the fitted caps and the fitted state levels.
    """
    derived = FT.engineer_features(split)
    train = derived.where(F.col("split") == TRAIN)
    caps = FT.collect_caps(FT.fit_caps(train))
    levels = FT.top_categories(train, "addr_state", 10)
    out = FT.state_groups(FT.apply_caps(derived, caps), levels)
    return out, caps, levels


TRAIN_FEATURE_COLUMNS = ["id", "split", "default_flag"] + FT.DERIVED_COLUMNS + \
    ["annual_inc", "revol_util", "state_group"]
# Cohort columns the feature table is built from: the derived features'
# inputs, the capped columns and the state.
TRAIN_FEATURE_INPUTS = ["id", "split", "default_flag", "issue_date", "emp_length", "fico_range_low",
                        "fico_range_high", "loan_amnt", "installment", "revol_bal", "earliest_cr_line",
                        "annual_inc", "revol_util", "addr_state"]


def train_feature_table(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The model-ready cohort, stored with its fitted bounds and state levels.

    Writes three tables: ``train_features``, ``feature_caps`` and
    ``state_levels``, published together.
    """
    # Only the inputs are kept before cutting lineage, so the checkpoint holds
    # a tenth of the cohort's width.
    split = split_cohort(spark, root)
    split = split.select(*_present(split, TRAIN_FEATURE_INPUTS)).checkpoint()
    table, caps, levels = build_train_features(split)
    table = table.select(*TRAIN_FEATURE_COLUMNS)
    store = store or TableStore.default(spark)
    caps_df = spark.createDataFrame([(k, v[0], v[1]) for k, v in caps.items()], FT.CAPS_SCHEMA)
    levels_df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(levels)], "rank int, addr_state string")
    versions = {"train_features": store.write_version(table, "train_features"),
                "feature_caps": store.write_version(caps_df, "feature_caps"),
                "state_levels": store.write_version(levels_df, "state_levels")}
    store.publish(versions)
    return store.load("train_features")
