"""Column expressions: month parsing, feature formulas, text folding, rounding.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from loanlens.functions.dates import (
    month_start, parse_iso_date, parse_month, quarter_start, try_parse_month,
)
from loanlens.functions.features import (
    EMPLOYMENT_YEARS, band_midpoint, credit_history_years, employment_years,
    installment_burden, loan_to_income, missing_indicator, revol_bal_to_income,
)
from loanlens.functions.numeric import nan_to_null, pct_half_up, safe_ratio
from loanlens.functions.text import fold_title, fold_title_underscores

__all__ = [
    "EMPLOYMENT_YEARS", "band_midpoint", "credit_history_years", "employment_years",
    "fold_title", "fold_title_underscores", "installment_burden", "loan_to_income",
    "missing_indicator", "month_start", "nan_to_null", "parse_iso_date", "parse_month",
    "pct_half_up", "quarter_start", "revol_bal_to_income", "safe_ratio", "try_parse_month",
]
