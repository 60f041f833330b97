"""Per-row feature formulas of the default model."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.dates import try_parse_month
from loanlens.functions.numeric import safe_ratio

# Employment-length labels of the export and the years they stand for; any
# other text (``n/a``, other spacing) has no value.
EMPLOYMENT_YEARS = {
    "< 1 year": 0, "1 year": 1, "2 years": 2, "3 years": 3, "4 years": 4, "5 years": 5,
    "6 years": 6, "7 years": 7, "8 years": 8, "9 years": 9, "10+ years": 10,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def employment_years(c="emp_length") -> Column:
    """Exact lookup of the employment-length label, as an int (NULL if unknown).

    Pulling digits out of the text would read ``< 1 year`` as 1, so the label
    is looked up whole.
    """
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(v)) for k, v in EMPLOYMENT_YEARS.items()))
    return F.try_element_at(lookup, _col(c)).cast("int")


def missing_indicator(c) -> Column:
    """1 when the value is NULL, else 0 (bigint)."""
    return _col(c).isNull().cast("bigint")


def band_midpoint(low="fico_range_low", high="fico_range_high") -> Column:
    """Midpoint of a score band; NULL if either bound is."""
    return (_col(low) + _col(high)) / 2


def loan_to_income(amount="loan_amnt", income="annual_inc") -> Column:
    """Loan amount over income; zero or NULL income gives NULL."""
    return safe_ratio(_col(amount), _col(income))


def installment_burden(installment="installment", income="annual_inc") -> Column:
    """Twelve instalments over income; zero or NULL income gives NULL."""
    return safe_ratio(_col(installment) * 12, _col(income))


def revol_bal_to_income(balance="revol_bal", income="annual_inc") -> Column:
    """Revolving balance over income; zero or NULL income gives NULL."""
    return safe_ratio(_col(balance), _col(income))


def credit_history_years(issue_date="issue_date", earliest="earliest_cr_line") -> Column:
    """Whole days from the first credit line to the issue date, over 365.25.

    The earliest line is ``Mon-YYYY`` text; unreadable text gives NULL. The
    result may be negative when the line opened after the loan.
    """
    days = F.datediff(_col(issue_date).cast("date"), try_parse_month(earliest))
    return days.cast("double") / F.lit(365.25)
