"""Month and date parsing for the export's text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months in the exports are English three-letter month, dash, four-digit year.
MONTH_PATTERN = "MMM-yyyy"
ISO_DATE_PATTERN = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(c) -> Column:
    """``Mon-YYYY`` to a zone-less timestamp at midnight on the 1st.

    NULL passes through; text that is not a month raises (ANSI mode), so a
    corrupt export stops the job instead of silently losing rows.
    """
    return F.to_timestamp_ntz(_col(c), F.lit(MONTH_PATTERN))


def try_parse_month(c) -> Column:
    """``Mon-YYYY`` to a date on the 1st; unreadable text becomes NULL."""
    return F.try_to_timestamp(_col(c), F.lit(MONTH_PATTERN)).cast("date")


def parse_iso_date(c) -> Column:
    """``YYYY-MM-DD`` text to a date; unreadable text becomes NULL."""
    return F.try_to_timestamp(_col(c), F.lit(ISO_DATE_PATTERN)).cast("date")


def quarter_start(ts) -> Column:
    """First day of the calendar quarter, as a zone-less timestamp at midnight.

    ``trunc`` works on the date, which keeps the result zone-less
    (``date_trunc`` would yield a zoned timestamp).
    """
    return F.trunc(_col(ts).cast("date"), "quarter").cast("timestamp_ntz")


def month_start(d) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(d).cast("date"), "month")
