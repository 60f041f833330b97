"""Folding free-text titles into grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_title(c) -> Column:
    """Trim, collapse inner white space to one space, lower-case (Unicode).

    Empty results become NULL so that callers can drop them. Accents and
    punctuation are kept.
    """
    folded = F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))
    return F.when(folded != "", folded)


def fold_title_underscores(c) -> Column:
    """As :func:`fold_title`, treating underscores as spaces first."""
    return fold_title(F.translate(_col(c), "_", " "))
