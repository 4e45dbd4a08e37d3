"""Generic text cleaning: missing text is NULL or blank, values carry stray blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, upper: bool = False) -> Column:
    """Trimmed text with NULL turned into '' (the facts' notion of missing)."""
    out = F.trim(F.coalesce(as_col(c).cast("string"), F.lit("")))
    return F.upper(out) if upper else out


def blank_to_null(c: Column | str, upper: bool = False) -> Column:
    """Trimmed text where '' becomes NULL, so aggregates can skip missing values."""
    t = F.trim(as_col(c).cast("string"))
    t = F.upper(t) if upper else t
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only blanks."""
    return F.coalesce(F.trim(as_col(c).cast("string")) == "", F.lit(True))


def number_or_null(c: Column | str) -> Column:
    """Text read as a number (double); anything that is not a number gives NULL, the text NaN included.

    try_cast keeps ANSI mode from failing the job on dirty text such as 'NORMAL'.
    """
    number = F.trim(as_col(c).cast("string")).try_cast("double")
    return F.when(~F.isnan(number), number)
