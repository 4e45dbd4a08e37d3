"""Anomaly category spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwatch.functions.text import as_col
from meterwatch.vocab import CATEGORIES


def _collapsed(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.upper(c.cast("string")), r"\s+", " "))


def canonical_category(c: Column | str) -> Column:
    """Canonical anomaly category of a raw label.

    Upper-cased, trimmed, white-space runs collapsed to one blank; when the text
    without any blanks equals one of the nine standard names without blanks, the
    standard name; otherwise the collapsed text (comma lists and unknown labels
    stay as they are). NULL stays NULL.
    """
    raw = as_col(c).cast("string")
    upper = F.upper(F.trim(raw))
    collapsed = _collapsed(raw)
    lookup = F.create_map(
        *[x for name in CATEGORIES for x in (F.lit(name.replace(" ", "")), F.lit(name))]
    )
    squeezed = F.replace(collapsed, F.lit(" "), F.lit(""))
    # Most labels are already spelled as a standard name: answer those without
    # running the white-space regex.
    return F.when(upper.isin(*CATEGORIES), upper).otherwise(
        F.coalesce(F.try_element_at(lookup, squeezed), collapsed)
    )


def is_standard_category(c: Column | str) -> Column:
    """True when the (canonical) category is one of the nine standard names."""
    return F.coalesce(as_col(c).isin(*CATEGORIES), F.lit(False))


def labels_of(label: Column | str) -> Column:
    """The distinct canonical categories of a possibly comma-separated label, without blank ones."""
    parts = F.transform(F.split(as_col(label).cast("string"), ","), canonical_category)
    return F.array_distinct(F.filter(parts, lambda part: part != ""))


def category_member(label: Column | str, category: str) -> Column:
    """Does a possibly comma-separated label contain `category`, in any spelling?"""
    return F.coalesce(F.array_contains(labels_of(label), canonical_category(F.lit(category))), F.lit(False))
